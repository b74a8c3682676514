"""Test CSV parsing, geometry, label and literal functions. All malformed input is synthetic."""

import csv
import uuid
from itertools import product

from milepost.functions import csv_text
from milepost.functions.geometry import line_length
from milepost.functions.labels import category_label, maintenance_flag
from milepost.functions.literals import literal
from tests.support import evaluate

SHORT_LINES = [
    "".join(chars) for size in range(1, 7) for chars in product('a,"', repeat=size)
]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    expected = [next(csv.reader([line])) for line in SHORT_LINES]
    assert evaluate(spark, csv_text.split_fields, SHORT_LINES) == expected


def test_unclosed_quote_detection_matches_csv_module(spark):
    expected = [len(list(csv.reader([line, "next"]))) == 1 for line in SHORT_LINES]
    assert evaluate(spark, csv_text.has_unclosed_quote, SHORT_LINES) == expected


def test_long_quoted_field_is_not_split(spark):
    text = 'å "b",\r\n\\' * 50_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert evaluate(spark, csv_text.split_fields, [line]) == [["1", text, "2"]]
    assert evaluate(spark, csv_text.has_unclosed_quote, [line, line[:-3]]) == [
        False,
        True,
    ]


def test_header_names_strips_byte_order_mark(spark):
    headers = ['\ufeff"year",a', "\ufeff", "", " year,"]
    assert evaluate(spark, csv_text.header_names, headers) == [
        ["year", "a"],
        [],
        [],
        [" year", ""],
    ]


def test_null_tokens_match_exactly(spark):
    values = ["NA", "", "#N/A N/A", " NA", "Na"]
    assert evaluate(spark, csv_text.null_if_token, values) == [
        None,
        None,
        None,
        " NA",
        "Na",
    ]


def test_line_length_requires_a_complete_linestring(spark):
    long_line = "LINESTRING (" + ", ".join(f"{x} 0" for x in range(20_001)) + ")"
    valid_lines = [
        "LINESTRING(0 0,3 4)",
        "LINESTRING Z ( 0 0 9 , -3e0 4 0,-3 5 1 )",
        long_line,
    ]
    invalid_lines = [
        "LINESTRING (0 0, 3 4",
        "LINESTRING (0 0, 3)",
        "linestring (0 0, 3 4)",
        "POINT (1 2)",
    ]
    assert evaluate(spark, line_length, valid_lines) == [5, 6, 20_000]
    assert set(
        evaluate(spark, line_length, [*invalid_lines, "LINESTRING EMPTY", "", None])
    ) == {None}


def test_category_label_and_maintenance_flag_mappings(spark):
    assert evaluate(spark, category_label, ["E", "e", "X", None]) == [
        "Europaveg",
        "e",
        "X",
        None,
    ]
    assert evaluate(spark, maintenance_flag, [" JA ", "nei", "ja\n", None]) == [
        1,
        0,
        None,
        None,
    ]


def test_literal_preserves_special_characters(spark):
    text = "a'b\\'c\"\n%_"
    assert evaluate(spark, lambda _: literal(text), [""]) == [text]
