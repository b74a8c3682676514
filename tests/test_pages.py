"""Test API page parsing against the json module. All pages, valid or malformed, are synthetic."""

import json
from decimal import Decimal
from random import Random

from milepost.operators.flatten import flatten
from milepost.schemas import API_PAGES
from milepost.sources import pages
from tests.support import NOON, make_df, collect_sorted

EXACT_IDS = {
    "9007199254740993.5": None,
    "80.00000000000000001": None,
    "9007199254740993.0": 9007199254740993,
    "9.007199254740993e15": 9007199254740993,
    "-9223372036854775808": -(2**63),
    "1" * 2000: None,
    '" 80.0 "': 80,
    '"1.5:"': None,
}


def make_pages_df(spark, bodies):
    return make_df(
        spark,
        [(n, 1, None, NOON, 200, body) for n, body in enumerate(bodies)],
        API_PAGES,
    )


def collect_page_errors(spark, bodies, **options):
    parsed_df = pages.parse_pages(make_pages_df(spark, bodies), **options)
    return [error for _, error in collect_sorted(parsed_df, "page_id", "fault")]


def flatten_page(spark, body, *columns):
    nested_df = pages.road_objects(
        pages.with_objects(pages.parse_pages(make_pages_df(spark, [body]))), []
    )
    return [
        row[1:]
        for row in collect_sorted(
            flatten(nested_df, ["object_no"]), "object_no", *columns
        )
    ]


def texts(spark, body, column):
    objects_df = pages.extract_object_json(
        pages.parse_pages(make_pages_df(spark, [body]), restorable=True)
    )
    return [value for _, value in collect_sorted(objects_df, "object_no", column)]


def test_page_must_be_a_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {"objekter": null} ',
        '{"objekter": 5, "metadata": []}',
        '{"a": 1, "a": 2}',
    ]
    malformed = [
        '{"objekter": [{}]',
        "{} x",
        "{}{}",
        "{},{}",
        '{},"a":{}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    other_invalid = [
        "[]",
        "[{}]",
        "null",
        "5",
        '""',
        "",
        None,
        "<html>",
        '{"objekter": [{},]}',
        "{}}",
    ]
    edge_cases = [
        '{"objekter":[{"id":7}]}],"x":[1',
        '{"objekter":[1 x,2]}',
        "{1.5: 2}",
        '{"a": 01.5}',
    ]
    assert set(collect_page_errors(spark, valid)) == {None}
    assert set(collect_page_errors(spark, malformed + other_invalid + edge_cases)) == {
        "bad_json"
    }


def test_fuzzed_page_validation_matches_json_module(spark):
    rng = Random(1)
    valid_body = r'{"objekter": [{"id": 1.5e3, "a": ["x\"", -0.5]}, 7], '
    valid_body += '"metadata": {"neste": {"href": "b"}}}'
    bodies, expected = [], []
    for _ in range(3000):
        body = list(valid_body)
        for _ in range(rng.randrange(1, 3)):
            index = rng.randrange(len(body))
            body[index : index + rng.randrange(2)] = rng.choice(
                ["", *'{}[],:"\\.e-01 x']
            )
        bodies.append("".join(body))
        try:
            expected.append(
                None if isinstance(json.loads(bodies[-1]), dict) else "bad_json"
            )
        except ValueError:
            expected.append("bad_json")
    for restorable in (False, True):
        actual = collect_page_errors(spark, bodies, restorable=restorable)
        assert [body for body, a, b in zip(bodies, actual, expected) if a != b] == []


def test_ids_keep_full_precision_regardless_of_other_page_content(spark):
    objects_json = ", ".join(f'{{"id": {text}}}' for text in EXACT_IDS)
    body = f'{{"objekter": [{objects_json}, {{"id": 1, "id": 2, "note": "{"å 1.5, " * 300_000}"}}]}}'
    expected = [*EXACT_IDS.values(), 2]
    assert flatten_page(spark, body, "nvdb_id") == [(value,) for value in expected]
    assert texts(spark, body, "nvdb_id") == expected


def test_schema_mismatch_affects_only_the_mismatched_value(spark):
    limit = {"navn": "Fartsgrense", "verdi": 62.5}
    location = {"stedfestinger": [5, {"veglenkesekvensid": 3}], "fylker": [61]}
    objects = [
        7,
        None,
        {"lokasjon": [1], "id": 1, "geometri": {"wkt": "å…"}},
        {"lokasjon": location, "egenskaper": ["x", [limit], None, limit], "id": 2},
    ]
    for ensure_ascii in (True, False):
        body = json.dumps(
            {"metadata": {"neste": "x"}, "objekter": objects}, ensure_ascii=ensure_ascii
        )
        assert flatten_page(
            spark, body, "nvdb_id", "fylke", "geometri_wkt", "fartsgrense"
        ) == [
            *[(None,) * 4] * 2,
            (1, None, "å…", None),
            (2, 61, None, 62.5),
        ]


def test_extracted_object_json_preserves_values(spark):
    body = r"""{"objekter": [{"id": 1, "new": {"å": [null, 0.10000000000000000001, "a\"b", "1.5"]}},
        "text", "{\"id\": 1}", "7", 7, 1e400, true, null, ["", {"1.5" : "2.5"}], "\n\\"]}"""
    actual = [
        json.loads(text, parse_float=Decimal)
        for text in texts(spark, body, "object_json")
    ]
    assert actual == json.loads(body, parse_float=Decimal)["objekter"]
