"""Quality rules for repetition within a document and boilerplate across a host's documents.

Lines shared by many documents from the same host, such as menus, banners and footers, are removed
as boilerplate. Documents with too little remaining text are rejected. Implemented entirely in
Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    join_attributes_as_struct,
    get_column_refs,
    bind_once,
    deduplicate_by_key,
    materialize,
    select_texts,
    replace_text,
)
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join

SYMBOL_PATTERN = "[#*$%&|<>]"

_LINES = r"split(text, '\n')"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate removal.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. A line is removed if it appears in more
    than ``max_line_documents`` of its host's documents and in more than ``max_line_share`` of them.
    A document is also rejected if fewer than ``min_words_left`` words, or less than
    ``min_share_left`` of its words, remain afterwards.

    Regardless of host size, the share check is skipped for a line that appears in more than
    ``line_ceiling`` documents that would still have enough text without such lines. Near-duplicates
    have too little unique text to count, so this rule cannot remove all the text from a group of
    them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.3
    line_ceiling: int = 20


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute each document's quality metrics and whether it passes.

    Boilerplate is detected per value of ``host_col``. Lines are compared after lowercasing,
    normalizing numbers and collapsing whitespace. Exact duplicates count as one document, so their
    lines are not mistaken for boilerplate. Null or empty text has no words and fails.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``removed_lines`` (zero-based line numbers), and
    ``n_words_left``.
    """
    texts = select_texts(docs, host_col)
    base_failed_expr = (
        f"n_words < {thresholds.min_words} "
        f"OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    metrics = _compute_metrics(texts)
    return (
        metrics.join(
            _find_frequent_lines(texts, thresholds, host_col), "doc_id", "left"
        )
        .selectExpr(
            "*",
            f"{base_failed_expr} AS base_failed",
            "n_words - coalesce(removed_words, 0) AS n_words_left",
        )
        .selectExpr(
            *metrics.columns,
            "base_failed",
            f"NOT base_failed AND n_words_left >= {_min_words_expr(thresholds)} AS kept",
            "coalesce(removed_lines, array()) AS removed_lines",
            "n_words_left",
        )
    )


def filter_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the passing rows of ``docs`` with boilerplate removed, preserving all columns."""
    results = evaluate_quality(docs, thresholds, host_col).select(
        "doc_id", "kept", "removed_lines"
    )
    joined, result_col = join_attributes_as_struct(
        deduplicate_by_key(docs), materialize(results).filter("kept"), "inner"
    )
    retained_indices = (
        f"array_except(sequence(0, size(_lines) - 1), {result_col}.removed_lines)"
    )
    text_expr = bind_once(
        "_lines",
        _LINES,
        rf"array_join(transform({retained_indices}, _n -> _lines[_n]), '\n')",
    )
    cleaned = replace_text(
        joined, text_expr, where=f"size({result_col}.removed_lines) > 0"
    )
    return cleaned.select(*get_column_refs(docs))


def _min_words_expr(thresholds: QualityThresholds) -> str:
    return (
        f"greatest({thresholds.min_words_left}, {thresholds.min_share_left} * n_words)"
    )


def _compute_metrics(texts: DataFrame) -> DataFrame:
    word_metrics = (
        "struct(bigint(size(words)) AS n_words, "
        "bigint(length(concat_ws('', words))) AS word_chars, "
        f"bigint(if(size(words) < 3, 0, {_count_repeated_words('words')})) AS n_repeat_words)"
    )
    non_blank_lines = f"filter({_LINES}, line -> line RLIKE r'{WORD_PATTERN}')"
    duplicate_line_count = bind_once(
        "lines", non_blank_lines, "size(lines) - size(array_distinct(lines))"
    )
    return texts.selectExpr(
        "doc_id",
        f"bigint(regexp_count(text, '{SYMBOL_PATTERN}')) AS n_symbols",
        f"bigint({duplicate_line_count}) AS n_dup_lines",
        f"inline(transform(array(regexp_extract_all(text, r'{WORD_PATTERN}', 0)), words -> {word_metrics}))",
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )


def _count_repeated_words(words: str) -> str:
    """Build a SQL expression that counts the words in repeated trigrams.

    Trigrams are suffixed with their position and sorted so that duplicates are adjacent.
    """
    indexed_trigram = (
        f"concat_ws(' ', {words}[i], {words}[i + 1], {words}[i + 2], string(i))"
    )
    entries = (
        f"sort_array(transform(sequence(0, size({words}) - 3), i -> {indexed_trigram}))"
    )
    trigrams = "transform(entries, entry -> substring_index(entry, ' ', 3))"
    is_duplicate = "windows[i] IN (get(windows, i - 1), get(windows, i + 1))"
    duplicates = f"filter(entries, (entry, i) -> {is_duplicate})"
    starts = f"transform({duplicates}, entry -> int(substring_index(entry, ' ', -1)))"
    count = f"size(array_distinct(flatten(transform({starts}, i -> array(i, i + 1, i + 2)))))"
    return bind_once("entries", entries, bind_once("windows", trigrams, count))


def _find_frequent_lines(
    texts: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` per document. Shuffles hashes, not text."""
    normalized_line = f"trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0'), r'{WHITESPACE_PATTERN}', ' '))"
    lines = materialize(
        texts.selectExpr(
            "doc_id",
            f"xxhash64({host_col}) AS host",
            "xxhash64(text) AS content",
            "text",
        )
        .selectExpr(
            "doc_id", "host", "content", f"posexplode({_LINES}) AS (number, line)"
        )
        .filter(f"line RLIKE r'{WORD_PATTERN}'")
        .selectExpr(
            "doc_id", "host", "content", "number", f"{normalized_line} AS normal"
        )
        .selectExpr(
            "* EXCEPT (normal)",
            "xxhash64(normal) AS line",
            "octet_length(normal) - octet_length(replace(normal, ' ', '')) + 1 AS words",
        )
    )
    host_counts = summarize(lines, ["host"], host_documents="count(DISTINCT content)")
    doc_frequencies = summarize(
        lines, ["host", "line"], documents="count(DISTINCT content)"
    )
    repeated_lines = materialize(
        doc_frequencies.filter(f"documents > {thresholds.max_line_documents}")
    )
    candidates = materialize(
        salted_join(repeated_lines, materialize(host_counts), ["host"])
        .selectExpr(
            "*",
            f"documents > {thresholds.max_line_share} * host_documents AS over_share",
        )
        .filter(f"over_share OR documents > {thresholds.line_ceiling}")
        .select("host", "line", "over_share")
    )
    candidate_occurrences = materialize(
        salted_join(lines, candidates, ["host", "line"])
    )
    boilerplate = candidates.filter("over_share").select("host", "line")
    boilerplate = boilerplate.union(
        _find_lines_over_threshold(lines, candidate_occurrences, thresholds)
    )
    return summarize(
        salted_join(candidate_occurrences, materialize(boilerplate), ["host", "line"]),
        ["doc_id"],
        removed_lines="sort_array(collect_list(number))",
        removed_words="sum(words)",
    )


def _find_lines_over_threshold(
    lines: DataFrame, candidate_occurrences: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each ``host`` and ``line`` whose document frequency exceeds ``line_ceiling``.

    Only documents that would keep enough words after removing all candidate lines are counted.
    """
    doc_sizes = summarize(lines, ["doc_id"], n_words="sum(words)")
    candidate_word_counts = summarize(
        candidate_occurrences, ["doc_id"], at_stake="sum(words)"
    )
    eligible_docs = doc_sizes.join(candidate_word_counts, "doc_id").filter(
        f"n_words - at_stake >= {_min_words_expr(thresholds)}"
    )
    eligible_lines = candidate_occurrences.filter("NOT over_share").join(
        eligible_docs, "doc_id", "left_semi"
    )
    doc_frequencies = summarize(
        eligible_lines, ["host", "line"], documents="count(DISTINCT content)"
    )
    return doc_frequencies.filter(f"documents > {thresholds.line_ceiling}").select(
        "host", "line"
    )
