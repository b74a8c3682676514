"""Compaction of the small files that repeated loads leave in the incident table."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from milepost.functions.literals import is_in
from milepost.jobs.findings import quarantine
from milepost.operators.grouping import summarize
from milepost.operators.skew import broadcast_join
from milepost.schemas import INCIDENT_KEY
from milepost.tables.warehouse import YearlyTable

TARGET_FILE_BYTES = 128 * 2**20


def compact(table: YearlyTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each year partition that has more files than its size and bucketing require.

    Rows are unchanged. Each partition is swapped atomically, so a crash cannot lose or duplicate
    data. Replaced files are deleted only if this run wrote them; older ones are left for manual
    cleanup and listed by ``outdated_folders``. Returns ``files_before`` and ``files_after`` for
    each year, and also logs them to ``<table>__compaction_log``.
    """
    stats_before = _get_file_group_stats(table)
    # Compaction reduces the total size, which must not trigger another compaction.
    compacted_states = table.setting("compacted", {})
    target_counts = {
        (group.year, group.bucket): math.ceil(group.bytes / target_bytes)
        for group in stats_before
    }
    fragmented_years = {
        group.year
        for group in stats_before
        if group.files > target_counts[group.year, group.bucket]
    }
    current_states = _get_partition_states(stats_before, target_bytes)
    years = [
        year
        for year in fragmented_years
        if compacted_states.get(str(year)) != current_states[str(year)]
    ]

    stats_after = stats_before
    if years:
        old_locations = [table.partition_location(year) for year in years]
        file_counts = {
            group: count for group, count in target_counts.items() if group[0] in years
        }
        table.replace_where(
            "year", years, _repartition_for_files(file_counts, table), dealt=True
        )
        stats_after = _get_file_group_stats(table)
        table.keep_settings(compacted=_get_partition_states(stats_after, target_bytes))
        table.remove_own(old_locations)

    yearly_counts = [_totals(stats, "files") for stats in (stats_before, stats_after)]
    rows = [
        (year, *(counts[year] for counts in yearly_counts))
        for year in table.partitions()
    ]
    report = table.spark.createDataFrame(
        rows, "year int, files_before bigint, files_after bigint"
    )
    quarantine(report, table, "compaction_log")
    return report


def _with_bucket(table: YearlyTable, *extra_exprs: str) -> DataFrame:
    layout = table.layout()
    return table.read().selectExpr(
        "*", f"{layout.bucket if layout else 0} AS bucket", *extra_exprs
    )


def _get_file_group_stats(table: YearlyTable) -> list[Row]:
    """Return the file count (``files``) and total size (``bytes``) for each year and bucket."""
    df = _with_bucket(table, "_metadata.file_path", "_metadata.file_size").dropna(
        subset="year"
    )
    files = df.select("year", "bucket", "file_path", "file_size").distinct()
    return summarize(
        files, ["year", "bucket"], files="count(*)", bytes="sum(file_size)"
    ).collect()


def _totals(stats: list[Row], metric: str) -> Counter[int]:
    totals = Counter()
    for group in stats:
        totals[group.year] += group[metric]
    return totals


def _get_partition_states(stats: list[Row], target_bytes: int) -> dict[str, list[int]]:
    return {
        str(year): [size, target_bytes]
        for year, size in _totals(stats, "bytes").items()
    }


def _repartition_for_files(
    file_counts: dict[tuple[int, int], int], table: YearlyTable
) -> DataFrame:
    """Repartition the given years and buckets into one Spark partition per output file."""
    assignments, num_partitions = [], 0
    for (year, bucket), count in file_counts.items():
        assignments.append(
            {"year": year, "bucket": bucket, "_first": num_partitions, "_files": count}
        )
        num_partitions += count
    assignments = table.spark.createDataFrame(pa.Table.from_pylist(assignments))
    df = _with_bucket(table).filter(is_in("year", {year for year, _ in file_counts}))
    partition_id = expr(
        f"int(_first + pmod(xxhash64({', '.join(INCIDENT_KEY)}), _files))"
    )
    repartitioned = broadcast_join(df, assignments, ["year", "bucket"]).repartitionById(
        num_partitions, partition_id
    )
    return repartitioned.drop("bucket", "_first", "_files")
