"""Read and write CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.functions.csv_text import null_if_token
from milepost.functions.literals import quote_identifier
from milepost.runtime import get_file_system, get_parallelism, stage
from milepost.schemas import INCIDENT_LINES
from milepost.sources import csv_splits
from milepost.sources.deliveries import Deliveries

SPLIT_BYTES = 8 * 2**20

_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_FILE_WINDOW = "PARTITION BY file_id ORDER BY split"
_PRECEDING_SPLITS_WINDOW = (
    f"OVER ({_FILE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV, preserving whitespace, line breaks and microseconds."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(folder)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header, such as ``write_csv`` output, as named string columns.

    Null tokens become null. A missing path, mismatched header or malformed record raises an error.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path)
    quoted_columns = [quote_identifier(name) for name in df.columns]
    return df.selectExpr(
        *(f"{null_if_token(name)} AS {name}" for name in quoted_columns)
    )


def read_deliveries(
    spark: SparkSession,
    paths: Sequence[str] | DataFrame,
    split_bytes: int = SPLIT_BYTES,
) -> Deliveries:
    """Read incident files, each with its own header, expanding folders to all files under them.

    Every path counts as a delivery regardless of its name, even if the file is missing or empty.
    ``paths`` may be a DataFrame of ``file_id`` and ``file_path``. Otherwise the ID is a hash of the
    path, size and modification time, so a redelivered file gets a new ID. Executors must be able
    to open the paths through Arrow's file systems.

    Files are read in splits, even when quoted fields span lines, and their contents are never
    shuffled. ``line_no`` numbers records, starting at 1 for the header and skipping empty lines.
    """
    num_partitions = get_parallelism(spark)
    files_df = _build_file_listing(
        paths if isinstance(paths, DataFrame) else _paths_to_df(spark, paths)
    )
    split_scans_df = (
        files_df.where("size > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, (size - 1) DIV {split_bytes:d})) AS split"
        )
        .repartition(num_partitions, "file_id", "split")
        .mapInArrow(
            partial(csv_splits.survey_splits, split_bytes),
            from_arrow_schema(csv_splits.SPLIT_SCAN_SCHEMA),
        )
    )
    ranges_df = _compute_record_ranges(split_scans_df).repartition(
        num_partitions, "file_id", "start"
    )
    return Deliveries(
        stage(ranges_df.mapInArrow(csv_splits.read_records, INCIDENT_LINES)), files_df
    )


def _paths_to_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build a DataFrame of qualified paths, resolving relative ones on the driver, not executors."""
    hadoop_paths = (get_file_system(spark, path) for path in paths)
    rows = [(None, fs.makeQualified(path).toString()) for fs, path in hadoop_paths]
    return spark.createDataFrame(rows, "file_id bigint, file_path string")


def _build_file_listing(paths_df: DataFrame) -> DataFrame:
    repartitioned_df = paths_df.select("file_id", "file_path").repartition(
        get_parallelism(paths_df.sparkSession)
    )
    files_df = repartitioned_df.mapInArrow(
        csv_splits.list_files, from_arrow_schema(csv_splits.LISTING_SCHEMA)
    )
    file_id = coalesce("file_id", xxhash64("file_path", "size", "modified"))
    return stage(files_df.withColumn("file_id", file_id).dropDuplicates(["file_id"]))


def _compute_record_ranges(split_scans_df: DataFrame) -> DataFrame:
    """Compute the byte range of the records that start in each split, skipping splits with none.

    A split either preserves the quote state (inside or outside quotes), toggles it or forces it to
    a fixed value. A split's initial state is the last forced state, toggled once for each toggling
    split since. An unclosed quote makes its record malformed regardless of what follows, so that
    record is not read beyond its split.
    """
    end_state_exprs = (
        "readings[0].ends_inside AS from_outside",
        "get(readings, 1).ends_inside AS from_inside",
    )
    toggle_count_expr = f"coalesce(count_if(from_outside > from_inside) {_PRECEDING_SPLITS_WINDOW}, 0) AS flips"
    forced_state_expr = "if(from_outside <> from_inside, NULL, from_outside + flips)"
    in_quotes_expr = f"int((coalesce(last({forced_state_expr}, true) {_PRECEDING_SPLITS_WINDOW}, 0) + flips) % 2)"
    unclosed_quote_expr = (
        "max_by(ends_inside, split) OVER (PARTITION BY file_id) = 1 AS unclosed"
    )
    next_start_expr = f"lead(first_record) OVER ({_FILE_WINDOW})"
    return (
        split_scans_df.selectExpr("*", *end_state_exprs)
        .selectExpr("*", toggle_count_expr)
        .selectExpr("*", f"readings[{in_quotes_expr}] AS reading")
        .select("*", "reading.*")
        .selectExpr("*", unclosed_quote_expr)
        .where("records > 0")
        .selectExpr(
            "file_id",
            "file_path",
            "first_record AS start",
            f"coalesce({next_start_expr}, if(unclosed, end, size)) AS end",
            f"coalesce(sum(records) {_PRECEDING_SPLITS_WINDOW}, 0) AS records_before",
        )
    )
