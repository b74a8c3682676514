"""Streaming jobs for API pages and road objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.analytics.history import VERSION_KEY, get_versioned_limits
from milepost.jobs.ingest import speed_limit_fetches
from milepost.operators.flatten import (
    FLAT_COLUMNS,
    VERSION_ORDER,
    flatten,
    find_invalid_id_objects,
)
from milepost.operators.grouping import deduplicate_within_batches
from milepost.operators.skew import prefilter_by_key_hash, salted_join
from milepost.runtime import cached
from milepost.schemas import BIGINT, INT, SPEED_LIMITS, make_struct
from milepost.sources.pages import (
    parse_pages,
    road_objects,
    find_unreadable_pages,
    with_objects,
)
from milepost.streaming.run import StreamRun
from milepost.tables.change_log import ChangeLog
from milepost.tables.table import Table

PAGE_OBJECTS = make_struct(
    *make_struct(fetch_id=BIGINT, page_id=BIGINT, object_no=INT),
    *SPEED_LIMITS,
    batch=INT,
)

# Compare within each day, then across days, so no window partition holds an object's full history.
_LIMIT_CHANGES_SQL = """
    WITH versions AS (SELECT *, date(sist_modifisert) AS day FROM ({versions})),
    days AS (
        SELECT nvdb_id, day,
               lag(max_by(fartsgrense, sist_modifisert))
                   OVER (PARTITION BY nvdb_id ORDER BY day) AS opening_limit
        FROM versions GROUP BY nvdb_id, day),
    steps AS (
        SELECT nvdb_id,
               sist_modifisert AS changed_at,
               coalesce(
                   lag(fartsgrense) OVER (PARTITION BY nvdb_id, day ORDER BY sist_modifisert),
                   opening_limit) AS old_limit,
               fartsgrense AS new_limit
        FROM versions JOIN days USING (nvdb_id, day))
    SELECT *, if(new_limit > old_limit, 'raised', 'lowered') AS direction
    FROM steps WHERE new_limit <> old_limit"""


def ingest_arriving_pages(
    pages: DataFrame, fetches: DataFrame, target: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Append the flattened objects of each speed-limit page to ``target``.

    Invalid pages are quarantined in ``<target>__unreadable``. Pages are parsed once, in the tasks
    that read them. Both tables are partitioned by ``batch``, so replaying a batch is idempotent.
    """
    fetch_ids = speed_limit_fetches(fetches).select("fetch_id")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table: Table) -> None:
            output_df = salted_join(df, fetch_ids, ["fetch_id"], "left_semi")
            output_df = output_df.selectExpr("*", f"{batch_id} AS batch")
            table.create(output_df.schema, "batch").replace_where(
                "batch", [batch_id], output_df
            )

        with cached(
            with_objects(
                parse_pages(prefilter_by_key_hash(batch, fetch_ids, "fetch_id"))
            )
        ) as parsed:
            nested_objects = road_objects(parsed, ["fetch_id", "page_id"])
            write_partition(
                flatten(nested_objects, ["fetch_id", "page_id", "object_no"]), target
            )
            write_partition(find_unreadable_pages(parsed), target.sibling("unreadable"))

    target.create(PAGE_OBJECTS, "batch")
    return [run.each_batch(pages, "page_objects", ingest_batch)]


def keep_newest_versions(
    deliveries: DataFrame, target: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain ``target`` as a view of each object's latest version and its ``record_id``.

    Each batch only appends its latest versions to ``<target>__versions``, which the view
    deduplicates on read. Deliveries without a valid id are written to ``<target>__without_id``.
    """
    flattened = flatten(deliveries, ["record_id"]).select(*FLAT_COLUMNS, "record_id")
    versions = ChangeLog(
        target.sibling("versions"), flattened.schema, ["nvdb_id"], VERSION_ORDER
    )
    target.define_as(versions.query())
    return [
        run.each_batch(
            flattened.filter("nvdb_id IS NOT NULL"), "newest_versions", versions.add
        ),
        run.append_to(
            find_invalid_id_objects(deliveries), target.sibling("without_id")
        ),
    ]


def pass_versions_once(
    deliveries: DataFrame, target: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Deduplicate versions and append the first occurrence of each to ``target``.

    Duplicates can arrive at any time, so the state retains every version's id and timestamp. Use
    the RocksDB state store, as the CLI does, to keep that state off-heap.
    """
    versions = flatten(deliveries, ["record_id", "received_at"], VERSION_KEY).dropna(
        subset=VERSION_KEY
    )
    deduplicated = deduplicate_within_batches(versions, VERSION_KEY).dropDuplicates(
        list(VERSION_KEY)
    )
    return [
        run.append_to(
            deduplicated.select(*VERSION_KEY, "record_id", "received_at"), target
        )
    ]


def track_limit_changes(
    deliveries: DataFrame, changes: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain ``changes`` as a view of every speed limit increase and decrease.

    Each batch only appends its versions to ``<changes>__versions``. The view compares each version
    with the previous one, so a late-arriving version immediately updates or retracts a change.
    """
    limits = get_versioned_limits(deliveries).filter("fartsgrense IS NOT NULL")
    versions = ChangeLog(
        changes.sibling("versions"), limits.schema, VERSION_KEY, ["record_id"]
    )
    changes.define_as(_LIMIT_CHANGES_SQL.format(versions=versions.query()))
    return [run.each_batch(limits, "limit_changes", versions.add)]
