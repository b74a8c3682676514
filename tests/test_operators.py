"""Compare skew-resistant operators with brute-force results, with and without group splitting."""

from collections import Counter, deque
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from milepost.operators.chains import follow_chains
from milepost.operators.graphs import connected_components, find_nearest_sources
from milepost.operators.intervals import (
    compute_point_coverage,
    find_conflicting_overlaps,
)
from milepost.operators.ordered import (
    OrderedGroups,
    last_before,
    max_before,
    sum_before,
)
from milepost.operators.skew import (
    PIECES_PER_TASK_SLOT,
    HotGroups,
    many_to_many_join,
    salted_join,
)
from milepost.runtime import GROUP_ROWS_SETTING, get_parallelism
from tests.support import make_df, collect_sorted, settings

INTERVAL_SCHEMA = "line bigint, start double, stop double, owner bigint"


def random_intervals(rng, count):
    """Yield intervals skewed toward line 0, on a coarse grid so that many endpoints coincide."""
    for _ in range(count):
        start, stop = sorted(rng.randrange(21) / 20 for _ in range(2))
        yield rng.choice([0, 0, 0, rng.randrange(12)]), start, stop, rng.randrange(25)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, split_groups, how):
    skewed_df = make_df(
        spark,
        [(key, 0) for key in [1] * 50 + [None] * 30 + [4] * 20 + [2, 3]],
        "k int, v int",
    )
    lookup_df = make_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, w string"
    )
    assert collect_sorted(
        salted_join(skewed_df, lookup_df, ["k"], how)
    ) == collect_sorted(skewed_df.join(lookup_df, "k", how))


def largest_task_share(spark, build_df):
    """Return the fraction of rows in the largest partition, with AQE and auto-broadcast disabled."""
    base_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        spark,
        base_conf | {"spark.sql.shuffle.partitions": "32", GROUP_ROWS_SETTING: "1000"},
    ):
        partition_sizes = [
            n
            for _, n in collect_sorted(build_df().groupBy(spark_partition_id()).count())
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("is_hot", "partitions"),
    [("id % 3 = 0", 16), ("id < 30000", 3)],
    ids=["strewn", "together"],
)
def test_hot_key_is_split_across_partitions(spark, is_hot, partitions):
    skewed_df = spark.range(0, 90_000, 1, partitions).selectExpr(
        "id", f"if({is_hot}, 0, id) AS k"
    )
    uniform_df = spark.range(90_000).toDF("k")

    def compute_running_count():
        scanned_df = OrderedGroups(skewed_df, ["k"], ["id"]).scan(
            skewed_df, before=sum_before("1")
        )
        return scanned_df.filter("before >= 0")

    assert largest_task_share(spark, lambda: skewed_df.join(uniform_df, "k")) > 0.33
    assert (
        largest_task_share(spark, lambda: salted_join(skewed_df, uniform_df, ["k"]))
        < 0.15
    )
    assert (
        largest_task_share(
            spark, lambda: many_to_many_join(uniform_df, skewed_df, ["k"])
        )
        < 0.15
    )
    assert largest_task_share(spark, compute_running_count) < 0.15


def test_many_to_many_join_handles_skew_on_both_sides(spark, split_groups):
    left = make_df(
        spark, list(enumerate([1] * 20 + [2] * 20 + [3, None])), "l int, k int"
    )
    right = make_df(
        spark, list(enumerate([1] * 30 + [3] * 20 + [2, None])), "r int, k int"
    )
    assert collect_sorted(many_to_many_join(left, right, ["k"])) == collect_sorted(
        left.join(right, "k")
    )


def test_hot_group_count_is_bounded_by_parallelism(spark, split_groups):
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id div 10) AS k")
    splits_by_key = dict(collect_sorted(HotGroups.find(df, ["k"]).pieces))
    assert len(splits_by_key) <= PIECES_PER_TASK_SLOT * get_parallelism(spark)
    assert splits_by_key[-1] > get_parallelism(spark)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_brute_force(spark, any_group_size, backwards):
    rng = Random(1)
    keys = [rng.choice([0, 0, None, rng.randrange(40)]) for _ in range(400)]
    rows = [
        (key, index, rng.choice([None, None, rng.randrange(99)]))
        for index, key in enumerate(keys)
    ]
    expected = []
    for key, index, _ in rows:
        preceding_rows = reversed(rows[index + 1 :]) if backwards else rows[:index]
        values = [
            value
            for row_key, _, value in preceding_rows
            if row_key == key and value is not None
        ]
        expected.append(
            (
                index,
                sum(values),
                max(values, default=None),
                values[-1] if values else None,
            )
        )

    input_df = make_df(spark, rng.sample(rows, len(rows)), "k int, at int, v int")
    scanned_df = OrderedGroups(input_df, ["k"], ["at"]).scan(
        input_df,
        backwards=backwards,
        total=sum_before("v"),
        top=max_before("v"),
        near=last_before("v"),
    )
    assert collect_sorted(scanned_df, "at", "total", "top", "near") == expected


def test_follow_chains_handles_terminal_nodes_dangling_links_and_cycles(
    spark, any_group_size
):
    rng = Random(2)
    links, expected = [], []
    chain_specs = [
        (37, None),
        (32, "gone"),
        (16, "n0"),
        (21, "n9"),
        (1, "n0"),
        (3, None),
        (0, None),
    ]
    for chain, (length, last_target) in enumerate(chain_specs):
        successors = {
            f"n{i}": f"n{i + 1}" if i + 1 < length else last_target
            for i in range(length)
        }
        links += [
            (chain, node, target, {"rank": 1}) for node, target in successors.items()
        ]
        links += [(chain, "stray", "n1", {"rank": 1})] + [
            (chain, "n0", "stray", {"rank": 2})
        ] * bool(length)
        path = ["n0"]
        while (target := successors.get(path[-1])) and target not in path:
            path.append(target)
        expected += [
            (chain, 5 + i, node, node == path[-1] and bool(target))
            for i, node in enumerate(path)
        ]

    rng.shuffle(links)
    paths_df = follow_chains(
        make_df(
            spark,
            [(chain, "n0", 5) for chain in range(7)],
            "chain int, node string, step int",
        ),
        make_df(
            spark,
            links,
            "chain int, node string, next string, detail struct<rank: int>",
        ),
    )
    assert collect_sorted(paths_df, "chain", "step", "node", "closes_loop") == expected


def test_point_coverage_returns_distinct_owner_count_and_max_merit(
    spark, any_group_size
):
    rng = Random(3)
    intervals = [(*span, rng.randrange(1000)) for span in random_intervals(rng, 120)]
    positions = [None, -1.0, 2.0, *(step / 40 for step in range(41))]
    points = [
        (line, position) for line in [None, 0, 0, 1, 2, 3, 99] for position in positions
    ]
    expected = []
    for line, position in points:
        matches = [
            i
            for i in intervals
            if i[0] == line and position is not None and i[1] <= position <= i[2]
        ]
        expected.append(
            (
                line,
                position,
                len({i[3] for i in matches}),
                max((i[4] for i in matches), default=None),
            )
        )

    coverage_df = compute_point_coverage(
        make_df(spark, points, "line bigint, position double"),
        make_df(spark, intervals + intervals[:9], f"{INTERVAL_SCHEMA}, merit int"),
    )
    assert Counter(
        collect_sorted(coverage_df, "line", "position", "owners", "best")
    ) == Counter(expected)


def test_each_conflicting_overlap_is_returned_once(spark, any_group_size):
    rng = Random(4)
    spans = enumerate(random_intervals(rng, 90))
    intervals = [
        (*span[:3], owner, rng.choice([30, 50, None])) for owner, span in spans
    ]
    expected = [
        (a[3], b[3])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0]
        and {a[4], b[4]} == {30, 50}
        and max(a[1], b[1]) < min(a[2], b[2])
    ]
    pairs = find_conflicting_overlaps(
        make_df(spark, intervals, f"{INTERVAL_SCHEMA}, value int")
    )
    owners = pairs.selectExpr(
        "least(one.owner, other.owner)", "greatest(one.owner, other.owner)"
    )
    assert collect_sorted(owners) == expected


def test_non_conflicting_overlaps_are_not_enumerated(spark):
    """Enumerating all 450 million overlapping pairs would be prohibitively slow."""
    nested_intervals = spark.range(30_000).selectExpr(
        "1L AS line",
        "id / 1e6 AS start",
        "1 - id / 1e6 AS stop",
        "id AS owner",
        "50 AS value",
        "id AS merit",
    )
    assert find_conflicting_overlaps(nested_intervals).count() == 0
    points = spark.range(30_000).selectExpr("1L AS line", "0.4 + id / 1e6 AS position")
    assert collect_sorted(
        compute_point_coverage(points, nested_intervals)
        .select("owners", "best")
        .distinct()
    ) == [(30_000, 29_999)]


def test_connected_components_on_path_star_and_pair_graphs(spark, any_group_size):
    ids = Random(5).sample(range(-500, 500), 160)
    path = ids[:80]
    star = ids[80:140]
    rest = ids[140:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [*zip(path, path[1:]), *((leaf, star[0]) for leaf in star), *pairs, *pairs]
    nodes_by_component = {}
    for node, component in collect_sorted(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [path, star, *pairs])
    )


def test_nearest_sources_match_bfs_from_each_source(spark, any_group_size):
    rng = Random(6)
    groups = [rng.sample(range(70), rng.choice([1, 2, 2, 3])) for _ in range(50)]
    groups += [[node, node + 1] for node in range(69, 110)] + [[200, 201]]
    sources = [3, 17, 40, 69, 300]
    expected = {}
    for source in sources:
        hops, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for neighbor in {
                n for group in groups if node in group for n in group
            } - hops.keys():
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
        for node, distance in hops.items():
            expected[node] = min(
                expected.get(node, (distance, source)), (distance, source)
            )

    nearest_df = find_nearest_sources(
        make_df(spark, list(enumerate(groups)), "group bigint, nodes array<bigint>"),
        make_df(spark, [(source,) for source in sources], "node bigint"),
    )
    assert collect_sorted(nearest_df) == sorted(
        (node, *label) for node, label in expected.items()
    )


def test_long_path_with_hashed_ids_does_not_need_one_iteration_per_hop(spark):
    path_df = spark.range(4000).selectExpr(
        "id AS group", "array(xxhash64(id), xxhash64(id + 1)) AS nodes"
    )
    with settings(spark, {GROUP_ROWS_SETTING: "1000"}):
        nearest_df = find_nearest_sources(
            path_df, spark.range(1).selectExpr("xxhash64(id) AS node")
        )
    assert nearest_df.filter("node = xxhash64(bigint(hops))").count() == 4001
