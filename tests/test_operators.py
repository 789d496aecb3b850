"""Test generic operators against plain Python on skewed data (one key has 1/3 or more of rows)."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby
from random import Random
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dbvitals.operators import ordering
from dbvitals.operators.graphs import connected_components, find_roots
from dbvitals.operators.medians import with_median_and_mad
from dbvitals.operators.skew import (
    transform_by_group_size,
    hot_key_predicate,
    skew_aware_join,
)
from dbvitals.session import configured
from dbvitals.sources.scratch import materialize
from dbvitals.telemetry.executions import repeated_statement_bursts
from tests.rows import values
from tests.sessions import get_physical_plan

TASK_BYTES = 250_000
SMALL_TASK_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
}


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.fixture(params=[0.0, 0.6], ids=["even", "hot group"])
def events(request):
    """Generate (group, id, value) rows with long runs of equal values."""
    rng = Random(1)
    rows, value = [], 0
    for row_id in range(3000):
        value = rng.randrange(3) * 50 if rng.random() < 0.004 else value
        group = 0 if rng.random() < request.param else rng.randrange(1, 300)
        rows.append((group, row_id, value))
    return rows


def group_rows_by_key(rows):
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows), key=lambda row: row[0])
    ]


def test_hot_key_predicate_matches_only_dominant_key(spark, events):
    df = create_df(spark, events, "g", "id", "v")
    is_hot = hot_key_predicate(df, ["g"])
    hot_keys = (
        [] if is_hot is None else values(df.filter(is_hot).select("g").distinct(), "g")
    )
    assert hot_keys == [
        key for key, size in Counter(r[0] for r in events).items() if size > 1000
    ]


def test_number_rows_globally_and_per_group(cluster, events):
    df = create_df(cluster, events, "g", "id", "v")
    order_by = [F.desc("v"), "id"]

    def get_row_numbers(rows):
        sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
        return [(row[1], position) for position, row in enumerate(sorted_rows, start=1)]

    assert values(ordering.number_rows(df, order_by), "id", "position") == sorted(
        get_row_numbers(events)
    )
    expected = sorted(
        pair for rows in group_rows_by_key(events) for pair in get_row_numbers(rows)
    )
    assert (
        values(ordering.number_rows(df, order_by, ["g"]), "id", "position") == expected
    )
    for k in (2, 1200):
        top_k = values(ordering.top_k_per_group(df, k, order_by, ["g"]), "id", "rank")
        assert top_k == [pair for pair in expected if pair[1] <= k]


def test_running_total_accumulates_across_partitions(cluster):
    amounts = [None if n < 200 else n for n in range(900)]
    df = create_df(cluster, enumerate(amounts), "id", "v")
    ranked_df = ordering.rank_with_running_total(df, [F.desc("id")], "v")
    expected = list(accumulate(amount or 0 for amount in reversed(amounts)))
    assert values(ranked_df, "rank", "running_total") == list(
        enumerate(expected, start=1)
    )


def test_with_previous(cluster, events):
    df = create_df(cluster, events + events[:500], "g", "id", "v")
    lagged_df = ordering.with_previous(df, ["g"], ["id"], ["id"])
    expected = [
        (row[1], prev_row and prev_row[1])
        for group_rows in group_rows_by_key(events)
        for prev_row, row in zip([None, *group_rows], group_rows)
    ]
    assert values(lagged_df.selectExpr("id", "previous.id AS p"), "id", "p") == sorted(
        expected
    )


def test_collapse_runs(cluster, events):
    df = create_df(cluster, events + events[:500], "g", "id", "v").withColumn(
        "n", F.lit(1)
    )
    runs_df = ordering.collapse_runs(df, ["g"], "id", "v", [F.sum("n").alias("n")])
    expected = [
        list(run)
        for rows in group_rows_by_key(events)
        for _, run in groupby(rows, lambda r: r[2])
    ]
    assert values(runs_df, "id", "n") == sorted(
        (run[0][1], len(run)) for run in expected
    )


@pytest.mark.parametrize(
    ("count", "width", "group"),
    [
        (40_000, 100, "id div 4"),
        (4000, 1000, "id div 4"),
        (40_000, 200, "id % 3 div 2 * id"),
    ],
    ids=["many rows", "long rows", "beside a hot group"],
)
def test_partition_count_scales_with_size_of_non_skewed_data(
    cluster, count, width, group
):
    def with_partition_id(groups_df):
        return groups_df.withColumn("task", F.spark_partition_id())

    def with_null_partition_id(groups_df):
        return groups_df.withColumn("task", F.lit(None))

    df = cluster.range(count).selectExpr(
        "id", f"{group} AS g", f"lpad(id, {width}) AS text"
    )
    with configured(cluster, SMALL_TASK_CONF):
        sizes = Counter(
            values(
                transform_by_group_size(
                    df, ["g"], with_partition_id, with_null_partition_id
                ),
                "task",
            )
        )
    assert sizes.total() == count
    assert (
        max(size for task, size in sizes.items() if task is not None) * width
        < 2 * TASK_BYTES
    )


def test_bursts_are_not_split_when_log_needs_more_shuffle_partitions(cluster):
    # Synthetic query log: each session runs one statement 12 times, then another 8 times.
    log_df = cluster.range(20_000).selectExpr(
        "id AS exec_id",
        "1L AS instance_id",
        "id div 20 AS session_id",
        "timestamp_seconds(id) AS started_at",
        "if(id % 20 < 12, 'SELECT ' || id, 'COMMIT') AS query_text",
        "0.5D AS exec_ms",
    )
    with configured(cluster, SMALL_TASK_CONF):
        bursts_df = repeated_statement_bursts(
            log_df.union(log_df.filter("exec_id % 7 = 0"))
        )
        bursts_df = bursts_df.withColumn("task", F.spark_partition_id())
        actual = values(bursts_df, "first_exec_id", "calls", "total_ms", "task")
    assert [row[:3] for row in actual] == [
        (first_id, 12, 6.0) for first_id in range(0, 20_000, 20)
    ]
    assert len({row[3] for row in actual}) >= 8


def test_with_median_and_mad(cluster, events):
    rng = Random(2)
    events = [
        (group, row_id, int(rng.expovariate(0.01))) for group, row_id, _ in events
    ]
    stats_df = with_median_and_mad(
        create_df(cluster, events * 2, "g", "id", "v"), ["g"], "v"
    )
    expected = []
    for group_rows in group_rows_by_key(events):
        median = median_low(row[2] for row in group_rows)
        mad = median_low(abs(row[2] - median) for row in group_rows)
        expected += [(row[1], len(group_rows), median, mad) for row in group_rows]
    assert values(stats_df, "id", "group_size", "median", "mad") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    df = cluster.range(6000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = cluster.range(3000).selectExpr("int(id) AS k", "-id AS found")
    salted_df = skew_aware_join(df, lookup_df, ["k"], how)
    expected_df = df.join(lookup_df, "k", how)
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_distributes_hot_key_across_partitions(cluster):
    df = cluster.range(8000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS k"
    )
    joined_df = skew_aware_join(df, cluster.range(8000).toDF("k"), ["k"])
    sizes = Counter(
        values(joined_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert max(sizes.values()) < 8000 / 3


def test_small_input_prefilters_large_lookup_with_semi_join(spark):
    df = materialize(spark.range(-2, 3).toDF("k"))
    lookup_df = spark.range(3_000_000).selectExpr("id AS k", "id * 2 AS doubled")
    joined_df = skew_aware_join(df, lookup_df, ["k"], "left")
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert values(joined_df, "doubled", by="k") == [None, None, 0, 2, 4]


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = Random(3)
    edges = {(1, node): node - 1 for node in range(1, 150)}
    edges |= {(2, node): rng.randrange(220) for node in range(200)}
    edges |= {(3, 1): 1, (3, 2): 1, (3, 4): 5, (3, 5): 6, (3, 6): 4}

    def walk_to_root(scope, node):
        for hops in range(len(edges) + 1):
            if (scope, node) not in edges:
                return node, hops
            node = edges[scope, node]
        return None, None

    edges_df = create_df(
        spark, [(*src, dst) for src, dst in edges.items()], "s", "node", "target"
    )
    actual = values(find_roots(edges_df, ["s"]), "s", "node", "root", "hops")
    assert actual == sorted((*src, *walk_to_root(*src)) for src in edges)


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = Random(4)
    path = rng.sample(range(120), 120)
    edges = [(1, a, b) for a, b in zip(path, path[1:])] + [(1, 500, 500)]
    edges += [(2, rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    components = defaultdict(set)
    for scope, a, b in edges:
        merged = components[scope, a] | components[scope, b] | {a, b}
        components.update({(scope, node): merged for node in merged})
    result_df = connected_components(
        create_df(spark, edges, "s", "node", "neighbour"), ["s"]
    )
    expected = sorted((*node, min(component)) for node, component in components.items())
    assert values(result_df, "s", "node", "component") == expected
