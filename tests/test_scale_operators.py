"""Tests that the scalable operators return exact results and balance work across partitions."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    first,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from rollbook.operators import history
from rollbook.operators.graph import connected_components, nearest_sources
from rollbook.operators.intake import add_warning_flags
from rollbook.operators.ordering import with_neighbours, with_global_row_number
from rollbook.operators.skew import estimate_hot_keys, salted_lookup_join
from rollbook.plans.duckdb_sql import DAILY_INTAKE
from rollbook.plans.intake import daily_intake
from rollbook.policy import Flag
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    make_df,
    collect_rows,
    rows_read,
    settings,
)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with key 0 in a third of the rows, a few null keys, and the rest in pairs."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, floor(col("id") / 3))
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 900)
    lookup_df = spark.range(0, 300, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))


def test_hot_key_is_distributed_across_partitions(spark):
    df = make_skewed_df(spark, 600_000).na.drop()
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        key_counts = df.groupBy("key").count()
        assert len(estimate_hot_keys(df, ["key"])) == 1
        assert max_partition_fraction(df.join(key_counts, "key")) > 0.33
        assert (
            max_partition_fraction(
                salted_lookup_join(df, key_counts, ["key"], "inner", spread_by="id")
            )
            < 0.15
        )
        assert (
            max_partition_fraction(
                with_neighbours(df, ["key"], ["id"]).filter("place > 0")
            )
            < 0.15
        )


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    df = make_skewed_df(spark, 12_000)
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        key_counts = df.groupBy("key").count()
        assert (
            max_partition_fraction(
                salted_lookup_join(df, key_counts, ["key"], "inner", spread_by="id")
            )
            < 0.2
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert not estimate_hot_keys(df, ["key"])


@pytest.mark.parametrize("hot", ["first_name", "email"])
def test_warning_flags_detect_hot_keys_without_rescanning_signups(
    spark, as_if_large, hot
):
    # Synthetic signups, a third of which share a name or have an empty email.
    unique_id = col("id").cast("string")
    signups = spark.range(900).select(
        col("id").alias("signup_id"),
        unique_id.alias("first_name"),
        lit("Doe").alias("last_name"),
        concat(unique_id, lit("@example.edu")).alias("email"),
    )
    signups = signups.withColumn(
        hot, when(col("signup_id") % 3 > 0, col(hot)).otherwise("")
    )
    with rows_read(spark) as read_counts:
        flagged_df = add_warning_flags(signups, make_df(spark, "ledger", []))
    # Expect two passes over the 900 rows: one to generate them and one to compare them.
    assert sum(read_counts) < 3 * 900
    assert flagged_df.filter(Flag.REPEATED_NAME.column).count() == (
        300 if hot == "first_name" else 0
    )
    assert flagged_df.filter(Flag.REPEATED_EMAIL.column).isEmpty()
    assert "_salt" in flagged_df._jdf.queryExecution().optimizedPlan().toString()


def test_salted_join_balances_partitions_with_precomputed_counts(spark, as_if_large):
    df = make_skewed_df(spark, 12_000)
    key_counts = df.groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        duplicate_counts = key_counts.filter("count > 1")
        joined_df = salted_lookup_join(
            df, key_counts, ["key"], spread_by="id", counts=duplicate_counts
        )
        assert max_partition_fraction(joined_df) < 0.2
        assert_rows(joined_df, collect_rows(df.join(key_counts, "key", "left")))


def test_prefilter_history_detects_large_batch_without_full_scan(spark, as_if_large):
    history_df = spark.range(1_000)
    batch_df = spark.range(0, 100_000, numPartitions=20)
    with rows_read(spark) as read_counts:
        assert history.prefilter_history(history_df, batch_df, [["id"]]) is history_df
    assert sum(read_counts) < 10_000


def test_large_history_is_prefiltered_to_small_batch_keys(
    spark, as_if_large, monkeypatch
):
    history_df = make_skewed_df(spark, 9_000)
    batch_df = history_df.filter("id IN (3, 4)")
    key_sets = [["key"], ["id"]]
    filtered_rows = {
        tuple(row)
        for row in history.prefilter_history(history_df, batch_df, key_sets).collect()
    }
    assert filtered_rows == {(0, 3), (1, 4), (0, None), (1, None), (None, None)}
    monkeypatch.setattr(history, "MAX_BATCH_ROWS", 1)
    assert history.prefilter_history(history_df, batch_df, key_sets) is history_df


def test_intake_matches_sql_with_prefiltered_ledger(
    spark, built_tables, as_if_large, monkeypatch
):
    monkeypatch.setattr(history, "MIN_RATIO", 0)
    folder = str(built_tables / "awkward")
    assert_matches_sql(daily_intake(spark, folder), folder, DAILY_INTAKE)


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    ids = random.Random(0).sample(range(-1000, 1000), 500)
    numbered_df = with_global_row_number(
        spark.createDataFrame(pa.table({"id": ids})), [desc("id")], "at"
    )
    assert column(numbered_df, "id", by="at") == dict(
        enumerate(sorted(ids, reverse=True), 1)
    )


def test_with_neighbours_matches_window_functions(spark, as_if_large):
    df = (
        make_skewed_df(spark, 600)
        .na.fill(-1)
        .withColumn("value", when(col("id") % 4 > 0, "x"))
    )
    window = Window.partitionBy("key").orderBy("id")
    row_struct = struct("id", "value")
    window_columns = {
        "place": row_number().over(window),
        "first": first(row_struct).over(window),
        "previous": lag(row_struct).over(window),
        "next": lead(row_struct).over(window),
    }
    actual_df = with_neighbours(df, ["key"], ["id"], ["value"])
    assert (
        actual_df.orderBy("id").collect()
        == df.withColumns(window_columns).orderBy("id").collect()
    )


def make_test_graph(chain_length):
    """Return the edges of a chain, a star, a self-loop and a sparse random subgraph."""
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(chain_length)] + [(-1, -i) for i in range(1, 60)]
    return edges + [
        (rng.randrange(5000, 5090), rng.randrange(5000, 5090)) for _ in range(70)
    ]


def compute_distances(edges, start):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def make_pairs_df(spark, pairs, *column_names):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), names=column_names)
    )


@pytest.mark.parametrize("task_edges", [10, 10_000])
def test_connected_components_match_bfs(spark, as_if_large, task_edges):
    edges = make_test_graph(200)
    components = defaultdict(set)
    for row in connected_components(
        make_pairs_df(spark, edges, "a", "b"), task_edges
    ).collect():
        components[row.component].add(row.node)
    assert set().union(*components.values()) == {
        n for a, b in edges if a != b for n in (a, b)
    }
    assert all(
        nodes == set(compute_distances(edges, root))
        for root, nodes in components.items()
    )


@pytest.mark.parametrize(("chain_length", "task_edges"), [(36, 30), (3_000, 10_000)])
def test_nearest_sources_match_bfs(spark, chain_length, task_edges):
    edges = make_test_graph(chain_length)
    seeds = {0: 9, 4: 8, -7: 3, -9: 2, 5001: 5, 5002: 4, 9999: 1}
    candidates_by_node = defaultdict(list)
    for start, source in seeds.items():
        for node, distance in compute_distances(edges, start).items():
            candidates_by_node[node].append((distance, source))
    actual_df = nearest_sources(
        make_pairs_df(spark, edges, "a", "b"),
        make_pairs_df(spark, seeds.items(), "node", "source"),
        task_edges,
    )
    column_names = ("node", "distance", "source")
    assert_rows(
        actual_df,
        [
            dict(zip(column_names, (node, *min(candidates))))
            for node, candidates in candidates_by_node.items()
        ],
    )
