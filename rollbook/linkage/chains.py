"""Transitive record linkage through shared names and mailbox names.

Two records are linked if they share a name that is not entirely blank, or a non-blank stored
`email_local`. Pairwise edges would grow quadratically for a shared mailbox, so records are modeled
as edges instead: nodes are the names and mailboxes used by multiple records, and a record that has
both is the edge between the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from rollbook.operators.graph import TASK_EDGES, connected_components, nearest_sources
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.rules import is_new
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import GRADUATED, YES
from rollbook.schema import MAILBOX_KEY, NAME
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize, stores_result


@stores_result
def clusters(ledger: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return each record's cluster ID (minimum `row_id`), cluster size and licensed row count."""
    records = _with_node_ids(
        ledger, (col("has_licenses") == YES).cast("bigint").alias("licensed")
    )
    records = records.withColumn("node", coalesce("a", "b"))
    components = connected_components(records, task_edges)
    linked = salted_lookup_join(
        records.filter(isnotnull("node")), components, ["node"], spread_by="row_id"
    )
    linked = materialize(
        linked.select(
            "row_id", "licensed", coalesce("component", "node").alias("component")
        )
    )
    cluster_stats = linked.groupBy("component").agg(
        F.min("row_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("licensed").alias("licensed_rows"),
    )
    clustered = salted_lookup_join(
        linked, cluster_stats, ["component"], "inner", spread_by="row_id"
    )
    singletons = records.filter(isnull("node")).select(
        "row_id", "row_id", lit(1), "licensed"
    )
    return clustered.select(
        "row_id", "cluster_id", "cluster_size", "licensed_rows"
    ).union(singletons)


def patron_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records in `reviewed` by patron to find patrons with multiple accounts."""
    return clusters(read_table(spark, data_dir, "reviewed"))


@stores_result
def graduate_distances(ledger: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return the nearest graduate record and hop count for each reachable non-graduate record."""
    is_graduate = (col("grad_year") == GRADUATED).alias("graduate")
    records = _with_node_ids(ledger, is_graduate, is_new().alias("is_new"))
    record_nodes = records.withColumn("node", explode(array("a", "b"))).filter(
        isnotnull("node")
    )
    seeds = (
        record_nodes.filter("graduate")
        .groupBy("node")
        .agg(F.min("row_id").alias("source"))
    )
    distances = nearest_sources(records, seeds, task_edges)
    non_graduates = record_nodes.filter(~col("graduate"))
    return (
        salted_lookup_join(
            non_graduates, distances, ["node"], "inner", spread_by="row_id"
        )
        .groupBy("row_id", "is_new")
        .agg(F.min(struct("distance", "source")).alias("nearest"))
        .select(
            "row_id",
            (col("nearest.distance") + 1).alias("hops"),
            col("nearest.source").alias("alumni_row_id"),
            "is_new",
        )
    )


def alumni_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in `reviewed` that may belong to a graduate using a different name or email."""
    return graduate_distances(read_table(spark, data_dir, "reviewed"))


def _with_node_ids(ledger: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `row_id`, `extra_cols` and node IDs `a` (name) and `b` (mailbox), null if unshared."""
    records = with_ids = fill_null_strings(ledger)
    for parity, (node_col, keys) in enumerate({"a": NAME, "b": MAILBOX_KEY}.items()):
        shared_keys = (
            records.filter(concat(*keys) != "")
            .groupBy(*keys)
            .count()
            .filter(col("count") > 1)
        )
        node_ids = shared_keys.select(
            *keys, (monotonically_increasing_id() * 2 + parity).alias(node_col)
        )
        with_ids = salted_lookup_join(
            with_ids, materialize(node_ids), keys, spread_by="row_id", like=records
        )
    return materialize(with_ids.select("row_id", "a", "b", *extra_cols))
