"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

A bucket has a probe side and an index side. Both are split into blocks, and each pair of blocks
forms a tile that any task can process. Tasks emit only a spanning forest of their matches, so a
large group of duplicates never produces a quadratic number of edges.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.batches import group_starts, rebatch_by_group
from rollbook.operators.skew import salted_lookup_join
from rollbook.storage.scratch import materialize

Links = tuple[np.ndarray, np.ndarray]


class Tiles:
    """A batch of complete tiles: index rows in `starts:middles`, probe rows in `middles:ends`."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.starts = group_starts(rows["bucket"], rows["tile"])
        self.ends = np.append(self.starts[1:], len(rows))
        probe_counts = np.add.reduceat(
            np.asarray(rows["probe"]), self.starts, dtype=np.int64
        )
        self.middles = self.ends - probe_counts


def link_in_tiles(
    members: DataFrame, compare: Callable[[Tiles], Iterable[Links]], block_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of the matches from `compare`.

    Args:
        members: Rows with bigint `bucket` and `node`, boolean `probe`, and any columns that
            `compare` needs. This DataFrame is read more than once.
        compare: Yields the row indices of matching pairs.
        block_rows: Approximate maximum number of rows on each side of a tile.
    """

    def count_blocks(rows):
        return greatest(ceil(count_if(rows) / block_rows), lit(1)).cast("int")

    is_probe = col("probe")
    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_probe).alias("down"), count_blocks(~is_probe).alias("wide")
    )
    large_buckets = materialize(block_counts.filter("down > 1 OR wide > 1"))
    with_block_counts = salted_lookup_join(
        members, large_buckets, ["bucket"], spread_by="node"
    ).na.fill(1, ["down", "wide"])

    probe_blocks = col("down")
    index_blocks = col("wide")
    block_id = pmod(
        xxhash64("node"), when(is_probe, probe_blocks).otherwise(index_blocks)
    )
    opposite_block_ids = sequence(
        lit(0).cast("bigint"), when(is_probe, index_blocks).otherwise(probe_blocks) - 1
    )
    tile_ids = transform(
        opposite_block_ids,
        lambda other_id: when(is_probe, block_id * index_blocks + other_id).otherwise(
            other_id * index_blocks + block_id
        ),
    )

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", "tile"):
            nodes = batch["node"].to_numpy()
            for left, right in compare(Tiles(batch)):
                yield pa.record_batch(
                    list(spanning_forest(nodes[left], nodes[right])), ["a", "b"]
                )

    return (
        with_block_counts.select(*members.columns, explode(tile_ids).alias("tile"))
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "probe")
        .mapInArrow(find_spanning_edges, "a bigint, b bigint")
    )


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> Links:
    """Return edges from the smallest node of each connected component to its other nodes."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    non_root = nodes[roots] != nodes
    return nodes[roots[non_root]], nodes[non_root]
