"""Cluster near-duplicate paragraphs using MinHash LSH with exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from rollbook.llm import batches
from rollbook.llm.tiles import Links, Tiles, link_in_tiles
from rollbook.operators.graph import connected_components
from rollbook.operators.skew import salted_lookup_join
from rollbook.storage.scratch import materialize, stores_result

BLOCK_ROWS = 250
# Maximum number of a tile's shingles compared in one matrix multiplication.
_MATRIX_COLUMNS = 4_096


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate paragraph detection.

    Attributes:
        threshold: Minimum Jaccard similarity between shingle sets. A shingle is `shingle_words`
            consecutive words, or the whole paragraph if it is shorter.
        recall: Minimum probability that a pair exactly at the threshold shares a band.
        max_bands: Maximum number of rows that a paragraph contributes to the band join.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_bands: int = 20

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest, most selective bands that meet `recall`."""
        for rows_per_band in range(32, 0, -1):
            miss_prob = max(1 - self.threshold**rows_per_band, 1e-12)
            if miss_prob**self.max_bands <= 1 - self.recall:
                return ceil(log(1 - self.recall) / log(miss_prob)), rows_per_band
        raise ValueError(
            f"{self.max_bands} bands cannot reach a recall of {self.recall}"
        )

    def band_keys(
        self, word_hashes: np.ndarray, word_offsets: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute one row of band hashes per paragraph, given its word offset and word count."""
        num_bands, rows_per_band = self.banding()
        shingle_counts = self._shingle_counts(word_counts)
        shingle_offsets = batches.sizes_to_offsets(shingle_counts)[:-1]
        padded = np.pad(word_hashes, (0, self.shingle_words - 1))
        windows = batches.window_hashes(padded, self.shingle_words)[
            batches.concat_ranges(word_offsets, shingle_counts)
        ]
        for width in range(1, self.shingle_words):
            is_short = word_counts == width
            words = word_hashes[
                batches.concat_ranges(word_offsets[is_short], word_counts[is_short])
            ]
            windows[shingle_offsets[is_short]] = batches.window_hashes(words, width)[
                ::width
            ]
        shingle_hashes = batches.mix64(windows).astype(np.uint32)
        multipliers = (
            batches.mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
            | 1
        )
        keys = np.tile(
            np.arange(num_bands, dtype=np.uint64) << 32, (len(word_offsets), 1)
        )
        for i, multiplier in enumerate(multipliers.astype(np.uint32)):
            min_hashes = np.minimum.reduceat(
                shingle_hashes * multiplier, shingle_offsets
            )
            keys[:, i // rows_per_band] = batches.mix64(
                keys[:, i // rows_per_band] + min_hashes
            )
        return keys

    def needed_bands(self, word_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the `band_keys` needed to find each paragraph's near-duplicates.

        A very small shingle set can only match an identical set, so the first band is sufficient.
        """
        shingle_counts = self._shingle_counts(word_counts)
        allows_inexact_match = self.reached(shingle_counts, 2 * shingle_counts + 1)
        return allows_inexact_match[:, None] | (np.arange(self.banding()[0]) == 0)

    def shingles(self, paragraph: bytes) -> set[tuple[bytes, ...]]:
        words = paragraph.lower().split()
        return set(zip(*(words[i:] for i in range(self.shingle_words)))) or {
            tuple(words)
        }

    def reached(self, intersection_size, total_size):
        """Check the Jaccard threshold, where `total_size` is the sum of the two set sizes."""
        return intersection_size / (total_size - intersection_size) >= self.threshold

    def _shingle_counts(self, word_counts: np.ndarray) -> np.ndarray:
        return np.maximum(word_counts - self.shingle_words + 1, 1)


@stores_result
def cluster_paragraphs(
    paragraphs: DataFrame, similarity: Similarity, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `node` and `component` for each paragraph with a near-duplicate in a shared bucket.

    `paragraphs` must be materialized, with one row per distinct text and the columns `node`,
    `text`, `copies` (occurrence count) and `buckets`.

    Each bucket member is first verified against the pivot, the bucket's most frequent paragraph,
    which resolves nearly all of them. Members left outside the bucket's largest component are then
    verified against all others. This preserves connectivity without comparing pairs inside that
    component.
    """
    members = paragraphs.select("node", "copies", explode("buckets").alias("bucket"))
    texts = paragraphs.select("node", col("text").cast("binary"))
    edges = materialize(_links_to_pivots(members, texts, similarity))
    components = materialize(connected_components(edges))
    unresolved = materialize(
        _unresolved_bucket_members(members, components).join(texts, "node")
    )
    if unresolved.isEmpty():
        return components
    extra_edges = link_in_tiles(
        unresolved, lambda tiles: _similar_pairs(tiles, similarity), block_rows
    )
    return connected_components(edges.union(extra_edges))


def _links_to_pivots(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            map(similarity.shingles, side.to_pylist()) for side in (left, right)
        )
        results = [
            similarity.reached(len(a & b), len(a) + len(b))
            for a, b in zip(*shingle_sets)
        ]
        return pa.array(results, pa.bool_())

    pivots = members.groupBy("bucket").agg(
        F.max(struct("copies", "node"))["node"].alias("b")
    )
    pairs = salted_lookup_join(members, pivots, ["bucket"], spread_by="node").filter(
        "node != b"
    )
    pairs = materialize(pairs.select(col("node").alias("a"), "b").distinct())
    with_text_a = pairs.join(texts.toDF("a", "text_a"), "a")
    text_pairs = salted_lookup_join(
        with_text_a, texts.toDF("b", "text_b"), ["b"], spread_by="a", like=pairs
    )
    return text_pairs.select(
        "a", when(is_similar("text_a", "text_b"), col("b")).alias("b")
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, plus probe rows for those outside the largest."""
    labeled = members.join(components, "node", "left")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "node"))
    )
    unresolved_buckets = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
        # Skip two-member buckets: their only pair was already verified in the pivot pass.
        .filter("size > largest.count AND size > 2")
    )
    outside_largest = col("component") != col("largest.component")
    probe_flags = array_distinct(array(lit(False), outside_largest))
    unresolved = salted_lookup_join(
        labeled, unresolved_buckets, ["bucket"], "inner", spread_by="node"
    )
    return unresolved.select("bucket", "node", explode(probe_flags).alias("probe"))


def _similar_pairs(tiles: Tiles, similarity: Similarity) -> Iterator[Links]:
    """Yield similar (indexed, probe) pairs, counting shared shingles by matrix multiplication."""
    for start, probe_start, end in zip(tiles.starts, tiles.middles, tiles.ends):
        shingle_sets = [
            similarity.shingles(text)
            for text in tiles.rows["text"][start:end].to_pylist()
        ]
        num_indexed = probe_start - start
        common_shingles = set().union(*shingle_sets[:num_indexed]) & set().union(
            *shingle_sets[num_indexed:]
        )
        vocab = {shingle: idx for idx, shingle in enumerate(common_shingles)}
        shingle_ids = [
            [vocab[shingle] for shingle in shingles & common_shingles]
            for shingles in shingle_sets
        ]
        rows = np.repeat(
            np.arange(len(shingle_sets)), [len(ids) for ids in shingle_ids]
        )
        chunk_ids, columns = np.divmod(
            np.fromiter(chain(*shingle_ids), np.int64), _MATRIX_COLUMNS
        )

        intersection_sizes = np.zeros((num_indexed, end - probe_start))
        for chunk_id in range(ceil(len(vocab) / _MATRIX_COLUMNS)):
            matrix = np.zeros(
                (len(shingle_sets), min(len(vocab), _MATRIX_COLUMNS)), np.float32
            )
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            intersection_sizes += matrix[:num_indexed] @ matrix[num_indexed:].T
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        is_similar = similarity.reached(
            intersection_sizes, np.add.outer(sizes[:num_indexed], sizes[num_indexed:])
        )
        indexed, probes = np.nonzero(is_similar)
        yield start + indexed, probe_start + probes
