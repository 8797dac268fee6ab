"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions, and assign them thresholds of at least -1 that sum to
`distance - m + 1`. Two fingerprints within `distance` are then within the threshold on at least one
partition (Qin, Wang, Xiao et al., 2018). Each fingerprint can therefore use its own thresholds,
skipping a partition with many candidates in exchange for a larger search radius on another.

The heuristics in this module affect only performance. The results are exact.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import batches
from rollbook.llm.tiles import Links, Tiles, link_in_tiles
from rollbook.storage.scratch import materialize

BITS = 64
# Wider partitions get one histogram per sub-partition, and these are assumed to be independent.
HISTOGRAM_BITS = 16
# Cost of shuffling one row, measured in comparisons.
SHUFFLE_COST = 100
BLOCK_ROWS = 1_000

Partition = list[int]


def hamming_links(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all fingerprints at most `distance` bits apart.

    `fingerprints` must be materialized, with distinct values in a bigint column `fingerprint`.
    `num_partitions` is the number of bit partitions and defaults to the cheapest for the row count.
    """
    num_partitions = num_partitions or choose_partition_count(
        fingerprints.count(), distance
    )
    partitions = group_bits(bit_correlations(fingerprints), num_partitions)
    # Broadcast size is bounded: under eight tables of at most 2**HISTOGRAM_BITS by `distance + 1`.
    broadcast_histograms = fingerprints.sparkSession.sparkContext.broadcast(
        _build_distance_histograms(fingerprints, partitions, distance)
    )
    step = max(
        1,
        batches.CHUNK_SIZE
        // 64
        // _count_probes(ceil(BITS / num_partitions), distance // num_partitions),
    )

    def generate_entries(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), step):
                yield from _generate_index_and_probe_entries(
                    values[start:][:step],
                    partitions,
                    broadcast_histograms.value,
                    distance,
                )

    def verify_candidates(tiles: Tiles) -> Iterator[Links]:
        values = tiles.rows["node"].to_numpy().view(np.uint64)
        probes_per_tile = tiles.ends - tiles.middles
        probes = batches.concat_ranges(tiles.middles, probes_per_tile)
        candidate_starts = np.repeat(tiles.starts, probes_per_tile)
        candidate_counts = np.repeat(tiles.middles - tiles.starts, probes_per_tile)
        for chunk in batches.chunk_slices(candidate_counts, batches.CHUNK_SIZE // 4):
            left = np.repeat(probes[chunk], candidate_counts[chunk])
            right = batches.concat_ranges(
                candidate_starts[chunk], candidate_counts[chunk]
            )
            is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
            yield left[is_match], right[is_match]

    entries_df = fingerprints.mapInArrow(
        generate_entries, "bucket bigint, node bigint, probe boolean"
    )
    return link_in_tiles(materialize(entries_df), verify_candidates, block_rows)


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count for uniform fingerprints. Larger inputs get fewer."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        num_probes = sum(
            _count_probes(width, (distance - i) // num_partitions)
            for i in range(num_partitions)
        )
        return (
            num_partitions + num_probes
        ) * SHUFFLE_COST + num_probes * num_fingerprints / 2**width

    return min(range(2, max(2, min(distance + 1, BITS)) + 1), key=estimate_cost)


def bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    """Compute the absolute correlation of each pair of bits over all fingerprints."""

    def count_bit_pairs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((BITS + 1, BITS + 1))
        for batch in record_batches:
            bits = batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            augmented_bits = np.column_stack([bits, np.ones(len(bits))])
            pair_counts += augmented_bits.T @ augmented_bits
        yield pa.record_batch(
            {"cell": np.arange(pair_counts.size), "count": pair_counts.ravel()}
        )

    pair_counts = _aggregate_histogram(
        fingerprints, count_bit_pairs, (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    joint_probs = pair_counts[:BITS, :BITS] / max(pair_counts[BITS, BITS], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[Partition]:
    """Build partitions of near-equal width, greedily adding the most correlated bit to each."""
    off_diagonal = correlations * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        partition: Partition = []
        for _ in range(len(unassigned) // remaining_partitions):
            scores = off_diagonal[np.ix_(unassigned, partition or unassigned)]
            partition.append(
                unassigned.pop((scores.sum(1) if partition else scores.max(1)).argmax())
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each fingerprint using dynamic programming.

    `costs[partition, threshold + 1, fingerprint]` covers the thresholds from -1 to the distance.
    The result has one row per partition.
    """
    num_partitions, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], [
        np.arange(num_levels)[:, None].repeat(num_fingerprints, axis=1)
    ]
    for partition_id in range(1, num_partitions):
        candidate_costs = [
            costs[partition_id, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        min_costs = np.stack([cost.min(axis=0) for cost in candidate_costs])
        choices.append(np.stack([cost.argmin(axis=0) for cost in candidate_costs]))

    thresholds = np.empty((num_partitions, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_levels - 1)
    for partition_id in reversed(range(num_partitions)):
        budget = choices[partition_id][remaining, np.arange(num_fingerprints)]
        thresholds[partition_id], remaining = budget - 1, remaining - budget
    return thresholds


def _count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(threshold + 1))


def _project(values: np.ndarray, bits: Partition) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _split_partition(partition: Partition) -> list[Partition]:
    num_splits = ceil(len(partition) / HISTOGRAM_BITS)
    return [
        subpartition.tolist() for subpartition in np.array_split(partition, num_splits)
    ]


def _aggregate_histogram(
    fingerprints: DataFrame, count_fn, num_bins: int
) -> np.ndarray:
    """Sum the partial counts from each task into a fixed-size histogram."""
    partial_counts_df = fingerprints.mapInArrow(count_fn, "cell bigint, count double")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), num_bins)


def _build_distance_histograms(
    fingerprints: DataFrame, partitions: list[Partition], distance: int
) -> list[list[np.ndarray]]:
    """Build `table[d, value]` per sub-partition: how many fingerprints are `d` bits from `value`.

    The first table of each partition holds counts, and the rest hold relative frequencies.
    """
    subpartitions = [
        bits for partition in partitions for bits in _split_partition(partition)
    ]
    offsets = batches.sizes_to_offsets([2 ** len(bits) for bits in subpartitions])

    def count_values(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1])
        for batch in record_batches:
            for bits, offset in zip(subpartitions, offsets):
                np.add.at(
                    counts, offset + _project(batch["fingerprint"].to_numpy(), bits), 1
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    def build_distance_table(histogram: np.ndarray, normalize: bool) -> np.ndarray:
        table = np.zeros((distance + 1, len(histogram)), np.float32)
        table[0] = histogram / (max(histogram.sum(), 1) if normalize else 1)
        for bit in range(len(histogram).bit_length() - 1):
            table[1:] += table[:-1, np.arange(len(histogram)) ^ 1 << bit]
        return table

    histograms = iter(
        np.split(
            _aggregate_histogram(fingerprints, count_values, offsets[-1]), offsets[1:-1]
        )
    )
    return [
        [
            build_distance_table(next(histograms), normalize=i > 0)
            for i in range(len(_split_partition(partition)))
        ]
        for partition in partitions
    ]


def _estimate_threshold_costs(
    values: np.ndarray, partition: Partition, tables: list[np.ndarray]
) -> np.ndarray:
    """Estimate a partition's probe and candidate cost for each threshold, starting at -1."""
    counts, *frequencies = (
        table[:, _project(values, p)]
        for table, p in zip(tables, _split_partition(partition))
    )
    for frequency in frequencies:
        counts = np.stack(
            [
                (counts[: d + 1] * frequency[d::-1]).sum(axis=0)
                for d in range(len(counts))
            ]
        )
    num_probes = np.array(
        [[float(comb(len(partition), d))] for d in range(len(counts))]
    )
    return np.vstack(
        [np.zeros(len(values)), np.cumsum(counts + SHUFFLE_COST * num_probes, axis=0)]
    )


def _generate_index_and_probe_entries(
    values: np.ndarray,
    partitions: list[Partition],
    histograms: list[list[np.ndarray]],
    distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry per fingerprint and partition, plus the probes within its threshold."""

    def build_batch(
        buckets: np.ndarray, nodes: np.ndarray, probe: bool
    ) -> pa.RecordBatch:
        columns = [buckets, nodes, np.full(len(nodes), probe)]
        return pa.record_batch(columns, ["bucket", "node", "probe"])

    thresholds = allocate_thresholds(
        np.stack(
            [
                _estimate_threshold_costs(values, *args)
                for args in zip(partitions, histograms)
            ]
        )
    )
    for partition_id, partition in enumerate(partitions):
        buckets = partition_id << BITS // 2 | _project(values, partition)
        yield build_batch(buckets, values, probe=False)
        for num_flips in range(thresholds[partition_id].max() + 1):
            should_probe = thresholds[partition_id] >= num_flips
            bit_combinations = combinations(
                [1 << position for position in range(len(partition))], num_flips
            )
            masks = np.fromiter(map(sum, bit_combinations), np.int64)
            probe_buckets = np.bitwise_xor.outer(buckets[should_probe], masks).ravel()
            yield build_batch(
                probe_buckets, np.repeat(values[should_probe], len(masks)), probe=True
            )
