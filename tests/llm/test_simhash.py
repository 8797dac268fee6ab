import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rollbook.llm import pigeonhole
from rollbook.llm.simhash import drop_near_duplicates, simhash_groups
from rollbook.llm.tiles import spanning_forest
from tests.llm import corpus
from tests.llm.corpus import assert_result, assert_rewrites, generate_text, mutate_words

SCHEMA = "doc_id bigint, fingerprint string, component_id bigint"


def fingerprint(text: str | None) -> int:
    words = corpus.words(corpus.lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(max_distance: int):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def components_from_edges(nodes, edges) -> dict:
    edges = set(map(tuple, edges))
    return corpus.find_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )


def reference_simhash_clusters(docs) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = corpus.find_connected_components(
        (fp for _, fp in fingerprints), within_hamming_distance(3)
    )
    with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min((i for i, v in with_id if v in components[fp]), default=None),
        )
        for doc_id, fp in fingerprints
    ]


def make_test_corpus():
    rng = random.Random(0)
    revisions = [generate_text(rng, 400)]
    for _ in range(40):
        revisions.append(mutate_words(rng, revisions[-1], 1))
    texts = [
        generate_text(rng, 80),
        *revisions,
        *[revisions[0]] * 20,
        generate_text(rng, 60_000),
        *corpus.EDGE_CASE_TEXTS,
    ]
    return [
        *corpus.with_edge_case_rows(corpus.assign_doc_ids(texts)),
        (None, generate_text(rng, 30)),
    ]


def test_simhash_groups_matches_reference_on_edge_cases(spark, tmp_path, as_if_large):
    docs = make_test_corpus()
    expected = reference_simhash_clusters(docs)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_result(
        simhash_groups(spark, corpus.write_tables(tmp_path, docs)), SCHEMA, expected
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    rng = random.Random(1)
    first = generate_text(rng, 900)
    second = generate_text(rng, 50)
    third = generate_text(rng, 50)
    docs = [
        (5, first),
        (3, f"{first} more"),
        (None, first),
        (7, second),
        (7, second),
        (8, second),
    ]
    docs += [(7, third), (None, "alone"), (2, None), (1, " "), (4, "")]
    expected = [
        (3, f"{first} more"),
        (7, second),
        (7, third),
        (None, "alone"),
        (1, " "),
    ]
    assert_rewrites(spark, drop_near_duplicates, docs, expected)


@pytest.mark.parametrize(
    ("distance", "parts"), [(0, None), (3, 2), (3, 3), (3, 4), (6, None)]
)
def test_hamming_links_are_exact_for_skewed_bits_and_any_partitioning(
    spark, distance, parts
):
    rng = random.Random(2)
    # Most values share all but 20 bits, so some partitions are heavily skewed.
    values = [
        rng.getrandbits(20 if i % 5 else 64) << 44 & 2**64 - 1 for i in range(400)
    ]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64)
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints})).coalesce(2)
    edges = pigeonhole.hamming_links(df, distance, parts, block_rows=40).collect()
    assert components_from_edges(
        fingerprints.tolist(), edges
    ) == corpus.find_connected_components(
        fingerprints.tolist(), within_hamming_distance(distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    feasible = [t for t in product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1]
    for row in range(50):
        optimal = min(
            feasible, key=lambda ts: sum(costs[p, t + 1, row] for p, t in enumerate(ts))
        )
        assert tuple(thresholds[:, row]) == optimal


def test_correlated_bits_share_a_partition(spark):
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(0, 2, (2_000, 4)), 16) ^ (rng.random((2_000, 64)) < 0.2)
    fingerprints = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints})).coalesce(2)
    partitions = pigeonhole.group_bits(pigeonhole.bit_correlations(df), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_bit_partition_count_decreases_with_fingerprint_count():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (5, 8, 10)
    ] == [4, 3, 2]


def test_spanning_forest_preserves_components_with_minimal_edges():
    src, dst = np.random.default_rng(0).integers(-60, 60, (2, 90))
    forest = list(zip(*spanning_forest(src, dst)))
    components = components_from_edges(range(-60, 60), zip(src, dst))
    assert components_from_edges(range(-60, 60), forest) == components
    assert len(forest) == 120 - len(set(components.values()))


def test_simhash_groups_matches_reference(spark, corpus_dir):
    expected = reference_simhash_clusters(corpus.read_documents(corpus_dir))
    assert_result(simhash_groups(spark, corpus_dir), SCHEMA, expected)


def test_handles_empty_corpus(spark, tmp_path):
    assert_result(simhash_groups(spark, corpus.write_tables(tmp_path, [])), SCHEMA, [])
