import random
import re
from collections import defaultdict

import numpy as np
import pytest

from rollbook.llm import batches
from rollbook.llm.decontamination import (
    INDEX_BYTES,
    benchmark_leaks,
    remove_leaked_spans,
    drop_leaking_documents,
    find_leaks,
)
from tests.llm import corpus
from tests.llm.corpus import (
    assert_result,
    assert_rewrites,
    to_multiset,
    make_documents_df,
    generate_text,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean, spans array<struct<start:int,end:int>>"
)


def reference_decontaminate(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = WORD.findall(corpus.lower(text))
        for pos in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[pos : pos + 10])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        word_matches = list(WORD.finditer(corpus.lower(text)))
        words, hit_positions, matched_ids = (
            [match[0] for match in word_matches],
            set(),
            set(),
        )
        for size in ngram_sizes:
            for pos in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[pos : pos + size])):
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids
        offsets = [*(match.start() for match in word_matches), len(text or "")]
        spans = [
            (offsets[start], offsets[end])
            for start, end in corpus.spans_of(hit_positions)
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), spans


def make_test_corpus():
    rng = random.Random(0)
    long_text = generate_text(rng, 30)
    other_text = generate_text(rng, 14)
    null_id_text = generate_text(rng, 10)
    words = long_text.split()
    items = [
        (2, long_text),
        (10, other_text),
        (10, "Short, item"),
        (9, " ".join(words[5:20])),
    ]
    items += [(None, null_id_text), (4, None), (5, "?!"), (6, "ÉCOLE"), (2, long_text)]
    texts = [
        f"{generate_text(rng, 9)}. {long_text}!\n{generate_text(rng, 5)}",
        "--".join(words[3:13]).replace("an", "AN") + " " + other_text,
        " ".join(words[:9]),
        " ".join(words[9:25]) + " short ITEM short item",
        f"{generate_text(rng, 3)} short",
        f"item {null_id_text}",
        f"{generate_text(rng, 60_000)} {other_text} {generate_text(rng, 3)}",
        *corpus.EDGE_CASE_TEXTS,
    ]
    return corpus.with_edge_case_rows(corpus.assign_doc_ids(texts)), items


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 400], ids=["one scan", "several"])
def test_find_leaks_matches_reference_regardless_of_index_size(spark, index_bytes):
    docs, items = make_test_corpus()
    leaks_df = find_leaks(
        make_documents_df(spark, docs),
        make_documents_df(spark, items, "item_id"),
        index_bytes=index_bytes,
    )
    assert to_multiset(leaks_df) == to_multiset(reference_decontaminate(docs, items))


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    docs, items = make_test_corpus()
    docs = [doc for doc in docs if len(doc[1] or "") < 1_000]
    monkeypatch.setattr(
        batches.TokenizedChunk,
        "hashes",
        lambda chunk: np.zeros(len(chunk.rows), np.uint64),
    )
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_documents_df(spark, items, "item_id")
    )
    assert to_multiset(leaks_df) == to_multiset(reference_decontaminate(docs, items))


def test_removes_contaminated_documents_or_spans(spark):
    docs, items = make_test_corpus()
    benchmark_df = make_documents_df(spark, items, "item_id")
    spans_per_doc = [result[-1] for result in reference_decontaminate(docs, items)]
    clean_docs = [doc for doc, spans in zip(docs, spans_per_doc) if not spans]
    assert_rewrites(
        spark, lambda df: drop_leaking_documents(df, benchmark_df), docs, clean_docs
    )
    redacted_docs = [
        (i, corpus.remove_spans(text, spans))
        for (i, text), spans in zip(docs, spans_per_doc)
    ]
    assert_rewrites(
        spark, lambda df: remove_leaked_spans(df, benchmark_df), docs, redacted_docs
    )


def test_benchmark_leaks_matches_reference(spark, corpus_dir):
    tables = (
        corpus.read_documents(corpus_dir, name) for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            corpus.sha256(",".join(ids)),
            n_hit > 0,
            spans,
        )
        for doc_id, n_words, n_hit, ids, spans in reference_decontaminate(*tables)
    ]
    assert any(row[5] for row in expected)
    assert_result(benchmark_leaks(spark, corpus_dir), SCHEMA, expected)


def test_handles_empty_documents_or_benchmark(spark, tmp_path):
    assert_result(
        benchmark_leaks(spark, corpus.write_tables(tmp_path, [], [(1, "a")])),
        SCHEMA,
        [],
    )
    leaks_df = benchmark_leaks(spark, corpus.write_tables(tmp_path, [(1, "a b")]))
    assert_result(leaks_df, SCHEMA, [(1, 2, 0, 0, corpus.sha256(""), False, [])])
