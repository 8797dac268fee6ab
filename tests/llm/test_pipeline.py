import random

import corpus_pipeline
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import assert_result, generate_text

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>, text string"


def write_test_corpus(output_dir) -> tuple[str, dict[int, str]]:
    """Write tables that exercise every stage; return their directory and the expected texts."""
    rng = random.Random(0)
    clean = {doc_id: generate_text(rng, 600) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(rng, 80).replace(" ", "### ")
        for doc_id in range(100, 130)
    }
    footer = generate_text(rng, 8)
    benchmark_text = generate_text(rng, 20)
    docs = (
        clean
        | low_quality
        | {doc_id: f"{clean[doc_id]}\n{footer}" for doc_id in (1, 2, 3)}
    )
    # This footer does not affect line deduplication, since the first stage drops the document.
    docs[129] += f"\n{footer}"
    docs |= {200: None, 201: "too short", 202: clean[5], 203: f"{clean[6]} again"}
    docs[204] = f"{generate_text(rng, 70)} {benchmark_text}"
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality][5:-5]]
    data_dir = corpus.write_tables(
        output_dir, list(docs.items()), [(1, benchmark_text)], labels
    )
    return data_dir, clean | {3: docs[3]}


def test_applies_every_stage_despite_repeated_shuffle_loss(
    spark, tmp_path, failed_tasks
):
    data_dir, expected = write_test_corpus(tmp_path)
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected.items())
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows)


def test_intermediate_stages_preserve_schema_and_shrink_corpus(spark, corpus_dir):
    docs_df = input_df = read_table(spark, corpus_dir, "documents")
    char_counts = [docs_df.selectExpr("sum(n_chars)").first()[0]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        char_counts.append(docs_df.selectExpr("sum(n_chars)").first()[0])
    assert char_counts == sorted(set(char_counts), reverse=True)


def test_handles_empty_tables(spark, tmp_path):
    assert_result(
        corpus_pipeline.run(spark, corpus.write_tables(tmp_path, [])), SCHEMA, []
    )
