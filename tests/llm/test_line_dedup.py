import random
from collections import defaultdict

import duckdb

from rollbook.llm.columns import WHITE_SPACE
from rollbook.llm.line_dedup import (
    DEDUPLICATED_LINES_SQL,
    deduplicated_lines,
    drop_repeated_lines,
    keep_bitmaps,
)
from tests.llm import corpus
from tests.llm.corpus import (
    assert_result,
    assert_rewrites,
    make_documents_df,
    generate_text,
)

SCHEMA = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
FOOTER = "Follow us on every Écran today"


def reference_dedup_lines(docs):
    def normalize(line):
        return corpus.lower(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in docs:
        yield doc_id, text and "\n".join(
            line for line in text.split("\n") if should_keep(line, doc_id)
        )


def make_test_corpus():
    rng = random.Random(0)
    line_pool = [generate_text(rng, 5) for _ in range(60)] + [
        "é" * 19,
        "é" * 20,
        "",
        " " * 30,
    ]
    line_pool += [FOOTER, f"\t{FOOTER.upper()}\r", FOOTER.lower(), f"{FOOTER}\xa0"] * 15
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(50)]
    long_text = "\n".join(
        FOOTER if i % 3 or i in (63, 192) else generate_text(rng, 4)
        for i in range(3_000)
    )
    return corpus.assign_doc_ids(
        [*texts, long_text, FOOTER, f"{FOOTER}\n", *corpus.EDGE_CASE_TEXTS]
    )


def run_reference_sql(data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(DEDUPLICATED_LINES_SQL).fetchall()


def test_drop_repeated_lines_matches_reference_on_skewed_data(spark, as_if_large):
    docs = corpus.with_edge_case_rows(make_test_corpus())
    assert_rewrites(spark, drop_repeated_lines, docs, list(reference_dedup_lines(docs)))


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    lines = [f"line {number}" for number in range(200)]
    lines[130] = lines[191] = FOOTER
    docs = [
        (1, "\n".join(lines)),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
        (4, "clean"),
    ]
    rows = keep_bitmaps(make_documents_df(spark, docs)).collect()
    actual = {row.doc_id: (row.n_dropped, row.keep) for row in rows}
    assert actual == {1: (2, {2: 2**63 - 1 - 2**2}), 2: (1, {0: ~1})}


def test_deduplicated_lines_matches_sql(spark, corpus_dir, jvm_only):
    assert_result(
        deduplicated_lines(spark, corpus_dir), SCHEMA, run_reference_sql(corpus_dir)
    )


def test_deduplicated_lines_matches_sql_on_edge_cases_and_empty_tables(spark, tmp_path):
    for docs in (make_test_corpus(), []):
        data_dir = corpus.write_tables(tmp_path, docs)
        assert_result(
            deduplicated_lines(spark, data_dir), SCHEMA, run_reference_sql(data_dir)
        )
