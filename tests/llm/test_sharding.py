import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, substring

from rollbook.llm import sharding
from rollbook.llm.sharding import (
    SHARD_PLACES_SQL,
    assign_shards,
    document_shards,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import assert_result, make_documents_df, generate_text
from tests.support import settings

SCHEMA = (
    "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int"
)


def make_test_corpus():
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(300)]
    return corpus.assign_doc_ids([*texts, *[texts[0]] * 150, *corpus.EDGE_CASE_TEXTS])


def assert_equals_sql(spark, data_dir):
    texts = dict(corpus.read_documents(data_dir))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = [
            (
                doc_id,
                size,
                zlib.crc32((texts[doc_id] or "").encode()),
                "bytes",
                shard,
                slot,
                None,
            )
            for doc_id, size, shard, slot in conn.sql(SHARD_PLACES_SQL).fetchall()
        ]
    assert_result(document_shards(spark, data_dir), SCHEMA, expected)


def test_document_shards_matches_sql(spark, corpus_dir, jvm_only):
    assert_equals_sql(spark, corpus_dir)


@pytest.mark.parametrize(
    "docs",
    [make_test_corpus(), [], [(1, None)], [(1, "a"), (2, "b" * 10**6), (3, "c")]],
    ids=["odd", "empty", "one row", "one huge row"],
)
def test_shard_assignment_is_independent_of_range_partitioning(
    spark, tmp_path, as_if_large, docs
):
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_equals_sql(spark, corpus.write_tables(tmp_path, docs))


def test_size_and_checksum_are_computed_from_sharded_text(spark, tmp_path, monkeypatch):
    # The text is synthetic and is deliberately truncated for this test.
    def assign_and_truncate(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn(
            "text", substring("text", 1, 5)
        )

    monkeypatch.setattr(sharding, "assign_shards", assign_and_truncate)
    (row,) = document_shards(
        spark, corpus.write_tables(tmp_path, [(1, "whole text")])
    ).collect()
    assert (row.size, row.text_crc32) == (
        5 + sharding.RECORD_BYTES,
        zlib.crc32(b"whole"),
    )


def test_edge_case_rows_get_contiguous_slots_in_balanced_shards(spark, as_if_large):
    docs = corpus.with_edge_case_rows(make_test_corpus())
    extra_cols = [
        lit("kept").alias(name)
        for name in (*corpus.CONFLICTING_COLUMNS, "range", "shard")
    ]
    rows = assign_shards(
        make_documents_df(spark, docs).select("*", *extra_cols), 7
    ).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert {
        row[name] for row in rows for name in (*corpus.CONFLICTING_COLUMNS, "range")
    } == {"kept"}
    mean_shard_size = sum(row.size for row in rows) / 7
    max_doc_size = max(row.size for row in rows)
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    docs = make_test_corpus()
    write_shards(make_documents_df(spark, docs), str(tmp_path / "shards"), 5)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) == 5
    assert [(row["doc_id"], row["text"]) for row in written_rows] == sorted(docs)
