"""Benchmark decontamination: detect and remove benchmark text from training documents.

Texts are tokenized into alphanumeric words, with ASCII letters lowercased. An n-gram is
`ngram_size` consecutive words of a benchmark item, or the whole item if it is shorter. The n-gram
hashes are broadcast, each task looks up its documents' n-grams, and every hash match is verified
word by word.

Null text has no words. Each row gets its own result, regardless of `doc_id`. Items with the same
`item_id` count as one. Items with a null `item_id` still match, but are omitted from `item_ids`.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    sort_array,
    struct,
)

from rollbook.llm import batches
from rollbook.llm.batches import ALPHANUMERIC, TokenizedChunk
from rollbook.llm.columns import (
    SPANS,
    array_sha256,
    merge_spans,
    replace_spans,
    span_length,
)
from rollbook.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    unused_column_name,
    with_findings,
    with_text,
)
from rollbook.llm.sharding import assign_shards, text_size
from rollbook.sources.tables import read_tables
from rollbook.storage.scratch import materialize

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per broadcast. The resulting index is about eight times as large.
INDEX_BYTES = 16 * 2**20

_HIT_ARRAY_FIELDS = ("word_spans", "spans", "item_ids")
_HITS_SCHEMA = (
    f"n_words bigint, word_spans {SPANS}, spans {SPANS}, item_ids array<string>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and matched `spans` per document.

    A word is a hit if it is part of a matching n-gram. Each span extends from a hit up to the next
    unmatched word. `benchmark` must have `item_id` and `text` columns. If it exceeds
    `index_bytes`, it is split into shards of that size and the documents are scanned once per shard.
    """
    hits_df, hits_col = _with_hits(
        docs.select("doc_id", "text"), benchmark, ngram_size, index_bytes
    )
    n_hit = span_length(col(hits_col)["word_spans"]).alias("n_hit")
    return hits_df.select(
        "doc_id",
        f"{hits_col}.n_words",
        n_hit,
        f"{hits_col}.item_ids",
        f"{hits_col}.spans",
    )


def drop_leaking_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return only the documents for which `find_leaks` reports no hits."""
    hits_df, hits_col = _with_hits(docs, benchmark, ngram_size, index_bytes)
    return hits_df.filter(F.size(col(hits_col)["spans"]) == 0).drop(hits_col)


def remove_leaked_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return all documents with the spans reported by `find_leaks` removed."""
    hits_df, hits_col = _with_hits(docs, benchmark, ngram_size, index_bytes)
    return with_text(hits_df, replace_spans(col("text"), col(hits_col)["spans"])).drop(
        hits_col
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, index_bytes: int
) -> tuple[DataFrame, str]:
    """Add a `_HITS_SCHEMA` struct column and return the DataFrame and the new column's name."""
    hits_col = unused_column_name(docs)
    first_shard, *other_shards = _split_benchmark(benchmark, index_bytes)
    shard_hits = [_materialize_hits(docs, shard, ngram_size) for shard in other_shards]
    hits = _hits_column(_broadcast_index(first_shard, ngram_size))
    if not shard_hits:
        return docs.withColumn(hits_col, hits), hits_col

    agg_exprs = (
        flatten(collect_set(field)).alias(field) for field in _HIT_ARRAY_FIELDS
    )
    other_hits = (
        reduce(DataFrame.union, shard_hits).groupBy(*DOCUMENT_KEY).agg(*agg_exprs)
    )
    all_hits = {
        f: concat(hits[f], coalesce(col(hits_col)[f], array()))
        for f in _HIT_ARRAY_FIELDS
    }
    merged_hits = struct(
        hits["n_words"].alias("n_words"),
        merge_spans(all_hits["word_spans"]).alias("word_spans"),
        merge_spans(all_hits["spans"]).alias("spans"),
        sort_array(array_distinct(all_hits["item_ids"])).alias("item_ids"),
    )
    return (
        with_findings(docs, other_hits, hits_col).withColumn(hits_col, merged_hits),
        hits_col,
    )


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed `index_bytes` by less than one item."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    num_shards = ceil((items.agg(F.sum(text_size())).first()[0] or 0) / index_bytes)
    if num_shards <= 1:
        return [items]
    sharded = materialize(assign_shards(items, num_shards, order=["item_id", "text"]))
    return [
        sharded.filter(col("shard") == shard).select(*items.columns)
        for shard in range(num_shards)
    ]


def _materialize_hits(docs: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    index = _broadcast_index(items, ngram_size)
    hits_df = docs.select(*document_key(), _hits_column(index).alias("hits")).select(
        *DOCUMENT_KEY, "hits.*"
    )
    materialized = materialize(hits_df.filter(F.size("spans") > 0))
    index.destroy()
    return materialized


def _broadcast_index(items: DataFrame, ngram_size: int) -> Broadcast:
    """Broadcast the items' words, with start offsets and a hash index for each n-gram length."""
    table = items.toArrow()
    item_ids = table["item_id"].drop_null().unique().sort()
    item_indices = pc.index_in(table["item_id"], item_ids).fill_null(-1).to_numpy()
    words = TokenizedChunk(table["text"].combine_chunks(), ALPHANUMERIC)
    hashes = words.hashes()
    word_indices = np.arange(len(words.rows), dtype=np.int32)
    ngram_sizes = np.minimum(np.diff(words.first), ngram_size)[words.rows]
    ngrams_by_size = {}
    for size in np.unique(ngram_sizes).tolist():
        starts = word_indices[(ngram_sizes == size) & words.fit(word_indices, size)]
        ngrams_by_size[size] = starts, batches.build_hash_index(
            batches.window_hashes(hashes, size)[starts]
        )
    index = {
        "words": words.spelled(word_indices),
        "item_of_word": item_indices[words.rows],
        "item_ids": item_ids,
        "windows": ngrams_by_size,
    }
    return items.sparkSession.sparkContext.broadcast(index)


def _hits_column(index: Broadcast) -> Column:
    return batches.chunked_udf(lambda texts: _scan(texts, index.value), _HITS_SCHEMA)(
        "text"
    )


def _scan(texts: pa.Array, index: dict) -> pa.StructArray:
    words = TokenizedChunk(texts, ALPHANUMERIC)
    hashes = words.hashes()
    is_hit = np.zeros(len(hashes), np.bool_)
    row_item_pairs = np.empty(0, np.int64)
    for size, (item_starts, hash_index) in index["windows"].items():
        for doc_starts, entries in batches.matches(
            hash_index, batches.window_hashes(hashes, size)
        ):
            doc_pos, item_pos = (
                np.add.outer(starts, np.arange(size))
                for starts in (doc_starts, item_starts[entries])
            )
            is_equal = pc.equal(
                words.spelled(doc_pos.ravel()), index["words"].take(item_pos.ravel())
            )
            verified = np.asarray(is_equal).reshape(-1, size).all(axis=1) & words.fit(
                doc_starts, size
            )
            is_hit[doc_pos[verified]] = True
            item_indices = index["item_of_word"][item_pos[verified, 0]]
            packed_pairs = words.rows[doc_starts[verified]] << 32 | item_indices
            row_item_pairs = np.union1d(row_item_pairs, packed_pairs[item_indices >= 0])

    span_continues = np.append(
        is_hit[:-1] & is_hit[1:] & (np.diff(words.rows) == 0), False
    )[: len(is_hit)]
    first = np.flatnonzero(is_hit & ~np.roll(span_continues, 1))
    last = np.flatnonzero(is_hit & ~span_continues)
    rows = words.rows[first]
    word_offsets = (np.stack([first, last + 1]) - words.first[rows]).astype(np.int32)
    word_spans = batches.struct_array(start=word_offsets[0], end=word_offsets[1])
    spans = batches.struct_array(**words.span(first, last, with_gap=True))
    item_ids = index["item_ids"].take(row_item_pairs & 0xFFFFFFFF)
    return batches.struct_array(
        n_words=np.diff(words.first),
        word_spans=batches.lists_by_row(rows, word_spans, len(texts)),
        spans=batches.lists_by_row(rows, spans, len(texts)),
        item_ids=batches.lists_by_row(row_item_pairs >> 32, item_ids, len(texts)),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, spans and a summary of the matched items."""
    return find_leaks(*read_tables(spark, data_dir, "documents", "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        array_sha256(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
