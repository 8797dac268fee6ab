"""SimHash near-deduplication: group the documents whose fingerprints differ in a few bits.

Fingerprints are deduplicated first, so exact duplicates cost one row. The distinct fingerprints are
linked by `pigeonhole.hamming_links`, and each group is a connected component of that graph.

Null text, or text without words, has fingerprint zero and is linked like any other. A row with a
null `doc_id` is grouped too, but ranks last: it is retained only if its group has no non-null ID.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm import batches
from rollbook.llm.columns import bind, lower_ascii, window_starts, split_words
from rollbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    unused_column_name,
    with_findings,
)
from rollbook.llm.pigeonhole import BITS, hamming_links
from rollbook.operators.graph import connected_components
from rollbook.operators.skew import salted_lookup_join
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize, stores_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id`, `checksum` and the bigint SimHash `fingerprint` for each document.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. Shingles are
    all sequences of `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A text
    with fewer words forms a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            tokens = (get(words, start + i) for i in range(shingle_words))
            return xxhash64(concat_ws(" ", *tokens))

        is_short = size(words).between(1, shingle_words)
        starts = when(is_short, array(lit(0))).otherwise(
            window_starts(words, shingle_words)
        )
        return transform(starts, hash_shingle_at)

    shingle_hashes = bind(hash_shingles, split_words(lower_ascii(col("text")))).alias(
        "hashes"
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, fingerprint bigint"
    return docs.select(*document_key(), shingle_hashes).mapInArrow(
        _majority_vote_bits, schema
    )


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `checksum`, `fingerprint`, `component_id` and `stays` for each document.

    `component_id` is the smallest `doc_id` in the connected component, where edges link
    fingerprints within Hamming distance `max_distance`. `stays` is true for that document.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words))
    edges = hamming_links(
        materialize(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    components = materialize(connected_components(edges).toDF("fingerprint", "group"))
    grouped = salted_lookup_join(
        fingerprints_df, components, ["fingerprint"], spread_by=DOCUMENT_KEY
    )
    grouped = materialize(grouped.withColumn("group", coalesce("group", "fingerprint")))

    sort_key = struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    group_stats = grouped.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    joined = salted_lookup_join(
        grouped, group_stats.filter("size > 1"), ["group"], spread_by=DOCUMENT_KEY
    )
    canonical = coalesce("first", sort_key)
    return joined.select(
        *DOCUMENT_KEY,
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        (canonical == sort_key).alias("stays"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each of the `near_duplicate_groups`.

    If that row has exact duplicates, only one copy is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(
        groups.groupBy(*DOCUMENT_KEY, "stays").count().filter("NOT stays OR count > 1")
    )
    findings_col = unused_column_name(docs)
    annotated = with_findings(docs, duplicates, findings_col)
    deduplicated = annotated.filter(isnull(findings_col))
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            annotated.filter(col(findings_col)["stays"]).dropDuplicates([findings_col])
        )
    return deduplicated.drop(findings_col)


def _majority_vote_bits(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(found, "hashes", batches.CHUNK_SIZE // BITS):
        shingle_counts = batches.lengths(batch["hashes"])
        hashes = batch["hashes"].flatten().to_numpy()
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bits_by_doc = np.split(bits, np.cumsum(shingle_counts)[:-1])
        votes = np.stack(
            [doc_bits.sum(axis=0, dtype=np.int32) for doc_bits in bits_by_doc]
        )
        majority = np.packbits(
            votes > shingle_counts[:, None] // 2, axis=1, bitorder="little"
        )
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", majority.view(np.int64).ravel()
        )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest `doc_id` in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
