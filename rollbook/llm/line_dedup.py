"""Line deduplication: drop boilerplate lines shared by many documents, such as menus and footers.

A line's dedup key is its text with whitespace trimmed and ASCII letters lowercased. The 128-bit key
hashes are range-partitioned and sorted by document and position, so a single pass finds the
top-ranked document for each key. Results are joined back as bitmaps. Everything runs in the JVM.

Null or empty text counts as one empty line and is left unchanged. Rows with the same `doc_id` count
as one document. So do all rows with a null `doc_id`, which rank below every non-null ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_get,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    expr,
    isnull,
    length,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.columns import (
    WHITE_SPACE,
    bind,
    split_lines,
    lower_ascii,
    null_to_empty,
)
from rollbook.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    unused_column_name,
    with_findings,
    with_text,
)
from rollbook.operators.skew import find_oversized_keys
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize, stores_result

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ["hash_high", "hash_low"]


@stores_result
def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `doc_id`, `checksum`, `n_dropped` and a `keep` bitmap per document with lines to drop.

    A key that has at least `min_chars` code points and appears in at least `min_documents`
    documents is kept only in the document with the highest `doc_id`.

    Line `i` is kept if bit `i % 64` of word `i // 64` is set. The bitmap is a sparse map from word
    index to 64-bit word that omits words with all bits set.
    """
    duplicates = _find_duplicate_occurrences(
        materialize(_line_occurrences(docs, min_chars)), min_documents
    )
    bitmap_words = duplicates.groupBy(
        *DOCUMENT_KEY, shiftright("position", 6).alias("word")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    return bitmap_words.groupBy(*DOCUMENT_KEY).agg(
        F.sum(64 - bit_count("bits")).alias("n_dropped"),
        map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias(
            "keep"
        ),
    )


def apply_line_mask(text: Column, bitmap: Column) -> Column:
    """Join the lines whose bits are set with newlines. A null bitmap leaves the text unchanged."""

    def filter_lines(lines: Column) -> Column:
        word_indices = sequence(lit(0), shiftright(size(lines), 6))
        dense_bitmap = transform(
            word_indices, lambda idx: coalesce(bitmap[idx], lit(-1))
        )
        return bind(
            lambda bitmap_words: F.filter(
                lines, lambda _, i: bit_get(bitmap_words[shiftright(i, 6)], i % 64) == 1
            ),
            dense_bitmap,
        )

    return when(bitmap.isNull(), text).otherwise(
        array_join(bind(filter_lines, split_lines(text)), "\n")
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by `keep_bitmaps`. Documents are kept even if left empty."""
    findings_col = unused_column_name(docs)
    joined = with_findings(
        docs, keep_bitmaps(docs, min_chars, min_documents), findings_col
    )
    return with_text(
        joined, apply_line_mask(col("text"), col(findings_col)["keep"])
    ).drop(findings_col)


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, posexplode(split_lines("text")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    keyed_lines = lines.filter(length(trimmed) >= min_chars).withColumn(
        "key", lower_ascii(trimmed)
    )
    hash_exprs = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keyed_lines.select(*hash_exprs, *DOCUMENT_KEY, "position")


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the line occurrences to drop.

    Hot keys too large for one range partition are salted across several. Their top-ranked document
    and distinct document count are pre-aggregated, since no single partition has all their rows.
    """
    hot_key_rows = occurrences.join(
        broadcast(find_oversized_keys(occurrences, _HASH_COLUMNS)), _HASH_COLUMNS
    )
    hot_key_stats = hot_key_rows.groupBy(*_HASH_COLUMNS, "salts").agg(
        F.max("doc_id").alias("owner"),
        count_distinct(struct("doc_id")).alias("holders"),
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY, "position"), coalesce("salts", lit(1)))
    key_window = Window.partitionBy(*_HASH_COLUMNS, "salt")
    ranked = (
        # Safe to broadcast: like the hot keys, the stats have at most one row per shuffle partition.
        occurrences.join(broadcast(materialize(hot_key_stats)), _HASH_COLUMNS, "left")
        .withColumn("salt", salt)
        .repartitionByRange(*_HASH_COLUMNS, "salt")
        .sortWithinPartitions(*_HASH_COLUMNS, "salt", desc("doc_id"), "position")
        .withColumn("rank", dense_rank().over(key_window.orderBy(desc("doc_id"))))
        .withColumn("holders", coalesce("holders", F.max("rank").over(key_window)))
    )
    is_first = when(isnull("salts"), col("rank") == 1).otherwise(
        expr("doc_id <=> owner")
    )
    return ranked.filter(~is_first & (col("holders") >= min_documents))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts and the hash of its remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_findings(docs, keep_bitmaps(docs), "found").select(
        "doc_id",
        size(split_lines("text")).cast("bigint").alias("n_lines"),
        coalesce("found.n_dropped", lit(0)).alias("n_dropped"),
        sha2(apply_line_mask(null_to_empty("text"), col("found.keep")), 256).alias(
            "kept_sha256"
        ),
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= {MIN_CHARS} AND doc_id < max(doc_id) OVER same
        AND count(DISTINCT doc_id) OVER same >= {MIN_DOCUMENTS} AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id"""
