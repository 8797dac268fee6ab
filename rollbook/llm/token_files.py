"""Token files: the token ids of all documents as one Simple-8b stream, in ascending `doc_id` order.

Each task writes one range of documents to one file, in segments of about 1-2 MB. Parquet is only a
container for the segments, so that Spark can commit and split the files on any storage. Each
segment has these columns:

    part, first_token     file (partition) number, and token offset within that file
    n_tokens              number of token ids
    doc_ids, lengths      document ids, and the token count of each
    first_id, last_id     minimum and maximum `doc_id`, used for data skipping
    block_offsets         word offset of each block of 480 token ids
    words                 little-endian 64-bit words, in the format described in `simple8b`

A null text or list is treated as empty. Rows with a null `doc_id` sort first. Rows that share a
`doc_id` are all written, ordered by content hash.
"""

import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    spark_partition_id,
    xxhash64,
)

from rollbook.llm import batches, simple8b
from rollbook.llm.sharding import compute_partition_offsets
from rollbook.llm.tokenizing import SharedTokenizer, vocabulary_path
from rollbook.sources.tables import read_table
from rollbook.storage.filesystem import escape_glob
from rollbook.storage.scratch import create_scratch_folder, stores_result

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_PACKED_SCHEMA = (
    "first_token bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_offsets array<bigint>, words binary"
)
_SEGMENT_SCHEMA = f"{_PACKED_SCHEMA}, part int, first_id bigint, last_id bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<bigint>"
)
# Rows are large and already compressed, so the writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_texts(
    docs: DataFrame, folder: str, tokenizer_path: str | Path, end_id: int = END_ID
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new folder."""
    tokenizer = SharedTokenizer(
        docs.sparkSession, Path(tokenizer_path).read_text("utf-8")
    )

    def encode_with_end_id(texts: pa.Array) -> pa.ListArray:
        ids = tokenizer.encode(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(np.int64), offsets[1:], end_id
        )
        return batches.list_array(offsets + np.arange(len(offsets)), terminated_ids)

    _write_segments(
        docs.select("doc_id", col("text").alias("content")), folder, encode_with_end_id
    )


def write_ids(encoded: DataFrame, folder: str) -> None:
    """Write `doc_id` and `ids` (any 64-bit integers) to a new folder, dropping null token ids."""
    ids = array_compact(col("ids").cast("array<bigint>"))
    _write_segments(
        encoded.select("doc_id", ids.alias("content")), folder, lambda content: content
    )


def read_ids(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids` for each document in the files.

    `start` is the document's global token offset, and `ids_crc32` is computed over its token ids as
    little-endian 32-bit integers. If `between` is given, only the blocks of documents in that
    inclusive `doc_id` range are decoded.
    """
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(escape_glob(folder))
    partition_offset, _ = compute_partition_offsets(segments, "part", "n_tokens")
    segments = segments.withColumn("first_token", partition_offset + col("first_token"))
    if between:
        min_id, max_id = between
        segments = segments.filter(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )

    def decode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield from (
                _unpack_segment(segment, between) for segment in batch.to_struct_array()
            )

    return segments.mapInArrow(decode, _DOCUMENT_SCHEMA)


def _write_segments(
    df: DataFrame, folder: str, to_ids: Callable[[pa.Array], pa.ListArray]
) -> None:
    def encode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in batches.split_batches(record_batches, "content"):
            ids = to_ids(chunk["content"])
            values = ids.flatten().to_numpy()
            words, block_offsets = simple8b.pack(values.view(np.uint64))
            yield pa.record_batch(
                {
                    "first_token": [token_offset],
                    "n_tokens": [len(values)],
                    "doc_ids": batches.list_array([0, len(chunk)], chunk["doc_id"]),
                    "lengths": [batches.lengths(ids)],
                    "block_offsets": [block_offsets],
                    "words": [words.astype("<u8").tobytes()],
                }
            )
            token_offset += len(values)

    sort_keys = ["doc_id", xxhash64("content")]
    typed_df = df.withColumn("doc_id", col("doc_id").cast("bigint"))
    sorted_df = typed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = sorted_df.mapInArrow(encode, _PACKED_SCHEMA).select(
        "*",
        spark_partition_id().alias("part"),
        array_min("doc_ids").alias("first_id"),
        array_max("doc_ids").alias("last_id"),
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(folder)


def _unpack_segment(
    segment: pa.StructScalar, between: tuple[int, int] | None
) -> pa.RecordBatch:
    doc_ids = segment["doc_ids"].values
    boundaries = batches.sizes_to_offsets(segment["lengths"].values.to_numpy())
    if between:
        non_null_ids = doc_ids.drop_null().to_numpy()
        first = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
        end = max(
            first,
            doc_ids.null_count + np.searchsorted(non_null_ids, between[1], "right"),
        )
        doc_ids = doc_ids[first:end]
        boundaries = boundaries[first : end + 1]

    words = np.frombuffer(segment["words"].as_buffer(), "<u8")
    ids = simple8b.unpack(
        words, segment["block_offsets"].values.to_numpy(), boundaries[0], boundaries[-1]
    )
    offsets = boundaries - boundaries[0]
    ids_uint32 = ids.astype("<u4")
    checksums = [
        zlib.crc32(ids_uint32[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": boundaries[:-1] + segment["first_token"].as_py(),
            "n_tokens": np.diff(boundaries),
            "ids_crc32": np.array(checksums, np.int64),
            "ids": batches.list_array(offsets, ids.view(np.int64)),
        }
    )


@stores_result
def packed_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each one's offset, length and checksum."""
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/files"
    docs = read_table(spark, data_dir, "documents")
    write_texts(docs, output_dir, vocabulary_path(WORD_TOKENIZER, folder))
    return read_ids(spark, output_dir).drop("ids")
