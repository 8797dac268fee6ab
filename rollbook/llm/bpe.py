"""Byte-level BPE: encode documents to token ids, and decode ids to exactly the same bytes.

The tokenizers library operates on characters, so each byte is mapped to a printable character. A
token may hold part of a UTF-8 character, so decoding joins all bytes before converting them to text.

Encoding and decoding each take a single pass with no shuffle. Null texts and null id lists are
treated as empty. Each input row produces one output row, regardless of its `doc_id`.
"""

import base64
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, sha2, size
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from rollbook.llm import batches
from rollbook.llm.columns import array_sha256
from rollbook.llm.tokenizing import BYTE_LEVEL_PATTERN, SharedTokenizer, vocabulary_path
from rollbook.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def bytes_to_unicode() -> str:
    """Map each byte to its own character if visible, otherwise to the next unused one from U+0100."""
    fallback_chars = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored in the JSON format of the tokenizers library."""

    definition: str

    @classmethod
    def from_json(cls, path: str | Path) -> Self:
        return cls(Path(path).read_text("utf-8"))

    @classmethod
    def from_ranks(cls, path: str | Path, pattern: str = BYTE_LEVEL_PATTERN) -> Self:
        """Load a tiktoken file, where each line holds a Base64 token and its rank (the token id)."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        byte_encoder = bytes_to_unicode()

        def to_unicode(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_encoder)

        pairs = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
        merges = [
            (to_unicode(pair[0]), to_unicode(pair[1]))
            for pair in pairs
            if len(pair) == 2
        ]
        token_to_id = {to_unicode(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        regex_split = pre_tokenizers.Split(Regex(pattern), "isolated")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([regex_split, byte_level])
        return cls(tokenizer.to_str())

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes of each token, indexed by id. Unused ids are null."""
        definition = json.loads(self.definition)
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        vocab_items = definition["model"]["vocab"].items()
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab_items
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = False,
    decoded: bool = False
) -> DataFrame:
    """Tokenize the full text of each document, returning `doc_id` and token `ids`.

    Args:
        offsets: Add each token's `starts` and `ends` in code points. If a character is split across
            tokens, each of them spans the whole character.
        decoded: Add the bytes that the ids decode to, to check the round trip in the same pass.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, vocabulary.definition)
    token_bytes = vocabulary.token_bytes()

    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": tokenizer.encode(batch["text"]),
            }
            if offsets:
                columns |= _character_offsets(columns["ids"], token_bytes)
            if decoded:
                columns["decoded"] = _decode(columns["ids"], token_bytes)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""
    schema += ", decoded binary" if decoded else ""
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id`, the `decoded` bytes and their `text`.

    If the ids start or end mid-character, the bytes are exact and the text contains U+FFFD. Both
    are null if any id is null or out of vocabulary.
    """
    token_bytes = vocabulary.token_bytes()
    decode_udf = batches.chunked_udf(lambda ids: _decode(ids, token_bytes), "binary")
    text = make_valid_utf8(col("decoded").cast("string"))
    return encoded.select("doc_id", decode_udf("ids").alias("decoded")).withColumn(
        "text", text
    )


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the final merge pair for a token, or more parts if merging by rank never produces it.

    Wherever a token is produced in a text, its bytes merge exactly as they do in isolation. One
    pair per token, in rank order, therefore gives the library the same merges as the ranks do.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _decode(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    pieces = token_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    )
    return pc.binary_join(
        batches.list_array(batches.sizes_to_offsets(batches.lengths(ids)), pieces), b""
    )


def _character_offsets(
    ids: pa.ListArray, token_bytes: pa.Array
) -> dict[str, pa.ListArray]:
    data, text_offsets = batches.concat_bytes(_decode(ids, token_bytes))
    token_offsets = batches.sizes_to_offsets(
        batches.lengths(token_bytes)[ids.values.to_numpy()]
    )
    base_offsets = np.repeat(text_offsets[:-1], batches.lengths(ids))
    starts = batches.count_utf8_chars(data, base_offsets, token_offsets[:-1] + 1) - 1
    ends = batches.count_utf8_chars(data, base_offsets, token_offsets[1:])
    list_offsets = ids.offsets.to_numpy()
    return {
        "starts": batches.list_array(list_offsets, starts),
        "ends": batches.list_array(list_offsets, ends),
    }


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(
        vocabulary_path(MULTILINGUAL_RANKS, vocabulary_dir)
    )
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        array_sha256(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
