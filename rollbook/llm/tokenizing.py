"""Tokenization of Arrow batches with the `tokenizers` library.

Most words in a corpus are repeats. If a tokenizer never looks across word boundaries, texts are
split into pieces at those boundaries, each new piece is encoded once, and its token ids are stored
in a fixed-size cache. The result is identical to encoding the whole text with the library.
"""

import json
import os
import re
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollbook.llm import batches

# Pre-tokenizer split patterns for byte-level vocabularies and for those that drop whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Uses about 90 MB per Python worker for vocabularies of up to 65,536 ids.
CACHE_SLOTS = 2**21
_KEY_LANES = 3
_CACHED_IDS = 8
# Limit the input per call: the library needs on the order of 100 bytes of memory per input byte.
_CALL_BYTES = 2**13

# Steps that respect word boundaries never split a plain word, and map its letters independently.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

_PUNCTUATION = ".,;:!?"
_IS_MARK, _IS_LETTER, _IS_BREAK = (
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (_PUNCTUATION, ascii_letters, " \n")
)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer for use inside Spark tasks, built from its JSON definition.

    The definition grows with the vocabulary, so it is broadcast. Each Python worker builds the
    tokenizer once and reuses it, along with its cache, for as long as it holds the broadcast.
    """

    def __init__(self, spark: SparkSession, definition: str):
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each text in full, without adding special tokens. Nulls yield empty lists."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


class Encoder:
    """A tokenizer with a direct-mapped cache of short pieces, keyed by their bytes."""

    def __init__(self, definition: str, slots: int = CACHE_SLOTS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _supports_piecewise_encoding(json.loads(definition))
        self._for_model = {
            ord(c): self._as_the_model_sees(c) for c in f" {_LATIN_LETTERS}"
        }
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._keys = np.zeros((slots, _KEY_LANES), np.uint64)
        self._ids = np.zeros((slots, _CACHED_IDS), id_type)
        self._counts = np.zeros(slots, np.uint8)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = batches.concat_bytes(texts)
        boundaries = (
            _piece_boundaries(data, offsets) if self._by_pieces else np.unique(offsets)
        )
        pieces = batches.binary_array(data, boundaries).dictionary_encode()
        ids = self._distinct_ids(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return batches.list_array(token_offsets, ids.values)

    def _distinct_ids(self, pieces: pa.Array) -> pa.ListArray:
        keys, fits_key = _cache_keys(pieces)
        slots = batches.mix64(batches.window_hashes(keys.T, _KEY_LANES)[0]) % len(
            self._keys
        )
        is_cached = fits_key & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        cached_ids = self._recall(slots[hits])
        new_ids = self._library_ids(pieces.take(misses))

        cacheable = np.flatnonzero(
            fits_key[misses] & (batches.lengths(new_ids) <= _CACHED_IDS)
        )
        target_slots, first_per_slot = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._remember(
            target_slots,
            keys[misses[cacheable[first_per_slot]]],
            new_ids.take(cacheable[first_per_slot]),
        )
        input_order = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return pa.concat_arrays([cached_ids, new_ids]).take(input_order)

    def _recall(self, slots: np.ndarray) -> pa.ListArray:
        counts = self._counts[slots]
        ids = self._ids[slots][np.arange(_CACHED_IDS) < counts[:, None]]
        return batches.list_array(
            batches.sizes_to_offsets(counts), ids.astype(np.int32)
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        counts = batches.lengths(ids)
        padded = np.zeros((len(slots), _CACHED_IDS), self._ids.dtype)
        padded[np.arange(_CACHED_IDS) < counts[:, None]] = ids.flatten().to_numpy()
        self._keys[slots], self._counts[slots], self._ids[slots] = keys, counts, padded

    def _library_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, passing plain words straight to the model (3x the full pipeline's speed)."""
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        tokenize = self._tokenizer.model.tokenize
        fallback_indices = []
        ids: list[list[int]] = [[] for _ in texts]
        for i, text in enumerate(texts):
            if self._by_pieces and _PLAIN_WORD.fullmatch(text):
                ids[i] = [
                    token.id for token in tokenize(text.translate(self._for_model))
                ]
            else:
                fallback_indices.append(i)

        for chunk in batches.chunk_slices(
            batches.lengths(pieces)[fallback_indices], _CALL_BYTES
        ):
            words = [texts[i] for i in fallback_indices[chunk]]
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            for word_index, token_id in zip(encoded.word_ids, encoded.ids):
                ids[fallback_indices[chunk.start + word_index]].append(token_id)
        return pa.array(ids, pa.list_(pa.int32()))

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether every tokenizer step is known to process pieces of a text independently."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition[stage]
            else []
        )

    def is_supported_split(step: dict) -> bool:
        is_known_pattern = step.get("pattern", {}).get("Regex") in (
            BYTE_LEVEL_PATTERN,
            WORD_LEVEL_PATTERN,
        )
        split_mode = step.get("behavior"), step.get("invert")
        return is_known_pattern and split_mode in [
            ("Isolated", False),
            ("Removed", True),
        ]

    def is_supported_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_supported_token(token: dict) -> bool:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        has_boundary_char = not set(token["content"]).isdisjoint(f"{_PUNCTUATION} \n")
        return not (
            is_context_sensitive or has_boundary_char or token["content"].isalpha()
        )

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        collapse_whitespace,
    ]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in supported_normalizers
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            is_supported_split(step) or is_supported_byte_level(step)
            for step in pre_tokenizers
        )
        and any(
            is_supported_split(step) or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and all(map(is_supported_token, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _piece_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of word-whitespace and letter-punctuation breaks."""
    padded = bytes(3) + data + bytes(1)
    codes = np.frombuffer(padded, np.uint8)
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    maybe_space = (codes[1:-2] == 0xC2) | ((codes[:-3] >= 0xE1) & (codes[:-3] <= 0xE3))
    after_word = batches.byte_mask(padded, batches.NON_SPACE)[2:-1] & ~maybe_space
    is_boundary = after_word & batches.byte_mask(padded, _IS_BREAK)[3:]
    is_boundary |= (
        batches.byte_mask(padded, _IS_LETTER)[2:-1]
        & batches.byte_mask(padded, _IS_MARK)[3:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width keys packing each piece's bytes and length, and a mask of those that fit."""
    sizes = batches.lengths(pieces)
    data = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
    lane_offsets = 8 * np.arange(_KEY_LANES)
    starts = np.minimum(
        batches.sizes_to_offsets(sizes)[:-1, None] + lane_offsets, len(data)
    )
    keys = batches.uint64_windows(data)[starts] & batches.low_byte_masks(
        sizes[:, None] - lane_offsets
    )
    keys[:, -1] |= sizes.astype(np.uint64) << 56
    return keys, sizes < 8 * _KEY_LANES
