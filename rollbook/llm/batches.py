"""Array helpers for the Arrow batches that Spark passes to a task.

Batches are processed in chunks of a few megabytes, so a task's memory usage depends on its longest
text rather than on its partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_SIZE = 2**21

# Lookup tables for word bytes: all except ASCII whitespace, or letters, digits and non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into consecutive chunks, each smaller than `limit` excluding its last item."""
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)]))


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the item count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes or list items of `column`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(lengths(batch[column]), limit)
        )


def group_starts(*keys: pa.Array | np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal integer keys."""
    changes = [np.diff(np.asarray(key)) != 0 for key in keys]
    return np.flatnonzero(np.append(len(keys[0]) > 0, np.any(changes, axis=0)))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows, buffering each batch's last group until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = group_starts(*combined.select(keys).columns)[-1]
        buffered = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from buffered


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = CHUNK_SIZE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts or lists one chunk at a time."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(values[row_slice])
                for row_slice in chunk_slices(lengths(values), limit)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into `n_rows` lists by their row indices, which must be in ascending order."""
    return list_array(np.searchsorted(row_indices, np.arange(n_rows + 1)), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_bytes(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    byte_strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return terminator.join([*byte_strings, b""]), sizes_to_offsets(
        lengths(texts) + len(terminator)
    )


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.translate(table), np.bool_)


def count_utf8_chars(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the UTF-8 characters that start within each byte range."""
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    n_continuations = np.searchsorted(continuation_offsets, ends) - np.searchsorted(
        continuation_offsets, starts
    )
    return (ends - starts - n_continuations).astype(np.int32)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def low_byte_masks(counts: np.ndarray) -> np.ndarray:
    """Return bitmasks that select the lowest `counts` bytes of `uint64_windows` values."""
    return _LOW_BYTE_MASKS[counts.clip(0, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def slice_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each range."""
    windows = uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(windows[starts] & low_byte_masks(sizes)) + sizes.astype(np.uint64)
    if len(long_indices := np.flatnonzero(sizes > 8)):
        n_extra_lanes = (sizes[long_indices] - 1) // 8
        lane_offsets = 8 * concat_ranges(np.ones_like(n_extra_lanes), n_extra_lanes)
        lane_starts = np.repeat(starts[long_indices], n_extra_lanes) + lane_offsets
        lanes = windows[lane_starts] & low_byte_masks(
            np.repeat(ends[long_indices], n_extra_lanes) - lane_starts
        )
        lane_hashes = mix64(lanes + mix64(lane_offsets.astype(np.uint64)))
        hashes[long_indices] += np.add.reduceat(
            lane_hashes, sizes_to_offsets(n_extra_lanes)[:-1]
        )
    return hashes


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling sub-windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes."""
    return sliding_reduce(lambda left, right: mix64(left) + right, hashes, width)


def build_hash_index(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Build a hash index for `matches`, stored as plain arrays that can be broadcast.

    An occupancy table filters out nearly all absent hashes before the binary search.
    """
    order = np.argsort(hashes, kind="stable")
    occupied = np.zeros(1 << max(18, (8 * len(hashes)).bit_length()), np.bool_)
    occupied[hashes & len(occupied) - 1] = True
    return {
        "hashes": hashes[order],
        "entries": order.astype(np.int32),
        "occupied": occupied,
    }


def matches(index: dict, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of a position in `hashes` and a matching index entry, in chunks."""
    probes = np.flatnonzero(index["occupied"][hashes & len(index["occupied"]) - 1])
    match_starts = np.searchsorted(index["hashes"], hashes[probes])
    match_counts = (
        np.searchsorted(index["hashes"], hashes[probes], "right") - match_starts
    )
    for chunk in chunk_slices(match_counts, CHUNK_SIZE):
        entries = index["entries"][
            concat_ranges(match_starts[chunk], match_counts[chunk])
        ]
        yield np.repeat(probes[chunk], match_counts[chunk]), entries


class TokenizedChunk:
    """A chunk of texts split into ASCII-lowercased words, indexed consecutively across texts.

    Attributes:
        data: The concatenated bytes of the texts, each followed by a line feed.
        offsets: The start offset of each text in `data`, followed by the final end offset.
        starts, ends: The byte offsets of each word in `data`.
        first: The index of each text's first word, followed by the total word count.
        rows: The index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        data, self.offsets = concat_bytes(texts, b"\n")
        self.data = data.lower()
        self._edges = np.flatnonzero(
            np.diff(byte_mask(self.data, alphabet), prepend=False)
        )
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return slice_hashes(self.data, self.starts, self.ends)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return binary_array(self.data, np.append(self._edges, len(self.data))).take(
            2 * word_indices
        )

    def fit(self, word_indices: np.ndarray, width: int) -> np.ndarray:
        """Check whether the window of `width` words starting at each index stays within one text."""
        return word_indices + width <= self.first[self.rows[word_indices] + 1]

    def span(
        self, first: np.ndarray, last: np.ndarray, *, with_gap: bool = False
    ) -> dict:
        """Return `start` and `end` of words `first` to `last`, as code point offsets in their text.

        If `with_gap` is set, each span extends to the next word or to the end of its text.
        """
        row_indices = self.rows[first]
        ends = self.ends[last]
        if with_gap:
            next_starts = np.append(self.starts, len(self.data))[last + 1]
            ends = np.minimum(next_starts, self.offsets[row_indices + 1] - 1)
        byte_bounds = np.stack([self.starts[first], ends])
        return dict(
            zip(
                ("start", "end"),
                count_utf8_chars(self.data, self.offsets[row_indices], byte_bounds),
            )
        )
