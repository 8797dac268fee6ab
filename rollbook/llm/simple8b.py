"""Simple-8b encoding (Anh and Moffat, 2010): pack as many integers as fit into each 64-bit word.

A word's top four bits are its selector, which determines the layout of the other 60 bits. The first
value is stored in the lowest bits. Selectors 0 and 1 encode runs of zeros and have no payload.

Values wider than 60 bits are escaped: a word with selector 0 and the value's top four bits as its
payload precedes the word that holds the remaining bits.

Each block of `BLOCK_VALUES` values starts a new word, whose offset is recorded. Blocks can
therefore be decoded independently and encoded in parallel.
"""

import numpy as np

BLOCK_VALUES = 480
PAYLOAD_BITS = 60
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (PAYLOAD_BITS // COUNTS).astype(np.uint64)

_PAYLOAD_MASK = 2**PAYLOAD_BITS - 1


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint64 values, returning the packed words and the word offset of each block."""
    best_selectors = _densest_selectors(values)
    is_word_start = np.zeros(len(values), np.bool_)
    block_starts = cursors = np.arange(0, len(values), BLOCK_VALUES)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(values))]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, width in _layouts(selectors):
        offsets = word_starts[word_indices]
        words[word_indices] |= (
            sum(values[offsets + i] << i * width for i in range(count)) & _PAYLOAD_MASK
        )

    escape_indices = np.flatnonzero(values[word_starts] > _PAYLOAD_MASK)
    words = np.insert(
        words, escape_indices, values[word_starts[escape_indices]] >> PAYLOAD_BITS
    )
    return words, np.searchsorted(
        np.insert(word_starts, escape_indices, word_starts[escape_indices]),
        block_starts,
    )


def unpack(
    words: np.ndarray, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the values at positions [`start`, `stop`), decoding only the blocks that hold them."""
    block_bounds = np.append(block_offsets, len(words))
    words = words[
        block_bounds[start // BLOCK_VALUES] : block_bounds[-(-stop // BLOCK_VALUES)]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    is_escape = (selectors == 0) & (words > 0)
    counts = np.where(is_escape, 0, COUNTS[selectors])
    word_starts = np.cumsum(counts) - counts

    values = np.zeros(counts.sum(), np.uint64)
    for word_indices, count, width in _layouts(selectors):
        offsets = word_starts[word_indices]
        payloads = words[word_indices]
        for i in range(count):
            values[offsets + i] = payloads >> i * width & 2**width - 1
    values[word_starts[is_escape]] |= words[is_escape] << PAYLOAD_BITS
    return values[start % BLOCK_VALUES :][: stop - start]


def _layouts(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, value count, bit width) for each selector in use that has a payload."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(COUNTS)) * WIDTHS
    )
    return [
        (np.flatnonzero(selectors == s), int(COUNTS[s]), int(WIDTHS[s]))
        for s in used_selectors
    ]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within its block."""
    min_selectors = np.searchsorted(1 << WIDTHS, values, "right").astype(np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_count = COUNTS[selector] - COUNTS[selector + 1]
        min_selectors = np.maximum(
            min_selectors[:-extra_count], min_selectors[extra_count:]
        )
        fits = (min_selectors <= selector) & (
            remaining_in_block[: len(min_selectors)] >= int(COUNTS[selector])
        )
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors
