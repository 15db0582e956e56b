"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

Words are delimited by ASCII whitespace, and ASCII letters are lowercased before hashing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.ragged import Ragged, ranges, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return zero-padded 8-byte sliding windows as uint64, at offsets 0 to `len(data) + 8`."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=1)


def leading_bytes(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the first eight bytes of each span as a uint64, zero-padding shorter spans."""
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash the words of each text, in order. A null text yields an empty row."""
    text = Ragged.from_binary(pc.ascii_lower(texts))
    data = np.insert(text.values, text.bounds[1:], ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    hashes = _hash_spans(byte_windows(data), starts, boundaries[1::2] - starts)
    return Ragged(
        hashes, np.searchsorted(starts, text.bounds + np.arange(len(text) + 1))
    )


def _hash_spans(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = (
        leading_bytes(windows, starts, lengths)
        + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_chunk_counts)
        offsets = 8 * ranges(1, extra_chunk_counts)
        chunks = leading_bytes(
            windows, starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        chunks = mix64(chunks + offsets.view(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            chunks, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
    return mix64(hashes)


def shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's `width`-word shingles. Shorter texts yield one, or none if wordless."""
    words = word_hashes(texts)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width), 0)
    num_windows = max(len(padded) - width, 0)
    rolling_hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + num_windows]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = words.bounds[:-1] + width * np.arange(len(words))
    return Ragged.of_sizes(mix64(rolling_hashes[ranges(starts, counts)]), counts)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingle hashes as signed integers in ascending order."""
    hashes = shingle_hashes(texts, width)
    shingles = Ragged(hashes.values.view(np.int64), hashes.bounds)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])
