"""Executor-side helpers that represent text batches as flat NumPy arrays of characters, words and hashes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Must be odd to have an inverse modulo 2**64.
ROLLING_BASE = 0x9E3779B97F4A7C15

# Sized so that the arrays built from one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 17


class Words(NamedTuple):
    """The tokenized words of a batch of texts, in order.

    Attributes:
        hashes: 64-bit hash of each word.
        rows: Index of the text that contains each word.
        starts, ends: Code point offsets of each word within its text, end exclusive.
        offsets: Index of each text's first word, followed by the total word count.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def windows(
        self, width: int, base: int = ROLLING_BASE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Rabin-Karp hash of every window of `width` words within a single text.

        A window's polynomial is the difference of two prefix sums, divided by the power of `base` at its start.
        """
        n_windows = len(self.hashes) - width + 1
        if n_windows <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        sums = prefix_sum(
            self.hashes * np.cumprod(np.full(len(self.hashes), base, np.uint64))
        )
        polynomials = (sums[width:] - sums[:-width]) * np.cumprod(
            np.full(n_windows, pow(base, -1, 2**64), np.uint64)
        )
        window_starts = np.flatnonzero(self.rows[:n_windows] == self.rows[width - 1 :])
        return window_starts, mix64(polynomials[window_starts])


def iter_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each covering one text of any size plus at most `max_bytes` more."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
        if start < stop
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points and the text offsets, padding each text with a space on both sides. Null counts as empty."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded], np.int64)
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), prefix_sum(
        lengths
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize on spaces, tabs and line breaks, without normalization."""
    code_points, text_offsets = to_code_points(texts)
    return _extract_words(
        code_points,
        text_offsets,
        (code_points != SPACE)
        & ((code_points < ord("\t")) | (code_points > ord("\r"))),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words."""
    code_points, text_offsets = to_code_points(pc.utf8_lower(texts))
    is_alphanumeric = np.char.isalnum(
        np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    )
    return _extract_words(code_points, text_offsets, is_alphanumeric.take(code_points))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    mixed = values.view(np.uint64) + np.uint64(ROLLING_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8)).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of 64 bits into a hash. The inverse of `to_bits`."""
    return np.packbits(bits.reshape(-1)).view(np.uint64)


def prefix_sum(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `values` along the first axis, with a leading zero."""
    totals = np.zeros(
        (len(values) + 1, *values.shape[1:]),
        np.uint64 if values.dtype == np.uint64 else np.int64,
    )
    np.cumsum(values, axis=0, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = prefix_sum(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _extract_words(
    code_points: np.ndarray, text_offsets: np.ndarray, is_word_char: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.searchsorted(starts, text_offsets)
    rows = np.repeat(np.arange(len(text_offsets) - 1), np.diff(offsets))

    # A code point has 21 bits. Each character adds a pseudorandom value that depends on its position in the word.
    position_encoded = (
        concat_ranges(np.zeros_like(starts), ends - starts) << 21
        | code_points[is_word_char]
    )
    hashes = mix64(
        np.add.reduceat(mix64(position_encoded), prefix_sum(ends - starts)[:-1])
    )
    text_starts = text_offsets[rows] + 1
    return Words(hashes, rows, starts - text_starts, ends - text_starts, offsets)
