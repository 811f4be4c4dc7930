"""Vectorized text processing on flat NumPy arrays: bytes, code points, words and word hashes."""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
SHORT_SLICE_BYTES = 32


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array, treating null lists as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def row_of(self, indices: np.ndarray) -> np.ndarray:
        """Map indices into ``values`` to their row indices."""
        return np.searchsorted(self.bounds, indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` values fits within one row."""
        return np.arange(width, len(self.values) + width) <= np.repeat(
            self.bounds[1:], self.lengths
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return each row as an Arrow binary value without copying its bytes."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of an Arrow string or binary array, treating nulls as empty."""
    if not len(texts):
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def space_padded_bytes(texts: pa.Array) -> Ragged:
    """Return each text's bytes padded with a space on both sides, so words in adjacent texts stay separate."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return utf8_bytes(
        pc.binary_join_element_wise(space, texts.fill_null(""), space, separator)
    )


def code_points(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Decode valid UTF-8 texts into code points and their byte offsets, including the end offset."""
    codepoints = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))
    return Ragged(codepoints, np.searchsorted(byte_offsets, texts.bounds)), byte_offsets


def all_characters() -> np.ndarray:
    """Return every code point as a NumPy string, for building lookup tables indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def find_word_boundaries(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's words. Delimiters are space and U+0009 to U+000D."""
    in_word = np.zeros(len(texts.values) + 2, bool)
    in_word[1:-1] = (texts.values != 0x20) & (
        (texts.values < 0x09) | (texts.values > 0x0D)
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def word_hashes(texts: Ragged) -> Ragged:
    """Return the 64-bit hashes of each text's words."""
    starts, ends = find_word_boundaries(texts)
    return Ragged(hash_slices(texts.values, starts.values, ends), starts.bounds)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice. Short slices are hashed in vectorized eight-byte steps."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    active = slice(None)
    for offset in range(0, SHORT_SLICE_BYTES, 8):
        chunk = uint64_view[starts[active] + offset] & LOW_BYTE_MASKS.take(
            lengths[active] - offset, mode="clip"
        )
        hashes[active] = combine(hashes[active], chunk)
        active = np.flatnonzero(lengths > offset + 8)
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * GOLDEN_GAMMA
    mixed += right
    for shift, factor in zip((30, 27), MIX_FACTORS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
