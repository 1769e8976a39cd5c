"""Vectorized executor-side helpers for text batches: slicing, tokenizing, hashing, ragged arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20

Kernel = Callable[[pa.Array], pa.Array]


def _row_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each string or list, or of the first field of each struct."""
    if pa.types.is_struct(values.type):
        return _row_lengths(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches at row boundaries to keep intermediate arrays small."""
    for values in batches:
        slice_ids = lengths_to_offsets(_row_lengths(values))[:-1] // SLICE_BYTES
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(values)]):
            yield values[start:stop]


def apply_arrow_kernel(
    make_kernel: Callable[[], Kernel], result_type: str, values: Column
) -> Column:
    """Apply an Arrow array-to-array kernel as a UDF, creating the kernel once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_kernel(), slice_batches(batches))

    return arrow_udf(apply, result_type)(values)


def record(**fields: object) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and each string's offset into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Per-word values are computed on ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[indices] > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, indices[is_word], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of words in constant time, using prefix sums of a polynomial hash."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: TokenizedTexts) -> None:
        hashes = hash_strings(words.distinct)[words.indices]
        powers = np.cumprod(np.full(len(hashes), self._BASE, np.uint64))
        inverse = pow(self._BASE, -1, 1 << 64)
        self._inverse_powers = np.cumprod(np.full(len(hashes), inverse, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return signed 64-bit hashes of non-empty spans, independent of their position."""
        span_hashes = (self._sums[stops] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(span_hashes).view(np.int64)
