"""Ragged NumPy array utilities for vectorized processing of text batches, without Python loops over words.

A ragged array is one flat array of values and ``offsets``, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and those where any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def sorted_unique_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, value) pairs in ascending order. Both must fit in 31 bits."""
    pairs = np.sort(row_indices << 32 | values)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def set_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an order-independent 128-bit fingerprint for each row of distinct hashes."""
    halves = [
        row_sums(part, offsets, np.uint64)
        for part in (hashes, mix64(hashes + GOLDEN_RATIO))
    ]
    return from_buffers(np.column_stack(halves), np.arange(len(offsets)) * 16)


def to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (as a zero-copy view) and offsets of a string array. The array must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, starting from 0 in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to a matrix, treating each row as one value."""
    return factorize(
        from_buffers(
            matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
        )
    )


def mark_first_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code. ``codes`` must come from ``factorize``."""
    return mark_run_starts(np.maximum.accumulate(codes))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on line feeds and return the flattened lines and line count per text. An empty text has one line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy().astype(np.int64)


def count_bytes(strings: pa.Array, *byte_classes: bytes) -> np.ndarray:
    """For each byte class, count the matching bytes in each string."""
    data, offsets = to_buffers(strings)
    class_masks = (
        np.isin(np.arange(256), list(byte_class)) for byte_class in byte_classes
    )
    return np.array(
        [row_sums(is_member[data], offsets, np.int32) for is_member in class_masks]
    )


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word, in text order.
        offsets, sizes: The start offset in ``ids`` and the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_buffers(texts)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        encoded = from_buffers(
            word_bytes, word_offsets, pa.large_string()
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        self.sizes = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return sizes_to_row_indices(self.sizes)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each vocabulary word, stable across batches."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, indexed by word id, over the words of each text."""
        return row_sums(vocab_values[self.ids], self.offsets)

    def stutters(self) -> np.ndarray:
        """Count the words in each text that repeat the preceding word."""
        return row_sums(~mark_run_starts(self.owners, self.ids), self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and word ids of every n-gram of ``width`` words within each text.

        A non-empty text shorter than ``width`` yields a single n-gram padded with -1.
        """
        ngram_counts = np.maximum(self.sizes - width + 1, self.sizes > 0)
        starts = concat_ranges(self.offsets[:-1], ngram_counts)
        padded = np.append(self.ids, np.full(width, -1, self.ids.dtype))
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        short_texts = np.flatnonzero((self.sizes > 0) & (self.sizes < width))
        rows_to_pad = sizes_to_offsets(ngram_counts)[short_texts]
        ngrams[rows_to_pad] = np.where(
            np.arange(width) < self.sizes[short_texts, None], ngrams[rows_to_pad], -1
        )
        return starts, ngrams
