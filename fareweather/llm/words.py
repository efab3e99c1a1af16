"""Vectorised word tokenisation and n-gram hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts, with all words stored in flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and equals ``distinct[ids[i]]``. Text ``t`` contains
    words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive) and starts at byte ``text_starts[t]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = b"", marks: bytes = b""
    ) -> WordBatch:
        """Tokenise on ASCII whitespace and ``separators``. A run of ``marks`` is a separate word."""
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(sanitise_texts(texts), "", "\n")
        )
        class_table = np.ones(256, np.uint8)
        class_table[list(marks)] = 2
        class_table[list(WHITESPACE + separators)] = 0
        byte_classes = np.frombuffer(
            data.tobytes().translate(class_table.tobytes()), np.uint8
        )
        run_offsets = run_bounds(byte_classes)
        word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]])
        starts = run_offsets[word_runs]
        return cls(
            data,
            offsets,
            starts,
            run_offsets[word_runs + 1],
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    @property
    def ids(self) -> np.ndarray:
        return self._dictionary.indices.to_numpy()

    @property
    def distinct(self) -> pa.Array:
        return self._dictionary.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocabulary = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.ids
        ]

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the index of the first word of each n-gram that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def joined(self, word_indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at ``word_indices`` into one space-separated string per segment."""
        word_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), self._strings.take(word_indices)
        )
        return pc.binary_join(word_lists, " ")

    @cached_property
    def _strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return strings_from_offsets(self.data, offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return self._strings.dictionary_encode()


def sanitise_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.cast(pa.string()).fill_null("")
    try:
        # Neither Parquet nor Spark validates that strings are UTF-8.
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )
    return texts


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string array that has no nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from consecutive byte ``offsets`` without copying ``data``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` values, in log(n) passes."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def rolling_min(values: np.ndarray, n: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``n`` values, in log(n) passes."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment; empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return totals


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all of the equal-length ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)
