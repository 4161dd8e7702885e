"""Vectorized text helpers for Arrow batches that avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, about ``slice_bytes`` each, to bound a task's working memory."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // slice_bytes)) + 1
    for start, end in zip([0, *starts], [*starts, len(texts)], strict=True):
        yield texts[start:end]
    # Arrow's pool would otherwise retain this memory while the worker is idle and the JVM needs it.
    pa.default_memory_pool().release_unused()


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text index of each code point."""
    joined = raw_bytes(texts)[0].tobytes().decode()
    text_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign an id to each distinct row of small-integer columns, in order of first occurrence."""

    def factorize(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    # Pack the columns into one integer key, re-factorizing only when the next would overflow it.
    keys, n_keys = np.int64(0), 1
    for column in columns:
        n_values = int(column.max(initial=0)) + 1
        if n_keys * n_values >= 2**63:
            keys, n_keys = factorize(keys), len(keys)
        keys, n_keys = keys * n_values + column, n_keys * n_values
    return factorize(keys)


@dataclass(frozen=True)
class Parts:
    """Words or lines as ``ids`` into ``vocabulary``, with each part's text index in ``owner``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split texts into words on ASCII whitespace."""
        return cls._not_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Parts":
        """Split texts on line feeds, dropping blank lines."""
        return cls._not_blank(pc.split_pattern(texts, "\n"))

    @classmethod
    def _not_blank(cls, lists: pa.Array) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(lists).to_numpy()
        is_nonblank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        mask = is_nonblank[ids]
        return cls(encoded.dictionary, ids[mask], text_indices[mask], len(lists))

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the parts in each text, optionally restricted to ``selection``."""
        return np.bincount(self.owner[selection], minlength=self.n_texts)

    def windows(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the start index of each sliding window and its ids as ``width`` columns.

        A non-empty text with fewer than ``width`` parts has one window, padded with
        ``len(vocabulary)``.
        """
        counts = self.count()
        offsets = lengths_to_offsets(counts)
        n_windows = np.maximum(counts - width + 1, counts > 0)
        starts = spans(offsets[:-1], n_windows)
        ends = np.repeat(offsets[1:], n_windows)
        padded_ids = np.append(self.ids, np.int32(len(self.vocabulary)))
        positions = (starts + step for step in range(width))
        return starts, [padded_ids[np.where(pos < ends, pos, -1)] for pos in positions]


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each id assigned by :func:`factorize_rows`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
