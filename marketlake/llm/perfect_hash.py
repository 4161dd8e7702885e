"""An index file format that maps 64-bit keys to records using a minimal perfect hash.

The hash is a cascade of bit arrays (Limasset et al., 2017): each key is assigned to the first level
where it has no collision, and its slot is the rank of its bit (the number of preceding set bits).
The file contains the level count, each level's size in words, and each word with its rank, all as
little-endian 64-bit integers, followed by one :data:`RECORD_DTYPE` record per key.
"""

from collections.abc import Callable

import numpy as np

from marketlake.llm.words import lengths_to_offsets, mix64

RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<i4"), ("shard", "<i4")]
)

_INTEGER_DTYPE = np.dtype("<i8")
_WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<i8")])
_BITS_PER_KEY = 2

# Takes (dtype, byte_offset, indices) and returns those elements of the array at that file offset.
FetchFn = Callable[[np.dtype, int, np.ndarray], np.ndarray]


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return each key's fingerprint. These never collide, so lookups have no false positives."""
    return mix64(keys)


def build_index(records: np.ndarray) -> bytes:
    """Build and serialize the index. Records must have distinct fingerprints."""
    hashes = records["fingerprint"]
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("the keys of a perfect hash must be distinct")
    levels = []
    record_order = []
    pending = np.arange(len(records))
    while len(pending):
        n_words = -(-len(pending) * _BITS_PER_KEY // 64)
        positions = _bit_positions(hashes[pending], len(levels), n_words)
        has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
        is_assigned = has_single_key[positions]
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        record_order.append(pending[is_assigned][np.argsort(positions[is_assigned])])
        pending = pending[~is_assigned]

    header = np.array([len(levels), *map(len, levels)], _INTEGER_DTYPE)
    words = np.zeros(header[1:].sum(), _WORD_DTYPE)
    words["bits"] = np.concatenate(levels or [[]])
    words["rank"] = lengths_to_offsets(np.bitwise_count(words["bits"]))[:-1]
    return b"".join(
        section.tobytes()
        for section in [header, words, *(records[indices] for indices in record_order)]
    )


def find(fetch: FetchFn, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys and return ``(found, records)``. Records are valid only where ``found`` is true.

    Each lookup reads 1.6 words and one record on average, regardless of the index size.
    """
    (n_levels,) = fetch(_INTEGER_DTYPE, 0, np.arange(1))
    level_offsets = lengths_to_offsets(
        fetch(_INTEGER_DTYPE, _INTEGER_DTYPE.itemsize, np.arange(n_levels))
    )
    header_size = _INTEGER_DTYPE.itemsize * (1 + n_levels)

    hashes = fingerprints(keys)
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    for level, n_words in enumerate(np.diff(level_offsets).tolist()):
        word_indices, bit_indices = np.divmod(
            _bit_positions(hashes[pending], level, n_words), 64
        )
        words = fetch(_WORD_DTYPE, header_size, level_offsets[level] + word_indices)
        mask = 1 << bit_indices.astype(np.uint64)
        is_set = (words["bits"] & mask) != 0
        ranks = words["rank"] + np.bitwise_count(words["bits"] & (mask - 1))
        slots[pending[is_set]] = ranks[is_set]
        pending = pending[~is_set]

    records = np.zeros(len(keys), RECORD_DTYPE)
    has_slot = slots >= 0
    records[has_slot] = fetch(
        RECORD_DTYPE,
        header_size + _WORD_DTYPE.itemsize * level_offsets[-1],
        slots[has_slot],
    )
    return has_slot & (records["fingerprint"] == hashes), records


def from_bytes(content: bytes) -> FetchFn:
    """Return a fetch function over an in-memory index, for batch lookups."""
    return lambda dtype, byte_offset, indices: np.frombuffer(
        content, dtype, (len(content) - byte_offset) // dtype.itemsize, byte_offset
    )[indices]


def from_file(file) -> FetchFn:
    """Return a fetch function for point lookups, with one small PyArrow file read per call."""

    def fetch(dtype: np.dtype, byte_offset: int, indices: np.ndarray) -> np.ndarray:
        if not len(indices):
            return np.zeros(0, dtype)
        min_index = indices.min()
        n_items = np.ptp(indices) + 1
        content = file.read_at(
            n_items * dtype.itemsize, byte_offset + min_index * dtype.itemsize
        )
        return np.frombuffer(content, dtype)[indices - min_index]

    return fetch


def _bit_positions(hashes: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(hashes + (level + 1)) % (64 * n_words)).astype(np.int64)
