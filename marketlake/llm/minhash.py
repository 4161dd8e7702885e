"""Word shingles and their MinHash signatures."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketlake.errors import InvalidInput
from marketlake.llm.words import (
    Parts,
    lengths_to_offsets,
    first_occurrence_mask,
    mix64,
    factorize_rows,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two
    texts are near duplicates if their Jaccard similarity is at least ``min_percent`` percent.

    ``max_short_list`` and ``chunk_texts`` only affect how work is partitioned, never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 96
    miss_rate: float = 1e-6
    max_short_list: int = 8
    chunk_texts: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise InvalidInput(
                "a shingle needs a word, and the similarity is 1 to 100 percent"
            )
        if self.min_matches < 1:
            raise InvalidInput(
                "so low a similarity and miss rate need more coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest collision threshold whose false negative rate is within ``miss_rate``."""
        n, p = self.n_coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


class Shingles:
    """Shingle sets for a batch, ordered by text, with one word id column per shingle position."""

    def __init__(self, texts: pa.Array, width: int):
        words = Parts.words(pc.ascii_lower(texts))
        starts, columns = words.windows(width)
        text_indices = words.owner[starts]
        ids = factorize_rows(columns)
        distinct = first_occurrence_mask(factorize_rows([text_indices, ids]))
        self._vocabulary = words.vocabulary
        self._columns = [column[distinct] for column in columns]
        self.ids = ids[distinct]
        self.sizes = np.bincount(text_indices[distinct], minlength=len(texts))
        self.bounds = lengths_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a hash for each shingle. Unlike ``ids``, hashes are stable across tasks."""
        words = self._vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, [*words, b""]), np.uint64)
        hashes = np.uint64(0)
        for column in self._columns:
            hashes = mix64(hashes + word_hashes[column])
        return hashes


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> tuple[pa.Array, pa.Array]:
    """Return each text's shingle count and MinHash signature (empty if it has no shingles)."""
    shingles = Shingles(texts, similarity.shingle_words)
    hashes = shingles.hashes()
    non_empty = shingles.sizes > 0
    starts = shingles.bounds[:-1][non_empty]
    signatures = np.empty((len(starts), similarity.n_coordinates), np.uint64)
    permuted = np.empty_like(hashes)
    # Multiplying by an odd number permutes the 64-bit integers.
    for coordinate, multiplier in enumerate(
        mix64(np.arange(similarity.n_coordinates) + 1) | 1
    ):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[:, coordinate] = np.minimum.reduceat(permuted, starts)
    offsets = lengths_to_offsets(non_empty * similarity.n_coordinates).astype(np.int32)
    values = signatures.view(np.int64).ravel()
    return pa.array(shingles.sizes), pa.ListArray.from_arrays(offsets, values)
