"""Count byte-pair encoding (BPE) tokens without materializing token IDs."""

import heapq
import json
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.errors import InvalidInput
from marketlake.llm.documents import sanitized_text
from marketlake.llm.vocabulary import (
    CACHE_BYTES,
    ChunkCache,
    Vocabulary,
    WordSplitter,
    splits_at_words,
)
from marketlake.llm.words import lengths_to_offsets, raw_bytes, iter_slices

# With these BPE options, the token count cannot be derived from the merge rules alone.
_UNSUPPORTED_BPE_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the full token count of ``text`` using a byte-level BPE ``tokenizer`` file.

    BOS and EOS tokens are not added, and each special token in the text counts as one. No shuffle
    is needed. All rows are preserved, including duplicates, regardless of their other columns. Null
    or empty text has 0 tokens. An existing ``n_tokens`` column is overwritten.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer)
    spec = json.loads(vocabulary.definition.value)
    model = spec["model"]
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_BPE_OPTIONS))
        or not splits_at_words(spec)
    ):
        raise InvalidInput(
            "tokens can be counted only for a plain byte-level BPE tokenizer"
        )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        with vocabulary.built(_TokenCounter) as counter:
            counts = [
                counter.count(batch)
                for batch in iter_slices(texts, vocabulary.slice_bytes)
            ]
        return pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_tokens_udf(sanitized_text()))


def count_bpe_tokens(ranks: Mapping[tuple[str, str], int], word: str) -> int:
    """Count the symbols that remain after repeatedly merging the lowest-ranked adjacent pair.

    A linked list of symbols and a heap of candidate pairs keep this O(n log n), even for very long
    words. Each symbol is identified by its start offset and ends where the next one starts.
    """
    size = len(word)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pairs = enumerate(zip(word, word[1:]))
    heap = [
        (ranks[pair], left, left + 1, left + 2) for left, pair in pairs if pair in ranks
    ]
    heapq.heapify(heap)

    def push_candidate(left: int, right: int, end: int) -> None:
        rank = ranks.get((word[left:right], word[right:end]))
        if rank is not None:
            heapq.heappush(heap, (rank, left, right, end))

    n_merges = 0
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue  # Stale entry: one of the symbols was merged after this pair was pushed.
        n_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        if left > 0:
            push_candidate(prev_start[left], left, end)
        if end < size:
            push_candidate(left, end, next_start[end])
    return size - n_merges


class _TokenCounter:
    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        spec = json.loads(definition)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._cut = WordSplitter(spec)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._count_chunks = ChunkCache(self._count_each, 4, memo_bytes)

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, doc_offsets = self._cut(texts)
        counts = raw_bytes(self._count_chunks(chunks))[0].view("<u4")
        return np.diff(lengths_to_offsets(counts)[doc_offsets])

    def _count_each(self, chunks: list[str]) -> list[bytes]:
        return [self._count_one(chunk).to_bytes(4, "little") for chunk in chunks]

    def _count_one(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        words = (
            word
            for segment in segments
            for word, _ in self._splitter.pre_tokenize_str(segment)
        )
        return (
            sum(count_bpe_tokens(self._ranks, word) for word in words)
            + len(segments)
            - 1
        )
