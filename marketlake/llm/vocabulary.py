"""Tokenize text with a ``tokenizers`` file, caching token ids to avoid re-encoding words."""

import gc
import hashlib
import json
import os
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketlake.errors import InvalidInput
from marketlake.llm.cluster import configure_python_workers
from marketlake.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    mix64,
    raw_bytes,
    iter_slices,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 2**20

_CHUNK_BYTES = 23
_IDS_PER_CHUNK = 9
_WORDS_PER_CALL = 1024
_IDLE_TIMEOUT_SECONDS = 1

# Per-worker cache of idle objects built from a vocabulary, each with its eviction timer.
_idle_cache: dict[tuple, tuple[object, Timer]] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors do not need a local copy of the file.

    Each worker uses ``memo_bytes`` for its word cache and about as much again for working memory.
    A smaller value is slower but does not affect results.
    """

    digest: str
    definition: Broadcast
    memo_bytes: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, memo_bytes: int = CACHE_BYTES
    ) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file, by default the byte-level one in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InvalidInput("name a tokenizer file, or its folder in TOKENIZER_DIR")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
        configure_python_workers(spark)
        digest = hashlib.sha256(content).hexdigest()
        return cls(digest, spark.sparkContext.broadcast(content.decode()), memo_bytes)

    @property
    def slice_bytes(self) -> int:
        return max(self.memo_bytes // 32, 1)

    @contextmanager
    def built(self, factory: Callable[[str, int], object]) -> Iterator:
        """Yield an instance built by ``factory``, cached briefly for the worker's next task."""
        key = self.digest, self.memo_bytes, factory
        instance, timer = _idle_cache.pop(key, (None, None))
        if timer is None:
            instance = factory(self.definition.value, self.memo_bytes)
        else:
            timer.cancel()
        yield instance
        timer = Timer(_IDLE_TIMEOUT_SECONDS, _evict, [key])
        _idle_cache[key] = instance, timer
        timer.start()

    def encode(
        self, batches: Iterator[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` and the :meth:`Encoder.encode` output for each slice of documents."""
        with self.built(Encoder) as encoder:
            for batch in batches:
                offset = 0
                for texts in iter_slices(batch["text"], self.slice_bytes):
                    yield batch["doc_id"].slice(offset, len(texts)), *encoder.encode(
                        texts, eos_id
                    )
                    offset += len(texts)

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self.definition.value).get_vocab().values())


def _evict(key: tuple) -> None:
    _idle_cache.pop(key, None)
    # A chunk cache and its owner form a reference cycle that an idle worker would never collect.
    gc.collect()


def splits_at_words(spec: dict) -> bool:
    """Return whether a word and its leading whitespace are encoded independently of context."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not spec["model"].get("dropout")
        and not any(
            tok["lstrip"] or tok["rstrip"] or tok["single_word"] for tok in added_tokens
        )
        and not any(char.isspace() for tok in added_tokens for char in tok["content"])
    )


class WordSplitter:
    """Splits texts into short chunks, only at boundaries the byte-level pre-tokenizer also uses.

    Splits occur before ASCII whitespace that follows non-whitespace, and before ASCII punctuation
    that follows an ASCII letter, unless a special token contains that punctuation character.
    """

    def __init__(self, spec: dict):
        punct = set(string.punctuation).difference(
            *(tok["content"] for tok in spec["added_tokens"])
        )
        split_table = np.zeros((256, 256), bool)
        if splits_at_words(spec):
            split_table[0x21:, list(string.whitespace.encode())] = True
            split_table[
                np.ix_(list(string.ascii_letters.encode()), list(map(ord, punct)))
            ] = True
        self._between = split_table

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of chunks and each text's offsets into it."""
        data, offsets = raw_bytes(texts)
        positions = np.flatnonzero((data[1:] | 0x20) - ord("a") >= 26) + 1
        positions = positions[self._between[data[positions - 1], data[positions]]]
        # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with E1 to E3.
        lead_2, lead_3 = (data.take(positions - width, mode="clip") for width in (2, 3))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions[(lead_2 != 0xC2) & (lead_3 - 0xE1 > 2)]] = True
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, offsets
        )


class ChunkCache:
    """Memoizes an expensive function of text chunks in a fixed-size, direct-mapped cache.

    Each chunk hashes to one slot and evicts the previous entry. Long chunks and results larger than
    ``value_bytes`` are not cached, so they are recomputed on every call.
    """

    def __init__(
        self, compute: Callable[[list[str]], list[bytes]], value_bytes: int, size: int
    ):
        n_slots = max(size // (_CHUNK_BYTES + value_bytes + 2), 1)
        self._compute = compute
        self._answer_bytes = value_bytes
        self._keys = np.zeros((n_slots, _CHUNK_BYTES + 1), np.uint8).view(np.uint64)
        self._answers = np.zeros((n_slots, value_bytes + 1), np.uint8)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        encoded = chunks.dictionary_encode()
        keys, key_fits = _to_fixed_width(encoded.dictionary, _CHUNK_BYTES)
        keys = keys.view(np.uint64)
        slots = reduce(lambda acc, x: mix64(acc + x), keys.T, 0) % len(self._keys)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = _from_fixed_width(self._answers.take(slots[hits], axis=0))

        texts = (
            encoded.dictionary.take(misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        computed = pa.array(self._compute(texts.tolist()), pa.large_binary())
        values, value_fits = _to_fixed_width(computed, self._answer_bytes)
        cacheable = np.flatnonzero(value_fits & key_fits[misses])
        targets, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[targets], self._answers[targets] = (
            keys[misses[cacheable[first]]],
            values[cacheable[first]],
        )

        order = np.where(is_hit, is_hit.cumsum(), len(hits) + (~is_hit).cumsum()) - 1
        return pa.concat_arrays([cached, computed]).take(
            order[encoded.indices.to_numpy()]
        )


def _to_fixed_width(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return values as rows of ``width`` bytes plus a length byte, and a mask of those that fit."""
    data, offsets = raw_bytes(values)
    lengths = np.minimum(np.diff(offsets), width + 1).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width + 1)), width + 1)[offsets[:-1]]
    rows *= np.arange(width + 1, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows, lengths <= width


def _from_fixed_width(rows: np.ndarray) -> pa.Array:
    is_payload = np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]
    return to_binary_array(rows[is_payload], lengths_to_offsets(rows[:, -1]))


class Encoder:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        self._cut = WordSplitter(spec)
        self._by_word = splits_at_words(spec)
        self._encode = ChunkCache(
            self._encode_each, _IDS_PER_CHUNK * TOKEN_ID_DTYPE.itemsize, memo_bytes
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and per-text offsets."""
        chunks, text_offsets = self._cut(texts)
        data, chunk_offsets = raw_bytes(self._encode(chunks))
        offsets = chunk_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))

    def _encode_each(self, chunks: list[str]) -> list[bytes]:
        # Chunks with leading but no trailing whitespace tokenize independently in any order, and
        # the library encodes them twice as fast when they are concatenated.
        words = [
            c for c in chunks if self._by_word and c[0] in " \n" and not c[-1].isspace()
        ]
        ids_by_word = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ids_of("".join(batch))
            offsets = np.searchsorted(
                lengths_to_offsets(self._n_bytes[ids]), raw_bytes(pa.array(batch))[1]
            )
            ids_by_word.update(
                zip(batch, to_binary_array(ids, offsets).to_numpy(zero_copy_only=False))
            )
        return [
            ids_by_word.get(chunk) or self._ids_of(chunk).tobytes() for chunk in chunks
        ]

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    @cached_property
    def _n_bytes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id. Byte-level tokens have one character per byte."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(added_token.content.encode())
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)
