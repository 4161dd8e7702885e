"""Tests for token encoding, counting and storage against the tokenizer library on full texts."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake import session
from marketlake.errors import IncompleteOutput, InvalidInput
from marketlake.llm import perfect_hash, token_counts, vocabulary
from marketlake.llm.token_counts import count_tokens, count_bpe_tokens
from marketlake.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_prose,
    get_tokenizer_path,
    unpack_token_ids,
)
from tests.support import assert_rows_equal, collect_sorted_rows

TEXT_FRAGMENTS = [*"aZé東'.,|<1 \n\t\r  　\u0085 \x1c", "'s", " the", "<|endoftext|>"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def kernels():
    tokenizer_json = Path(get_tokenizer_path()).read_text()
    return vocabulary.Encoder(tokenizer_json), token_counts._TokenCounter(
        tokenizer_json
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_word_splitting_preserves_token_ids_and_counts(kernels, texts):
    encoder, counter = kernels
    ids, offsets = encoder.encode(pa.array(texts), 7)
    expected = list(map(library_ids, texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*tokens, 7] for tokens in expected
    ]
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_chunk_cache_handles_evictions_and_oversized_chunks():
    cache_misses = []

    def double_chunks(chunks: list[str]) -> list[bytes]:
        cache_misses.extend(chunks)
        return [2 * chunk.strip("-").encode() for chunk in chunks]

    cache = vocabulary.ChunkCache(double_chunks, 4, size=100)
    long_prefix = b"-" * 30
    cache(pa.array([b"a", b"a"]))
    cache(pa.array([b"a"]))
    assert cache_misses == ["a"]
    for chunks in 2 * [
        [b"a", b"a\0", b"b", b"cd", b"efg", b"-", long_prefix + b"x"],
        [long_prefix + b"y"],
        [],
    ]:
        results = cache(pa.array(chunks, pa.binary())).to_pylist()
        assert results == [2 * chunk.strip(b"-") for chunk in chunks]


@settings(deadline=None, database=None)
@given(
    st.text("ab"),
    st.permutations([("a", "a"), ("a", "b"), ("b", "a"), ("aa", "b"), ("ab", "ab")]),
)
def test_heap_based_bpe_matches_naive_lowest_rank_merging(word, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert count_bpe_tokens(ranks, word) == len(symbols)


def test_counts_tokens_for_every_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_prose(1, 50_000)), (3, "one")]
    docs_df = documents(spark, rows).withColumn("n_tokens", F.lit("stale"))
    counts_df = count_tokens(docs_df)
    assert counts_df.columns == docs_df.columns
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(text))) for doc_id, text in rows],
    )
    assert count_tokens(documents(spark, [])).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert collect_sorted_rows(count_tokens(docs_df), "n_tokens") == [
        (len(library_ids("a�b")),)
    ]


def test_worker_respects_configured_cache_size_including_zero(spark):
    def get_cache_size(tokenizer_json: str, memo_bytes: int) -> int:
        return memo_bytes

    cached_vocab, uncached_vocab = (
        vocabulary.Vocabulary.load(spark, memo_bytes=n_bytes) for n_bytes in (2**20, 0)
    )
    for vocab in (cached_vocab, uncached_vocab):
        with vocab.built(get_cache_size) as cache_size:
            assert cache_size == vocab.memo_bytes

    batch = pa.record_batch({"doc_id": [1], "text": ["two words, two words"]})
    ((_, ids, _),) = uncached_vocab.encode(iter([batch]), 0)
    assert ids.tolist() == [*library_ids("two words, two words"), 0]


def test_other_tokenizer_type_encodes_full_text_but_rejects_counting(spark):
    tokenizer_name = "word_bpe_49k.json"
    encoder = vocabulary.Encoder(Path(get_tokenizer_path(tokenizer_name)).read_text())
    ids, _ = encoder.encode(pa.array(["Two  Words."]), 0)
    assert ids.tolist() == [*library_ids("Two  Words.", tokenizer_name), 0]
    with pytest.raises(InvalidInput):
        count_tokens(documents(spark, []), get_tokenizer_path(tokenizer_name))


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1000, 50_000])
def test_minimal_perfect_hash_finds_indexed_keys_and_rejects_unknown_keys(n_keys):
    keys = np.random.default_rng(n_keys).permutation(2 * n_keys + 9) * 7919 - n_keys
    records = np.zeros(n_keys, perfect_hash.RECORD_DTYPE)
    records["fingerprint"] = perfect_hash.fingerprints(keys[:n_keys])
    records["offset"] = keys[:n_keys]
    index_bytes = perfect_hash.build_index(records)

    found_mask, fetched_records = perfect_hash.find(
        perfect_hash.from_bytes(index_bytes), keys
    )
    assert found_mask.tolist() == [i < n_keys for i in range(len(keys))]
    assert (fetched_records["offset"][found_mask] == keys[found_mask]).all()
    assert (
        len(index_bytes) <= records.nbytes + n_keys + 200
    ), "under a byte per key beside the records"


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_store_writes_raw_ids_in_order_and_looks_up_each_document(
    spark, tmp_path, end_id, id_type
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, 40) for seed in range(60))]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)] + [
        (2**63 - 1, "last")
    ]
    store_dir = f"{tmp_path}/a store"
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(documents(spark, rows), store_dir, end_id, keys_per_part=10)

    expected = {doc_id: [*library_ids(text), end_id] for doc_id, text in sorted(rows)}
    payload_paths = sorted(Path(store_dir).glob("payload/*"))
    stored_ids = np.concatenate([np.fromfile(path, id_type) for path in payload_paths])
    assert len(payload_paths) > 1 and stored_ids.tolist() == sum(expected.values(), [])

    # An orphan file from a failed task attempt is not in the manifest, so it is never read.
    Path(store_dir, "payload/0000000-lost.bin").write_bytes(b"partial")
    store = TokenStore(spark, store_dir)
    fetched_rows = sorted(store.lookup(documents(spark, rows)).collect())
    assert {row.doc_id: unpack_token_ids(row.ids) for row in fetched_rows} == expected
    assert [row.start for row in fetched_rows] == [
        0,
        *accumulate(map(len, expected.values())),
    ][:-1]
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert store.get(12345) is None


def test_lookup_handles_null_duplicate_and_unknown_keys(spark, tmp_path):
    rows = [(None, "nameless"), (0, "same"), (0, "same"), (1, "after")]
    store = write_token_store(documents(spark, rows), f"{tmp_path}/store", 0)
    lengths = [len(library_ids(text)) + 1 for _, text in rows]
    result_df = store.lookup(documents(spark, [*rows, (9, None)]))
    assert collect_sorted_rows(result_df, "doc_id", "start", "n_tokens") == [
        (None, None, None),
        (0, lengths[0], lengths[1]),
        (1, sum(lengths[:3]), lengths[3]),
        (9, None, None),
    ]


def test_store_handles_empty_input_and_rejects_incomplete_or_existing_output(
    spark, tmp_path
):
    store = write_token_store(documents(spark, []), f"{tmp_path}/store", 0)
    assert store.get(1) is None
    assert collect_sorted_rows(
        store.lookup(documents(spark, [(1, None)])), "doc_id", "ids"
    ) == [(1, None)]
    with pytest.raises(IncompleteOutput):
        TokenStore(spark, str(tmp_path))
    with pytest.raises(InvalidInput):
        write_token_store(documents(spark, []), f"{tmp_path}/store", 0)
