"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlake.errors import InvalidInput
from marketlake.llm import duplicate_tiles
from marketlake.llm.minhash import SimilarityConfig, sketch
from marketlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from marketlake.plans.bounds import MAX_BROADCAST_SETTING
from marketlake.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    words_of,
)
from tests.support import assert_rows_equal, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def deduplicate_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for words in map(words_of, map(ascii_lower, texts)):
        n_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in range(n_shingles)}
        )
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and component_ids[i] != component_ids[j]
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    chain = [generate_prose(1, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    # Many variants fall just above or below the threshold, and some only match transitively.
    variants = [
        apply_random_edits(
            generate_prose(2, 150), rng.choice([0, 1, 2, 3, 4, 5, 6]), rng
        )
        for _ in range(120)
    ]
    neighbors = [apply_random_edits(text, 1, rng) for text in variants[:50]]
    boilerplate = [
        f"{generate_prose(3, 90)} {generate_prose(10 + i, rng.randint(5, 30))}"
        for i in range(40)
    ]
    threshold_cases = [
        numbered(0, 103),
        numbered(0, 83),
        numbered(200, 303),
        numbered(200, 282),
    ]
    long_text = generate_prose(4, 30_000)
    corpus = [
        *chain,
        *variants,
        *neighbors,
        *boilerplate,
        *threshold_cases,
        long_text,
        apply_random_edits(long_text, 99, rng),
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two three",
        "École",
        "école",
    ]
    rng.shuffle(corpus)
    return corpus


def test_components_match_brute_force(spark, texts):
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), deduplicate_brute_force(texts, 5)
    )


def test_components_match_brute_force_with_small_chunks_and_no_broadcast(spark, texts):
    config = SimilarityConfig(shingle_words=4, max_short_list=2, chunk_texts=16)
    with settings(
        spark,
        {MAX_BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        result_df = find_near_duplicates(documents(spark, enumerate(texts)), config)
        assert_rows_equal(
            result_df.select(*RESULT_COLUMNS), deduplicate_brute_force(texts, 4)
        )


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Record the number of rows sent to tiles in each pass."""
    row_counts = []
    original_link_tiles = duplicate_tiles._link_tiles

    def link_tiles_spy(df, *args):
        row_counts.append(df.count())
        return original_link_tiles(df, *args)

    monkeypatch.setattr(duplicate_tiles, "_link_tiles", link_tiles_spy)
    return row_counts


def test_large_duplicate_group_produces_few_tile_rows_per_document(spark, dealt):
    rng = random.Random(2)
    original = generate_prose(5, 200)
    duplicates_df = documents(
        spark,
        ((doc_id, apply_random_edits(original, 1, rng)) for doc_id in range(3000)),
    )
    assert set(
        collect_sorted_rows(find_near_duplicates(duplicates_df), "component_id")
    ) == {(0,)}
    assert sum(dealt) < 5 * 3000


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, dealt):
    lengths = [5, 12, 19, *range(20, 40)] + [20, 22, 30] * 300
    texts = [
        f"{generate_prose(6, 104)} {generate_prose(100 + i, length)}"
        for i, length in enumerate(lengths)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(chunk_texts=16)
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), deduplicate_brute_force(texts, 5)
    )
    first_pass_count, second_pass_count = dealt
    assert second_pass_count < first_pass_count


def test_text_in_oversized_block_still_matches_in_near_duplicate_block(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(3)
    passage = generate_prose(7, 80)
    texts = [f"{passage} {generate_prose(100 + i, 20)}" for i in range(150)]
    for original in (generate_prose(8, 400), generate_prose(9, 400)):
        # With the passage appended, the text still matches the original but not the edited copies.
        texts += [original, f"{original} {passage}"]
        texts += [apply_random_edits(original, 4, rng) for _ in range(200)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(chunk_texts=16)
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), deduplicate_brute_force(texts, 5)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_prose(seed, 60) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (6, a + " more"),
        (6, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (5, a),
        (6, b),
        (7, None),
        (8, ""),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_coordinates_collide_independently_at_jaccard_rate():
    config = SimilarityConfig(shingle_words=1)
    pairs = [
        numbered(100 * i, 100 * i + size) for i in range(2000) for size in (100, 80)
    ]
    signatures = np.array(sketch(pa.array(pairs), config)[1].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * config.n_coordinates, rel=0.01)
    assert collisions.var() == pytest.approx(0.8 * 0.2 * config.n_coordinates, rel=0.15)
    assert collisions.min() >= config.min_matches


def test_min_matches_scales_with_similarity_threshold():
    assert (
        SimilarityConfig(min_percent=100).min_matches
        == SimilarityConfig().n_coordinates
    )
    assert SimilarityConfig(min_percent=50).min_matches < SimilarityConfig().min_matches
    with pytest.raises(InvalidInput):
        SimilarityConfig(min_percent=5)
