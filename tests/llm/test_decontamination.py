"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import pytest

from marketlake.llm import decontamination
from marketlake.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from marketlake.plans.bounds import MAX_BROADCAST_SETTING
from marketlake.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, generate_prose
from tests.support import assert_rows_equal, collect_sorted_rows, table

ITEMS_SCHEMA = "item_id long, text string"


def find_contamination_reference(text: str | None, items: list[tuple]) -> tuple:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item))
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def assert_matches_reference(spark, texts: list, items: list[tuple], **options) -> None:
    docs = documents(spark, enumerate(texts))
    results = (
        find_contamination(docs, table(spark, ITEMS_SCHEMA, items), **options)
        .orderBy("doc_id")
        .collect()
    )
    assert any(row.n_hit for row in results) and not all(row.n_hit for row in results)
    for text, row in zip(texts, results, strict=True):
        matched_positions = [i for start, end in row.spans for i in range(start, end)]
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
        ) == find_contamination_reference(text, items)
        assert row.n_hit == len(matched_positions)


def test_detects_ten_word_overlap_at_any_offset_and_ignores_nine_word_overlap(spark):
    item = generate_prose(1, 40).split()
    filler = generate_prose(2, 600).split()
    texts = [
        " ".join([*filler[:i], *item[i % 31 : i % 31 + length], *filler[i : i + i % 2]])
        for i in [*range(12), *range(240, 270), 512]
        for length in (9, 10)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "--".join(item).upper(),
        f"{generate_prose(3, 60_000)} {' '.join(item)}",
    ]
    assert_matches_reference(
        spark,
        texts,
        [(1, " ".join(item)), (1, " ".join(item)), (20, " ".join(item[5:20]))],
    )


@pytest.mark.parametrize(("gram", "broadcast_bytes"), [(5, "1000000"), (2, "0")])
def test_handles_hash_ties_and_varying_item_lengths(spark, gram, broadcast_bytes):
    rng = random.Random(gram)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (6, 7, 9, 10, 11, 25)]
    items += [
        (30, "Solo"),
        (31, "one, two"),
        (32, "a " * 12),
        (None, "ÉCOLE école"),
        (33, None),
        (34, "?"),
    ]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(150)]
    conf = {
        MAX_BROADCAST_SETTING: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        assert_matches_reference(
            spark,
            [*texts, *EDGE_CASE_TEXTS, "a " * 700, "solo", "école école"],
            items,
            gram=gram,
        )


def test_winnowing_retains_about_two_sevenths_of_hashes(spark):
    docs = documents(spark, [(1, generate_prose(4, 20_000))])
    assert decontamination._winnow(docs, [10], 5).count() == pytest.approx(
        20_000 * 2 / 7, rel=0.05
    )


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated(spark):
    item = generate_prose(1, 12)
    clean_rows = [(None, "clean"), (1, "clean"), (2, None), (2, None)]
    docs = documents(
        spark, [*clean_rows, (None, item), (1, item), (3, item), (3, item)]
    )
    assert_rows_equal(
        drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, item)])),
        documents(spark, clean_rows),
    )


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, "two words")]), table(spark, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "spans", "item_ids") == [
        (2, 0, [], [])
    ]
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
