"""Tests for the divergence rules and quality classifier, using synthetic low-quality text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import classifier
from marketlake.llm.classifier import (
    Training,
    drop_low_quality,
    score_documents,
    train_classifier,
)
from marketlake.llm.divergence import (
    QualityRules,
    drop_divergent,
    fit_profiles,
    js_distance,
    evaluate_documents,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    words_of,
)
from tests.support import assert_rows_equal, collect_sorted_rows, table

LABELS_SCHEMA = "doc_id long, quality int"
LOW_QUALITY_TRANSFORMS = {
    "shouting": lambda words: " ".join(f"{word.upper()}!!" for word in words),
    "symbols": lambda words: " ".join(f"{word}###" for word in words),
    "keywords": lambda words: " ".join(
        word for word in words if word not in COMMON_WORDS
    ),
    "stutter": lambda words: " ".join(word for word in words[:5] for _ in range(30)),
}


def generate_low_quality_text(kind: str, seed: int, n_words: int = 400) -> str:
    return LOW_QUALITY_TRANSFORMS[kind](generate_prose(seed, n_words).split())


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(generate_prose(seed, 300), "en") for seed in range(30)]
    rows += [(generate_prose(seed, 300)[::-1], None) for seed in range(30)]
    rows += [(generate_low_quality_text("shouting", 0), "en")] * 15 + [
        (text, "xx") for text in EDGE_CASE_TEXTS
    ]
    return fit_profiles(
        table(spark, "text string, lang string", rows), n_common=len(COMMON_WORDS)
    )


def test_js_distance_matches_known_values():
    distances = js_distance(np.array([[3, 0], [0, 5], [1, 1]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_profiles_capture_common_words_per_language_despite_outliers(profiles):
    english_profile, reversed_profile = profiles
    assert (english_profile.lang, reversed_profile.lang) == ("en", None)
    assert set(english_profile.word_shares) == set(COMMON_WORDS)
    assert list(reversed_profile.word_shares)[:2] == ["eht", "fo"]
    assert english_profile.class_shares == pytest.approx(
        reversed_profile.class_shares, abs=0.01
    )


def test_common_words_may_have_any_length(spark):
    # Build a synthetic language whose common words are 3 to 72 letters long.
    padded_words = {word: word + "ö" * 5 * i for i, word in enumerate(COMMON_WORDS)}
    texts = [
        " ".join(
            padded_words.get(word, word) for word in generate_prose(seed, 300).split()
        )
        for seed in range(30)
    ]
    # Give each text a unique longest word; otherwise they would share a fold, like duplicates.
    texts = [f"{text} {'x' * 150}{i}" for i, text in enumerate(texts)]
    docs_df = documents(
        spark, enumerate([*texts, generate_low_quality_text("keywords", 1)])
    )
    (profile,) = fit_profiles(docs_df, n_common=len(padded_words))
    assert set(profile.word_shares) == set(padded_words.values())
    assert collect_sorted_rows(drop_divergent(docs_df, [profile]), "doc_id") == list(
        zip(range(30))
    )


def test_large_near_duplicate_group_does_not_bias_profile(spark):
    near_duplicates = [
        f"{generate_low_quality_text('shouting', 0)} {i}" for i in range(400)
    ]
    docs_df = documents(
        spark,
        enumerate(
            [*(generate_prose(seed, 1000) for seed in range(40)), *near_duplicates]
        ),
    )
    assert collect_sorted_rows(
        drop_divergent(docs_df, fit_profiles(docs_df)), "doc_id"
    ) == list(zip(range(40)))


def test_metrics_match_reference_implementation(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\n\n \n \nline\nline\r\nline\n<#|>",
        "a a a a",
        "x y",
        "z x y z",
        f"{generate_prose(1, 25)} {generate_prose(2, 50)} {generate_prose(1, 25)}",
        f"{generate_prose(1, 25)} {generate_prose(2, 49)} {generate_prose(1, 25)}",
        generate_prose(3, 250_000),
    ]
    rows = [*enumerate(texts), (None, "a a a a"), (3, "one")]
    docs_df = documents(spark, rows).withColumn("kept", F.lit("stale"))
    metric_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    evaluated_df = evaluate_documents(docs_df, profiles)
    assert_rows_equal(
        evaluated_df.select("doc_id", *metric_columns),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )
    assert evaluated_df.filter("kept AND base_failed").isEmpty()


def test_keeps_prose_and_rejects_low_quality_text_with_expected_reason(spark, profiles):
    clean_texts = [generate_prose(100 + i, 50 + 5 * i) for i in range(100)] + [
        generate_prose(7, 200)[::-1]
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *(
                    generate_low_quality_text(kind, 1)
                    for kind in LOW_QUALITY_TRANSFORMS
                ),
                "too short",
                *clean_texts,
            ]
        ),
    )
    evaluated_rows = evaluate_documents(docs_df, profiles).orderBy("doc_id").collect()
    expected_reasons = [
        "characters",
        "characters",
        "common_words",
        "repetitive",
        "too_short",
    ]
    assert [row.reason for row in evaluated_rows] == expected_reasons + [None] * len(
        clean_texts
    )
    assert [row.nearest_lang for row in evaluated_rows[-2:]] == ["en", None]
    assert_rows_equal(drop_divergent(docs_df, profiles), docs_df.filter("doc_id >= 5"))


def test_distances_are_null_for_short_text_or_missing_profiles(spark, profiles):
    docs_df = documents(spark, [(1, generate_low_quality_text("shouting", 1, 10))])
    for available_profiles, rules in (
        (profiles, QualityRules(min_words=1)),
        ([], QualityRules(1, min_chars_to_compare=1)),
    ):
        evaluated_df = evaluate_documents(docs_df, available_profiles, rules)
        assert collect_sorted_rows(
            evaluated_df, "kept", "class_distance", "word_distance"
        ) == [(True, None, None)]
    assert fit_profiles(documents(spark, [])) == []
    assert evaluate_documents(documents(spark, []), profiles).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    kinds = [None, None, None, *LOW_QUALITY_TRANSFORMS] * 40
    texts = [
        generate_low_quality_text(kind, seed, 80) if kind else generate_prose(seed, 80)
        for seed, kind in enumerate(kinds)
    ]
    labels = [(doc_id, int(kind is None)) for doc_id, kind in enumerate(kinds)]
    return documents(spark, enumerate(texts)), table(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    docs_df, labels_df = labelled
    return train_classifier(docs_df, labels_df.filter("doc_id < 180"))


def test_classifier_is_accurate_on_holdout_set(labelled, model):
    docs_df, labels_df = (df.filter("doc_id >= 180") for df in labelled)
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    misclassified = set(collect_sorted_rows(filtered_df, "doc_id")) ^ set(
        collect_sorted_rows(labels_df.filter("quality = 1"), "doc_id")
    )
    assert filtered_df.columns == docs_df.columns and len(misclassified) <= 3


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_prose(1, 100_000)), (3, "one")]
    docs_df = documents(spark, rows).withColumn("score", F.lit("stale"))

    def compute_expected_score(text: str | None) -> float:
        buckets, weights = model.features.of_text(pa.array([text or ""]))
        exp_logits = np.exp(
            weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        return float(exp_logits[1] / exp_logits.sum())

    scored_df = score_documents(docs_df, model).select("doc_id", "score")
    assert_rows_equal(
        scored_df, [(doc_id, compute_expected_score(text)) for doc_id, text in rows]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, labelled, monkeypatch
):
    docs_df, labels_df = labelled
    samples = []

    def capture_sample(examples, _config):
        samples.append([(target, buckets.tolist()) for target, buckets, _ in examples])

    monkeypatch.setattr(classifier, "_descend", capture_sample)
    dirty_labels_df = labels_df.union(
        table(spark, LABELS_SCHEMA, [(None, 1), (0, None), (0, 7), (10**9, 0)])
    )
    train_classifier(docs_df, labels_df, Training(max_examples=20))
    train_classifier(
        docs_df.union(docs_df).repartition(5),
        dirty_labels_df,
        Training(max_examples=20),
    )
    train_classifier(docs_df, labels_df, Training(max_sample_bytes=3000))
    assert len(samples[0]) == 20 and samples[1] == samples[0]
    assert 0 < len(samples[2]) < 10


def test_untrained_model_scores_one_half(spark):
    untrained_model = train_classifier(
        documents(spark, []), table(spark, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "any")]), untrained_model), "score"
    ) == [(0.5,)]
    assert score_documents(documents(spark, []), untrained_model).collect() == []
