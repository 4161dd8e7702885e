"""Quality filters based on how far character and word distributions diverge from language profiles.

Prose in a given language has a stable distribution of character classes and of its most frequent
words. All-caps text, leftover markup and keyword lists do not. Both histograms of a document are
compared with each language profile using the Jensen-Shannon distance, which ranges from 0 to 1.
"""

import string
import sys
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.cluster import configure_python_workers, scratch
from marketlake.llm.documents import sanitized_text, with_struct_fields
from marketlake.llm.words import (
    Parts,
    code_points,
    first_occurrence_mask,
    factorize_rows,
    iter_slices,
)
from marketlake.plans.bounds import collect_metadata

CHAR_CLASSES = ("space", "letter", "capital", "digit", "punctuation", "symbol", "other")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Character classes keyed by Unicode general category or its first letter.
_UNICODE_CATEGORY_TO_CLASS = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
_WORD_STRIP_CHARS = string.punctuation + "¡¿«»‘’‚“”„…"
_PROPORTION_STEPS = 1000
_N_FOLDS = 5
_COUNT_KEYS = ["lang", "fold", "word", "class", "share"]
_QUALITY_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, class_distance double, "
    "word_distance double, reason string"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Expected proportions of :data:`CHAR_CLASSES` and of common words for one language."""

    lang: str | None
    class_shares: tuple[float, ...]
    word_shares: Mapping[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated phrases. Each distance is checked only for texts
    that reach its ``min_..._to_compare`` length. The word distance threshold applies to very long
    texts and is relaxed for shorter ones by ``noise_allowance`` times the expected sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.22
    noise_allowance: float = 1.5
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50


def fit_profiles(
    docs: DataFrame, n_common: int = 25, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all documents that pass the base rules.

    Documents are hashed into folds by their longest word, which keeps duplicates and most near
    duplicates together. Each proportion is the median across folds, so neither junk nor a duplicate
    cluster of any size can dominate a profile. A null or missing ``lang`` is treated as a separate
    language. Counts are pre-aggregated before the shuffle; only each fold's top words are collected.
    """
    spark = docs.sparkSession
    configure_python_workers(spark)
    lang = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    partial_counts = docs.select(
        lang.alias("lang"), sanitized_text().alias("text")
    ).mapInArrow(
        lambda batches: _count_batches(batches, rules),
        "lang string, fold long, word string, class int, share int, n long",
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "fold").orderBy(F.desc("n"), "word")
    )
    with scratch(spark) as persist:
        counts = persist(
            partial_counts.groupBy(*_COUNT_KEYS).agg(F.sum("n").alias("n"))
        )
        ranked = counts.filter("word != ''").withColumn("rank", rank)
        top_words = ranked.filter(F.col("rank") <= 2 * n_common).select(
            "lang", "fold", "word", "n"
        )
        summary = counts.groupBy("lang", "fold", "class").agg(
            F.percentile("share", 0.5, F.col("n")), F.sum("n")
        )
        top_words, summary = (
            collect_metadata(df, "rows of profiles") for df in (top_words, summary)
        )

    folds: dict[str | None, dict[int, _FoldStats]] = defaultdict(
        lambda: defaultdict(_FoldStats)
    )
    for language, fold, char_class, median, total in summary:
        if char_class is None:
            folds[language][fold].n_words = total
        else:
            folds[language][fold].class_shares[char_class] = median
    for language, fold, word, n in top_words:
        folds[language][fold].word_counts[word] = n
    languages = sorted(folds, key=lambda language: (language is None, language))
    return [
        _median_profile(language, list(folds[language].values()), n_common)
        for language in languages
    ]


def evaluate_documents(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics for each full ``text`` and a ``kept`` flag, without a shuffle.

    Words are split on ASCII whitespace. The added columns are ``n_words``, ``word_chars``,
    ``n_symbols`` (see :data:`SYMBOLS`), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words`` (words in trigrams that occur more than once),
    ``base_failed``, ``kept``, ``nearest_lang`` with its ``class_distance`` and ``word_distance``,
    and the rejection ``reason``. The document's own ``lang`` is ignored, so a wrong or null value
    does not affect the result.

    All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. A null or empty text has no words and fails the base rules. A distance is null, and
    never causes a rejection, if the text is below its minimum length or there are no profiles.
    """
    configure_python_workers(docs.sparkSession)
    metrics_schema = StructType.fromDDL(_QUALITY_METRICS_SCHEMA)

    @F.arrow_udf(metrics_schema)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_texts(text_slice, profiles, rules)
                for text_slice in iter_slices(texts)
            ]
        )

    return with_struct_fields(
        docs, evaluate_batch(sanitized_text()), metrics_schema.names
    )


def drop_divergent(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as ``kept``, with columns unchanged."""
    evaluated = evaluate_documents(
        docs.select("text", F.struct("*").alias("row")), profiles, rules
    )
    return evaluated.filter("kept").select("row.*")


def js_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row from the expected distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = _normalize_counts(counts)
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


@dataclass
class _FoldStats:
    """Median character class proportions and top word counts for one fold of a language."""

    class_shares: np.ndarray = field(
        default_factory=lambda: np.zeros(len(CHAR_CLASSES))
    )
    word_counts: Counter = field(default_factory=Counter)
    n_words: int = 0


def _median_profile(
    lang: str | None, folds: list[_FoldStats], n_common: int
) -> LanguageProfile:
    class_shares = _normalize_counts(
        np.median([fold.class_shares for fold in folds], axis=0)
    )
    word_shares = Counter(
        {
            word: float(
                np.median([fold.word_counts[word] / fold.n_words for fold in folds])
            )
            for word in sorted({word for fold in folds for word in fold.word_counts})
        }
    )
    return LanguageProfile(
        lang, tuple(class_shares.tolist()), dict((+word_shares).most_common(n_common))
    )


class _TextMetrics:
    """Word, character class and repetition counts for a slice of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.words = words = Parts.words(texts)
        self.n_words = words.count()
        self.bare_words = pc.utf8_lower(
            pc.utf8_trim(words.vocabulary, _WORD_STRIP_CHARS)
        )
        codepoints, text_indices = code_points(texts)
        self.classes = _histograms(
            text_indices,
            _char_class_lookup()[codepoints],
            len(texts),
            len(CHAR_CLASSES),
        )

        starts, ngram_columns = words.windows(REPEAT_WINDOW)
        ngram_ids = factorize_rows([words.owner[starts], *ngram_columns])
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        repeat_mask = np.zeros(len(words.ids), bool)
        repeat_mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        self.n_repeat_words = words.count(repeat_mask)

        self.too_short = self.n_words < rules.min_words
        self.repetitive = (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )
        self.base_failed = self.too_short | self.repetitive

    def folds(self) -> np.ndarray:
        """Assign each text to a fold by hashing its longest word (the first one on ties)."""
        words = self.words
        lengths = (
            pc.binary_length(words.vocabulary).to_numpy().astype(np.int64)[words.ids]
        )
        starts = np.flatnonzero(np.diff(words.owner, prepend=-1))
        longest_indices = (
            np.minimum.reduceat(np.arange(len(lengths)) - (lengths << 32), starts)
            & 0xFFFFFFFF
        )
        folds = np.zeros(words.n_texts, np.int64)
        longest_words = words.vocabulary.take(words.ids[longest_indices]).to_pylist()
        folds[words.owner[starts]] = [
            zlib.crc32(word.encode()) % _N_FOLDS for word in longest_words
        ]
        return folds

    def word_histograms(self, common_words: list[str]) -> np.ndarray:
        """Count each common word per text, with a final bin for all other words."""
        bins = pc.index_in(
            self.bare_words, pa.array(common_words, self.bare_words.type)
        )
        bins = bins.fill_null(len(common_words)).to_numpy()[self.words.ids]
        return _histograms(
            self.words.owner, bins, self.words.n_texts, len(common_words) + 1
        )


def _evaluate_texts(
    texts: pa.Array, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> pa.StructArray:
    metrics = _TextMetrics(texts, rules)
    lines = Parts.lines(texts)
    n_words = metrics.n_words
    n_chars = metrics.classes.sum(axis=1)
    comparable = np.stack(
        [n_chars >= rules.min_chars_to_compare, n_words >= rules.min_words_to_compare]
    )
    comparable &= bool(profiles)

    # The nearest language minimizes the larger of the two distance-to-threshold ratios.
    nearest = np.zeros(len(texts), int)
    best_distances = np.zeros((2, len(texts)))
    best_ratios = np.where(comparable, np.inf, 0)
    for index, profile in enumerate(profiles):
        distances, thresholds = _profile_distances(metrics, profile, rules)
        ratios = np.where(comparable, distances / thresholds, 0)
        closer = ratios.max(axis=0) < best_ratios.max(axis=0)
        nearest[closer] = index
        best_distances[:, closer], best_ratios[:, closer] = (
            distances[:, closer],
            ratios[:, closer],
        )

    violations = [metrics.too_short, metrics.repetitive, *(best_ratios > 1)]
    passed = ~np.any(violations, axis=0)
    reasons = pa.array(["too_short", "repetitive", "characters", "common_words"])
    languages = pa.array([profile.lang for profile in profiles], pa.string())
    columns = {
        "n_words": n_words,
        "word_chars": n_chars - metrics.classes[:, CHAR_CLASSES.index("space")],
        "n_symbols": metrics.classes[:, CHAR_CLASSES.index("symbol")],
        "n_dup_lines": lines.count(
            ~first_occurrence_mask(factorize_rows([lines.owner, lines.ids]))
        ),
        "n_repeat_words": metrics.n_repeat_words,
        "base_failed": metrics.base_failed,
        "kept": passed,
        "nearest_lang": languages.take(pa.array(nearest, mask=~comparable.any(axis=0))),
        "class_distance": pa.array(best_distances[0], mask=~comparable[0]),
        "word_distance": pa.array(best_distances[1], mask=~comparable[1]),
        "reason": reasons.take(pa.array(np.argmax(violations, axis=0), mask=passed)),
    }
    return pa.record_batch(columns).to_struct_array()


def _profile_distances(
    metrics: _TextMetrics, profile: LanguageProfile, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character class and word distances to a profile, and their thresholds."""
    word_shares = list(profile.word_shares.values())
    class_distance = js_distance(metrics.classes, np.array(profile.class_shares))
    word_distance = js_distance(
        metrics.word_histograms(list(profile.word_shares)),
        np.array([*word_shares, max(1 - sum(word_shares), 0)]),
    )
    # A sample of size n over k + 1 bins has an expected divergence of about k / (8 n ln 2) bits.
    sampling_noise = len(word_shares) / (8 * np.log(2) * np.maximum(metrics.n_words, 1))
    word_threshold = np.sqrt(
        rules.max_word_distance**2 + rules.noise_allowance * sampling_noise
    )
    class_threshold = np.full_like(word_threshold, rules.max_class_distance)
    return np.stack([class_distance, word_distance]), np.stack(
        [class_threshold, word_threshold]
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield word counts and histograms of character class proportions per language and fold."""
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode("encode")
        partial_counts, offset = [], 0
        for texts in iter_slices(batch["text"]):
            lang_ids = encoded_langs.indices.to_numpy()[offset : offset + len(texts)]
            partial_counts += _count_slice(_TextMetrics(texts, rules), lang_ids)
            offset += len(texts)
        combined = pa.concat_tables(partial_counts, promote_options="default")
        totals = combined.group_by(_COUNT_KEYS, use_threads=False).aggregate(
            [("n", "sum")]
        )
        lang_ids, *other_columns = totals.select([*_COUNT_KEYS, "n_sum"]).columns
        yield from pa.table(
            [encoded_langs.dictionary.take(lang_ids), *other_columns],
            [*_COUNT_KEYS, "n"],
        ).to_batches()


def _count_slice(metrics: _TextMetrics, lang_ids: np.ndarray) -> list[pa.Table]:
    def build_table(group_ids: np.ndarray, columns: dict) -> pa.Table:
        return pa.table(
            {"lang": group_ids // _N_FOLDS, "fold": group_ids % _N_FOLDS, **columns}
        )

    words = metrics.words
    passed = ~metrics.base_failed
    group_ids = lang_ids * _N_FOLDS + metrics.folds()
    encoded_words = metrics.bare_words.cast(pa.string()).dictionary_encode()
    packed_keys = (
        group_ids[words.owner] << 32 | encoded_words.indices.to_numpy()[words.ids]
    )
    packed_keys, n = np.unique(packed_keys[passed[words.owner]], return_counts=True)
    word_columns = {
        "word": encoded_words.dictionary.take(packed_keys & 0xFFFFFFFF),
        "n": n,
    }
    shares = np.rint(
        _normalize_counts(metrics.classes[passed]) * _PROPORTION_STEPS
    ).astype(np.int32)
    class_columns = {
        "class": np.tile(np.arange(len(CHAR_CLASSES), dtype=np.int32), len(shares)),
        "share": shares.ravel(),
        "n": np.ones(shares.size, np.int64),
    }
    return [
        build_table(packed_keys >> 32, word_columns),
        build_table(group_ids[passed].repeat(len(CHAR_CLASSES)), class_columns),
    ]


def _histograms(
    text_indices: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


@cache
def _char_class_lookup() -> np.ndarray:
    """Build a lookup table from code point to index in :data:`CHAR_CLASSES`."""

    @cache
    def get_class_index(category: str) -> int:
        return CHAR_CLASSES.index(
            _UNICODE_CATEGORY_TO_CLASS.get(category)
            or _UNICODE_CATEGORY_TO_CLASS.get(category[0], "other")
        )

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    table[list(string.whitespace.encode())] = CHAR_CLASSES.index("space")
    table[list(SYMBOLS.encode())] = CHAR_CLASSES.index("symbol")
    return table
