"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Every word, word bigram and character n-gram of a word is hashed to a row of an embedding table. A
document is represented by its mean embedding, which a softmax layer maps to label probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.cluster import configure_python_workers, scratch
from marketlake.llm.documents import sanitized_text
from marketlake.llm.words import Parts, code_points, mix64, iter_slices

# Odd multiplier for the polynomial hash over code points.
_CHAIN = 0x9E3779B97F4A7C15
# Initial AdaGrad accumulator value for embeddings. It keeps updates to rare features small, as they
# could otherwise overfit the few documents that contain them.
_FIRST_SQUARES = 0.01


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: the number of buckets and the character n-gram lengths.

    Word bigrams are weighted by ``pair_weight`` so the many character n-grams do not outweigh them.
    """

    n_buckets: int = 2**18
    ngram_lengths: tuple[int, ...] = (2, 3, 4)
    pair_weight: int = 4

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and word index of every feature of the given distinct words.

        Whole-word features come first, followed by character n-grams.
        """
        space, empty = pa.array([" ", ""], words.type)
        chars, word_ids = code_points(
            pc.binary_join_element_wise(space, words, space, empty)
        )
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        char_offsets = np.arange(len(chars)) - starts[word_ids]
        hashes = [np.add.reduceat(mix64(char_offsets << 32 | chars), starts)]
        feature_word_ids = [word_ids[starts]]

        ngram_hashes = np.ones(len(chars) + 1, np.uint64)
        for length in range(1, max(self.ngram_lengths, default=0) + 1):
            ngram_hashes = (ngram_hashes[:-1] + chars[length - 1 :]) * _CHAIN
            if length in self.ngram_lengths:
                within_word = word_ids[: len(ngram_hashes)] == word_ids[length - 1 :]
                hashes.append(ngram_hashes[within_word])
                feature_word_ids.append(word_ids[: len(ngram_hashes)][within_word])
        return self._buckets(np.concatenate(hashes)), np.concatenate(feature_word_ids)

    def of_pairs(
        self, words: Parts, word_buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and text index of every word bigram.

        All repeated-word bigrams share one bucket, so repetition is learned across all words.
        """
        idx = np.flatnonzero(words.owner[1:] == words.owner[:-1])
        left = word_buckets[words.ids[idx]]
        right = word_buckets[words.ids[idx + 1]]
        return (
            self._buckets(mix64(np.where(left == right, -1, left << 32 | right))),
            words.owner[idx],
        )

    def of_text(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of one text and their normalised weights."""
        words = Parts.words(text)
        buckets, word_ids = self.of_words(words.vocabulary)
        bigram_buckets, _ = self.of_pairs(words, buckets)
        counts = np.bincount(words.ids, minlength=len(words.vocabulary))[word_ids]
        buckets = np.append(buckets, bigram_buckets)
        counts = np.append(counts, np.full(len(bigram_buckets), self.pair_weight))
        unique_buckets, inverse = np.unique(buckets[counts > 0], return_inverse=True)
        return unique_buckets, np.bincount(inverse, counts[counts > 0]) / max(
            counts.sum(), 1
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.n_buckets >> 32).astype(np.int64)


@dataclass(frozen=True)
class Training:
    """Training settings: model size, sample limits and optimizer hyperparameters.

    The sample has at most ``max_examples`` whole documents and ``max_sample_bytes`` of text.
    """

    features: FeatureConfig = FeatureConfig()
    dimensions: int = 8
    max_examples: int = 4000
    max_sample_bytes: int = 24 * 2**20
    epochs: int = 5
    min_steps: int = 4000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One row of ``embeddings`` per bucket, and the softmax layer for labels 0 and 1."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from ``text`` only.

    Samples the labelled documents with the lowest id hashes, up to the limits in ``config``. Only
    that sample is collected, and stochastic gradient descent runs on the driver, so the same rows
    always produce the same model. Null ids and labels other than 0 and 1 are ignored, and multiple
    labels for one id are averaged. With no training examples, every text scores 0.5.
    """
    sample_order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(config.max_examples)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    with scratch(docs.sparkSession) as persist:
        labelled = texts.join(F.broadcast(persist(targets)), "doc_id")
        labelled = labelled.filter(F.octet_length("text") <= config.max_sample_bytes)
        labelled = labelled.groupBy("doc_id", "target").agg(F.min("text").alias("text"))
        running_bytes = F.sum(F.octet_length("text")).over(
            Window.orderBy(*sample_order)
        )
        sample = labelled.withColumn(
            "fits", running_bytes <= config.max_sample_bytes
        ).filter("fits")
        rows = sorted(sample.collect())
    examples = []
    for row in rows:
        buckets, weights = config.features.of_text(pa.array([row.text]))
        examples.append(
            (row.target, buckets.astype(np.int32), weights.astype(np.float32))
        )
    return _descend(examples, config)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 given the full ``text``.

    Requires no shuffle and preserves all rows, including duplicates. Null or empty text is scored
    as the zero vector. An existing ``score`` column is replaced.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) >= min_score)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    configure_python_workers(spark)
    # The output layer is linear, so apply it once per embedding instead of once per document.
    margins = spark.sparkContext.broadcast(
        model.embeddings @ np.diff(model.output)[:, 0]
    )
    features = model.features
    bias = float(np.diff(model.bias)[0])

    def compute_margins(texts: pa.Array) -> np.ndarray:
        words = Parts.words(texts)
        buckets, word_ids = features.of_words(words.vocabulary)
        bigram_buckets, text_ids = features.of_pairs(words, buckets)

        def sum_per_text(word_vals: np.ndarray | None, bigram_vals: np.ndarray | None):
            per_word = np.bincount(word_ids, word_vals)[words.ids]
            word_sums = np.bincount(words.owner, per_word, len(texts))
            return word_sums + features.pair_weight * np.bincount(
                text_ids, bigram_vals, len(texts)
            )

        total = sum_per_text(margins.value[buckets], margins.value[bigram_buckets])
        return total / np.maximum(sum_per_text(None, None), 1) + bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        text_margins = np.concatenate(
            [compute_margins(batch) for batch in iter_slices(texts)]
        )
        return pa.array(np.exp(-np.logaddexp(0, -text_margins)))

    return score(sanitized_text())


def _descend(examples: list[tuple], config: Training) -> QualityModel:
    """Minimise cross-entropy loss with stochastic gradient descent, one example at a time.

    Averaging makes embedding gradients very small, so each layer's step is divided by the square
    root of its accumulated squared gradients, as in AdaGrad.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.features.n_buckets, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.zeros(2)
    embed_acc = np.full(len(embeddings), _FIRST_SQUARES, np.float32)
    output_acc = 1.0
    bias_acc = 1.0

    epochs = max(config.epochs, config.min_steps // max(len(examples), 1))
    for index in np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    ):
        target, buckets, weights = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits)) - (1 - target, target)
        hidden_grad = (output @ error).astype(np.float32)

        embed_acc[buckets] += weights**2 * (hidden_grad @ hidden_grad)
        output_acc += (hidden @ hidden) * (error @ error)
        bias_acc += error @ error
        step_sizes = config.learning_rate * weights / np.sqrt(embed_acc[buckets])
        embeddings[buckets] = vectors - step_sizes[:, None] * hidden_grad
        output -= config.learning_rate * np.outer(hidden, error) / np.sqrt(output_acc)
        bias -= config.learning_rate * error / np.sqrt(bias_acc)
    return QualityModel(config.features, embeddings, output, bias)
