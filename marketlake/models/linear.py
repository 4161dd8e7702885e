"""Single-pass least squares regression and model evaluation against a baseline."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class Evaluation:
    """The mean absolute errors of a model and its baseline on held-out rows."""

    n_rows: int
    model_error: float | None
    baseline_error: float | None


def fit_linear(
    df: DataFrame, features: Sequence[str], target: Column, ridge: float = 1.0
) -> LinearModel:
    """Fit a ridge regression from sums of pairwise column products. Values must be finite.

    The penalty shrinks every weight towards zero, so empty input and constant features are safe.
    """
    columns = [F.lit(1.0), *map(F.col, features), target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = df.agg(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total or 0.0
    penalty = ridge * np.eye(len(columns) - 1)
    intercept, *weights = np.linalg.solve(
        moments[:-1, :-1] + penalty, moments[:-1, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))


def evaluate(
    df: DataFrame, actual: Column, prediction: Column, baseline: Column
) -> Evaluation:
    """Compute the mean absolute error of both estimates over rows where ``actual`` is not null."""
    errors = [F.avg(F.abs(estimate - actual)) for estimate in (prediction, baseline)]
    return Evaluation(*df.agg(F.count(actual), *errors).first())


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, treating null as zero."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )
