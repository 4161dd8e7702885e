"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key.

    Uses an aggregate instead of a window, so skewed keys are reduced before the shuffle.
    """
    other_cols = [quoted(name) for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    deduplicated = df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")
    return deduplicated.select(*map(quoted, df.columns))


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the ``existing`` rows whose key is not in ``updates``."""
    return updates.unionByName(
        existing.join(updates.select(*keys), list(keys), "left_anti")
    )
