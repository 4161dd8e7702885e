"""Jobs that maintain a table of split-adjusted bars as new splits are reported.

Each row stores its ``raw`` values alongside the adjusted ones. Restatements recompute from the raw
values, so a split is never applied twice and the result always matches a full rebuild. A split
affects a symbol's entire history, so the table is hash-partitioned by symbol rather than by time.
A snapshot of the applied splits is also stored to determine which symbols a restatement must read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.errors import InvalidInput
from marketlake.functions.symbols import symbol_bucket
from marketlake.operators.bars import current_bars
from marketlake.operators.master import BAR_KEY
from marketlake.operators.splits import (
    adjusted_values,
    usable_splits,
    with_split_factor,
)
from marketlake.plans.bounds import metadata_limit
from marketlake.plans.joins import filter_by_keys
from marketlake.schemas import BAR_SCHEMA, OHLCV_FIELDS, OHLCV_COLUMNS
from marketlake.sources import storage
from marketlake.sources.partitioned import PartitionedTable
from marketlake.sources.tables import read_parquet, write_table

MIN_BUCKETS = 16
BARS_PER_BUCKET = 250_000

_ADJUSTED_BARS_SCHEMA = (
    f"{BAR_SCHEMA}, raw struct<{OHLCV_FIELDS}>, factor double, n_splits bigint, previous_factor double, "
    "bucket int"
)


def adjusted_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the split-adjusted bars table. ``previous_factor`` is null until a bar is restated."""
    # Cluster restated bars within each file so queries for them can skip other Parquet pages.
    sort_cols = ("previous_factor", *BAR_KEY)
    return PartitionedTable(
        spark, path, StructType.fromDDL(_ADJUSTED_BARS_SCHEMA), ("bucket",), sort_cols
    )


def store_adjusted_bars(
    bars: DataFrame,
    splits: DataFrame,
    table: PartitionedTable,
    buckets: int | None = None,
) -> None:
    """Adjust the current bars for ``splits`` and write them to ``table``.

    With more ``buckets``, a restatement rewrites a smaller fraction of the table. The default
    bucket count scales with the number of bars. An existing table keeps its bucket count.
    """
    state = _state_log(table).last() or {
        "buckets": buckets
        or min(
            max(bars.count() // BARS_PER_BUCKET, MIN_BUCKETS),
            metadata_limit(table.spark),
        ),
        "side": 0,
    }
    _state_log(table).append(state | {"settled": False})
    extra_cols = {
        "bucket": _bucket(state),
        "previous_factor": F.lit(None).cast("double"),
    }
    table.replace(
        _apply_adjustment(
            with_split_factor(current_bars(bars).withColumns(extra_cols), splits)
        )
    )
    write_table(usable_splits(splits), f"{table.path}/_splits/{state['side']}")
    _state_log(table).append(state | {"settled": True})


def restate(splits: DataFrame, table: PartitionedTable) -> int:
    """Restate bars whose split adjustment has changed and return the number restated.

    ``splits`` must contain all known splits. Only the buckets of symbols with changed splits are
    read, unless the previous run was interrupted, in which case the full table is scanned.
    """
    if (state := _state_log(table).last()) is None:
        raise InvalidInput(f"{table.path} holds no adjusted bars; store some first")
    table.recover()
    next_slot = 1 - state["side"]
    known_splits = write_table(
        usable_splits(splits), f"{table.path}/_splits/{next_slot}"
    )
    if state["settled"]:
        applied_splits = read_parquet(
            table.spark, f"{table.path}/_splits/{state['side']}", "splits"
        )
        changed = (
            applied_splits.union(known_splits)
            .groupBy(*known_splits.columns)
            .count()
            .filter("count = 1")
        )
        buckets = table.count_by_partition(
            changed.select(_bucket(state).alias("bucket"))
        )
        bars = filter_by_keys(table.read(buckets), changed, "symbol")
    else:
        bars = table.read()

    prev_cols = F.col("factor").alias("previous_factor"), F.col("n_splits").alias(
        "previous_n_splits"
    )
    affected = with_split_factor(
        bars.select(*BAR_KEY, "bucket", "raw.*", *prev_cols), known_splits
    ).filter(
        "n_splits != previous_n_splits OR abs(factor - previous_factor) > 1e-12 * factor"
    )
    _state_log(table).append(state | {"settled": False})
    counts = table.upsert(
        _apply_adjustment(affected).drop("previous_n_splits"), BAR_KEY
    )
    _state_log(table).append(state | {"side": next_slot, "settled": True})
    return sum(counts.values())


def _state_log(table: PartitionedTable) -> storage.RecordLog:
    return storage.RecordLog(table.spark, f"{table.path}/_states")


def _bucket(state: dict) -> Column:
    return symbol_bucket(state["buckets"])


def _apply_adjustment(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"raw": F.struct(*OHLCV_COLUMNS), **adjusted_values(F.col("factor"))}
    )
