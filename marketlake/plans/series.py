"""Ordered computations over series of any length.

A window partitioned by symbol processes a whole series in one task. That is the cheapest plan for
a short series, but a bottleneck for a long one. :class:`Series` splits long series into
consecutive blocks, processes the blocks in parallel and propagates only one summary row from each
block to the later ones.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.plans.bounds import in_large_group

MAX_SERIES_ROWS_SETTING = "spark.marketlake.maxSeriesRows"
DEFAULT_MAX_SERIES_ROWS = 20_000

# Chunk size as a multiple of the number of rows that overlap with the previous chunk.
_CHUNK_TO_OVERLAP_RATIO = 32


def max_series_rows(spark: SparkSession) -> int:
    """Return the maximum length of a series that is processed in a single task."""
    return int(spark.conf.get(MAX_SERIES_ROWS_SETTING, str(DEFAULT_MAX_SERIES_ROWS)))


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate of ``value`` that includes the current row unless ``before`` is set.

    ``combine`` must give the same result when applied to its own partial results, as ``F.sum``,
    ``F.product``, ``F.min`` and ``F.max`` do.
    """

    combine: Callable[[Column], Column]
    value: Column
    before: bool = False


@dataclass(frozen=True, eq=False)
class Series:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``block`` is a non-null expression that is non-decreasing in ``order``, such as a timestamp's
    date. ``is_long`` selects the groups to split into blocks, and is ``None`` if there are none.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: Column
    is_long: Column | None = field(default_factory=lambda: F.lit(True))
    descending: bool = False

    def fitted_to(self, df: DataFrame) -> "Series":
        """Return a copy that splits only the groups in ``df`` that exceed the row limit."""
        max_rows = max_series_rows(df.sparkSession)
        return replace(self, is_long=in_large_group(df, self.keys, max_rows))

    def ordered_by(self, *order: str, block: Column | None = None) -> "Series":
        """Return a copy with the same groups and a different sort order."""
        return replace(self, order=order, block=self.block if block is None else block)

    def reversed(self) -> "Series":
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        values = df.withColumns({name: spec.value for name, spec in aggregates.items()})
        if self.is_long is None:
            return _with_running_aggregates(
                values, self._window(self.order), aggregates
            )

        values = values.withColumn("_block", F.when(self.is_long, self.block))
        block_totals = (
            values.filter(self.is_long)
            .groupBy(*self.keys, "_block")
            .agg(
                *[
                    spec.combine(F.col(name)).alias(name)
                    for name, spec in aggregates.items()
                ]
            )
        )
        # Each block starts with a seed row holding the aggregate of all preceding blocks.
        exclusive_aggs = {
            name: replace(spec, before=True) for name, spec in aggregates.items()
        }
        seeds = _with_running_aggregates(
            block_totals, self._window(("_block",)), exclusive_aggs
        )
        seeded = values.withColumn("_seed", F.lit(False)).unionByName(
            seeds.withColumn("_seed", F.lit(True)), allowMissingColumns=True
        )
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(
            F.desc("_seed"), *self._sorted(self.order)
        )
        return (
            _with_running_aggregates(seeded, block_window, aggregates)
            .filter("NOT _seed")
            .drop("_seed", "_block")
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        return self.running(df, **{output_col: RunningAggregate(F.sum, F.lit(1))})

    def trailing(
        self,
        df: DataFrame,
        lookback: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` with a window giving each row access to ``lookback`` preceding rows.

        ``transform`` adds columns and must preserve its input rows and columns. A long series is
        split into equal-sized chunks, each overlapping the last rows of the previous chunk.
        """
        if self.is_long is None:
            return transform(df, self._window(self.order))

        chunk_size = lookback * _CHUNK_TO_OVERLAP_RATIO
        primary_chunk = F.floor(F.col("_position") / chunk_size)
        last_chunk = F.floor((F.col("_position") + lookback) / chunk_size)
        chunks = self.numbered(df.filter(self.is_long), "_position").withColumn(
            "_piece", F.explode(F.sequence(primary_chunk, last_chunk))
        )
        chunk_window = Window.partitionBy(*self.keys, "_piece").orderBy(
            *self._sorted(self.order)
        )
        combined = df.filter(~self.is_long).unionByName(
            chunks, allowMissingColumns=True
        )
        in_primary_chunk = F.col("_piece").eqNullSafe(primary_chunk)
        return (
            transform(combined, chunk_window)
            .filter(in_primary_chunk)
            .drop("_piece", "_position")
        )

    def _sorted(self, columns: tuple[str, ...]) -> list[Column]:
        return [F.desc(name) if self.descending else F.asc(name) for name in columns]

    def _window(self, order: tuple[str, ...]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self._sorted(order))


def _with_running_aggregates(
    df: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns(
        {
            name: spec.combine(F.col(name)).over(
                window.rowsBetween(Window.unboundedPreceding, -1 if spec.before else 0)
            )
            for name, spec in aggregates.items()
        }
    )
