"""Joins that Spark has no built-in operator for, or that data skew would push into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import MICROS_PER_MINUTE, to_micros
from marketlake.plans.bounds import in_large_group
from marketlake.plans.workspace import materialize

ROWS_PER_LANE = 200
MAX_EVENTS_FOR_HOUR_BLOCKS = 1_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a large table to a lookup with few rows per ``key``, preserving skew join optimization.

    Spark broadcasts ``lookup`` if its measured size is small enough. Otherwise it shuffles, and
    adaptive query execution (AQE) splits skewed partitions, but only if the join does not share a
    shuffle with an aggregate, window or join on the same key. Adding a hash of the key to the join
    condition, with a different seed for each lookup, prevents that shuffle reuse.
    """
    fact_key = F.col(key)
    lookup_key = F.col("_lookup_key")
    seed = F.lit(f"{how} {lookup.columns[-1]}")
    condition = (fact_key == lookup_key) & (
        F.hash(fact_key, seed) == F.hash(lookup_key, seed)
    )
    if where is not None:
        condition &= where
    renamed_lookup = lookup.withColumnRenamed(key, "_lookup_key")
    return facts.join(renamed_lookup, condition, how).drop("_lookup_key")


def filter_by_keys(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose ``key`` occurs in ``keys_df``."""
    return lookup_join(facts, keys_df.select(key).distinct(), key, "left_semi")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys.

    AQE splits partitions by input size, so it misses a key with modest input but very large
    output. The left rows of a skewed key are assigned to salt buckets (lanes) by the hash of
    ``salt_by``, and its right rows are replicated once per bucket.
    """
    # AQE never coalesces an explicit partition count; any other count would force a reshuffle.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys).alias("_key")
    required_salts = F.least(
        F.ceil(F.count("*") / rows_per_lane), F.lit(4 * num_partitions)
    ).alias("_lanes")
    skewed_keys = materialize(
        left.groupBy(key_hash).agg(required_salts).filter("_lanes > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    num_salts = F.coalesce("_lanes", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = lookup_join(
            df.select("*", key_hash), skewed_keys, "_key", "left"
        )
        salted = with_salt_counts.withColumn("_lane", salt).drop("_key", "_lanes")
        return salted.repartition(num_partitions, *keys, "_lane")

    salted_left = salt_and_repartition(left, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_right = salt_and_repartition(
        right, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_lane"]).drop("_lane")


def asof_join(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Join each probe row to the value of the latest event for its key at or before its time.

    Both sides have the columns ``key`` and ``time_col``. ``value_col`` is a struct column of
    ``events`` whose first field is the event time, followed by any tie-breakers. It is null in the
    result for a probe with no matching event.

    Time is bucketed into one-hour blocks, or one-minute blocks for skewed keys. Individual events
    are sorted only in blocks that contain a probe; every other block is reduced to its latest
    event before the shuffle.
    """
    is_skewed = in_large_group(events, [key], MAX_EVENTS_FOR_HOUR_BLOCKS)
    block_minutes = (
        F.lit(60) if is_skewed is None else F.when(is_skewed, 1).otherwise(60)
    )
    block = F.floor(to_micros(time_col) / MICROS_PER_MINUTE / block_minutes).alias(
        "_block"
    )
    latest_value = F.max(value_col).alias(value_col)
    events = events.select(key, time_col, value_col, block)
    probe_times = probes.select(key, time_col, block).dropna().distinct()
    probe_blocks = probe_times.select(key, "_block").distinct()
    probe_flag = {"_probe": F.lit(True)}

    prior_blocks_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        events.groupBy(key, "_block")
        .agg(latest_value)
        .unionByName(probe_blocks.withColumns(probe_flag), allowMissingColumns=True)
        .withColumn(value_col, F.max(value_col).over(prior_blocks_window))
        .filter("_probe")
        .drop("_probe")
    )
    probe_block_events = events.join(probe_blocks, [key, "_block"], "left_semi")
    candidates = probe_block_events.groupBy(key, time_col).agg(
        F.min("_block").alias("_block"), latest_value
    )

    # The default frame includes events at the probe's time. Seeds have a null time and sort first.
    running_window = Window.partitionBy(key, "_block").orderBy(time_col)
    matches = (
        probe_times.withColumns(probe_flag)
        .unionByName(candidates, allowMissingColumns=True)
        .unionByName(seeds, allowMissingColumns=True)
        .withColumn(value_col, F.max(value_col).over(running_window))
        .filter("_probe")
        .select(key, time_col, value_col)
    )
    return probes.join(matches, [key, time_col], "left")
