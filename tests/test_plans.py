"""Tests comparing the distributed algorithms with plain Python reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput, TooLarge
from marketlake.plans import bounds, joins, workspace
from marketlake.plans.bounds import collect_metadata
from marketlake.plans.graphs import connected_components, follow_chains
from marketlake.plans.joins import asof_join, fan_out_join
from marketlake.plans.series import MAX_SERIES_ROWS_SETTING, RunningAggregate, Series
from marketlake.session import settings
from marketlake.sources import steps
from marketlake.sources.storage import RecordLog
from tests.support import assert_rows_equal, at, table


@pytest.fixture
def points():
    rng = random.Random(1)
    sizes = {"long": 300, "single": 1, None: 9}
    return {
        key: [
            (time, rng.randint(-9, 9))
            for time in sorted(rng.sample(range(-900, 900), size))
        ]
        for key, size in sizes.items()
    }


def frame(spark, points):
    rows = [
        (key, *point)
        for key, series_points in points.items()
        for point in series_points
    ]
    return table(spark, "key string, time int, value int", rows)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_blocks(spark, points, descending):
    series = Series(
        ("key",), ("time",), F.floor(F.col("time") / 25), descending=descending
    )
    result_df = series.running(
        frame(spark, points),
        total=RunningAggregate(F.sum, F.col("value")),
        best_before=RunningAggregate(F.max, F.col("value"), before=True),
    )
    expected = []
    for key, series_points in points.items():
        times, values = zip(*sorted(series_points, reverse=descending))
        preceding_max = [None, *accumulate(values, max)]
        expected += [
            (key, *row) for row in zip(times, values, accumulate(values), preceding_max)
        ]
    assert_rows_equal(result_df, expected)


def test_trailing_windows_span_chunks_and_sparse_blocks(spark, points):
    series = Series(("key",), ("time",), F.floor(F.col("time") / 4))
    result_df = series.trailing(
        frame(spark, points),
        3,
        lambda df, window: df.withColumn(
            "sum", F.sum("value").over(window.rowsBetween(-3, 0))
        ),
    )
    expected = [
        (
            key,
            *point,
            sum(
                value for _, value in series_points[max(0, position - 3) : position + 1]
            ),
        )
        for key, series_points in points.items()
        for position, point in enumerate(series_points)
    ]
    assert_rows_equal(result_df, expected)


def test_only_long_series_are_split_unless_large_group_limit_is_reached(
    spark, points, monkeypatch
):
    series = Series(("key",), ("time",), F.col("time"))
    df = frame(spark, points)
    assert series.fitted_to(df).is_long is None
    with settings(spark, {MAX_SERIES_ROWS_SETTING: "299"}):
        assert df.filter(series.fitted_to(df).is_long).count() == len(points["long"])
        monkeypatch.setattr(bounds, "MAX_LARGE_GROUPS", 1)
        assert df.filter(series.fitted_to(df).is_long).count() == df.count()


@pytest.mark.parametrize("busy_above", [0, 1000])
def test_asof_join_matches_latest_event_with_unbounded_lookback(
    spark, monkeypatch, busy_above
):
    monkeypatch.setattr(joins, "MAX_EVENTS_FOR_HOUR_BLOCKS", busy_above)
    rng, start = random.Random(2), at("2024-01-01")

    def sample_timestamp():
        return start + timedelta(
            minutes=rng.choice([0, 20, 60, 61, 119, 120, 5000, 90000])
        )

    events = [(rng.choice("ab"), sample_timestamp(), number) for number in range(14)]
    probes = [
        (rng.choice("abc"), sample_timestamp() + timedelta(rng.choice([-1, 0, 0, 3])))
        for _ in range(60)
    ]
    probes.append((None, start))
    joined_df = asof_join(
        table(spark, "key string, time timestamp_ntz", probes),
        table(spark, "key string, time timestamp_ntz, number int", events).withColumn(
            "event", F.struct("time", "number")
        ),
        "key",
        "time",
        "event",
    )
    expected = [
        (
            key,
            time,
            max((e for e in events if e[0] == key and e[1] <= time), default=[None])[
                -1
            ],
        )
        for key, time in probes
    ]
    assert_rows_equal(joined_df.select("key", "time", "event.number"), expected)


def test_fan_out_join_distributes_skewed_key_and_preserves_all_matches(spark):
    left_rows = [("busy" if i < 200 else "quiet", i) for i in range(203)]
    right_rows = [(key, i) for key in ("busy", "quiet", "unasked") for i in range(3)]
    joined_df = fan_out_join(
        table(spark, "key string, a int", left_rows),
        table(spark, "key string, b int", right_rows),
        ["key"],
        "a",
        rows_per_lane=10,
    )
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for key, a in left_rows
            for right_key, b in right_rows
            if key == right_key
        ],
    )
    key_partitions = (
        joined_df.select("key", F.spark_partition_id()).distinct().collect()
    )
    assert sum(key == "busy" for key, _ in key_partitions) > 1


def test_fan_out_join_distributes_many_skewed_keys(spark):
    left_df = spark.range(1500 * 60).selectExpr("id % 1500 AS key", "id AS a")
    joined_df = fan_out_join(
        left_df, spark.range(1500).toDF("key"), ["key"], "a", rows_per_lane=5
    )
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert joined_df.count() == left_df.count()
    assert partition_counts_df.filter("count > 1").count() == 1500


def test_follow_chains_resolves_terminal_nodes_and_detects_cycles(spark):
    edges = [(node, node + 1) for node in range(37)]
    edges += [(100, 101), (101, 102), (102, 100), (103, 100)]
    resolved_df = follow_chains(table(spark, "node int, target int", edges))
    cycle_rows = [(node, None, None) for node in range(100, 104)]
    assert_rows_equal(
        resolved_df, [(node, 37, 37 - node) for node in range(37)] + cycle_rows
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 130))]
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(40)]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in component_ids:
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert_rows_equal(
        connected_components(table(spark, "a int, b int", edges * 2)),
        component_ids.items(),
    )


def test_collect_metadata_raises_instead_of_truncating(spark):
    with settings(spark, {bounds.MAX_METADATA_ROWS_SETTING: "3"}):
        assert len(collect_metadata(spark.range(3), "numbers")) == 3
        with pytest.raises(TooLarge, match=bounds.MAX_METADATA_ROWS_SETTING):
            collect_metadata(spark.range(4), "numbers")


def test_table_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10)
    assert bounds.broadcast_if_small(df) is not df
    assert bounds.broadcast_if_small(df, F.lit(2**30)) is df


def test_step_table_compacts_directories_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "FOLDERS_PER_MERGE", 3)
    step_table = steps.StepTable(spark, str(tmp_path), "id bigint", "id")
    for step in (1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10):
        step_table.append(step, spark.range(step, step + 1, numPartitions=1))
        assert_rows_equal(step_table.read(step), zip(range(1, step + 1)))
    assert len(list(tmp_path.iterdir())) == 5


def test_record_log_finds_last_record_without_listing_files(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path))
    for i in range(10):
        assert log.last() == ({"n": i - 1} if i else None)
        log.append({"n": i})
    assert log.all() == [{"n": i} for i in range(10)]


def test_scratch_path_uses_directory_from_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: "/tmp/shared/"
    )
    assert workspace.new_scratch_path(spark, "job").startswith("/tmp/shared/job-")


def test_scratch_path_does_not_fall_back_to_local_directory_on_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(spark, "job")
