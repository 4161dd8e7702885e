"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from marketlake.plans.joins import lookup_join
from marketlake.queries.index import all_queries
from marketlake.session import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        result = (
            all_queries()[query](spark, sample_dir) if isinstance(query, str) else query
        )
        result.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "bars_calendar_fill",
        "futures_roll_calendar",
        "history",
        "messages_split",
        "price_at_request",
        "quote_snapshot",
        "symbol_search",
    ],
)
def test_no_cross_join_python_udf_or_single_partition_without_auto_broadcast(
    spark, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan_of(name)
        )


@pytest.mark.parametrize(
    "name", ["max_drawdown", "rolling_price_statistics", "bars_quality_audit"]
)
def test_long_series_windows_are_not_partitioned_by_symbol_alone(
    plan_of, long_series, name
):
    assert not re.search(r"windowspecdefinition\(symbol#\d+, datetime", plan_of(name))


@pytest.mark.parametrize("name", ["last_n_bars", "top_movers"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_decoding_and_filling_share_one_shuffle(plan_of):
    assert plan_of("fill_missing_cells").count("Exchange") == 1


def test_resample_uses_partial_aggregation_and_does_not_shuffle_by_interval(plan_of):
    plan = plan_of("ticks_resample")
    assert not re.search(r"Exchange .*interval_code", plan)
    assert re.search(r"Exchange .*\n.*partial_min\(struct", plan)


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<datetime:timestamp_ntz,symbol:string>" in plan_of(
        "bars_count"
    )
    assert "symbol:string,close:double>" in plan_of("max_drawdown")


def test_skew_join_is_optimized_when_followed_by_aggregation_on_join_key(
    spark, plan_of
):
    numbers = spark.range(60_000, numPartitions=6)
    facts = numbers.selectExpr("if(id % 9 = 0, id, 0) AS key", "hash(id) AS x")
    lookup = spark.range(99).toDF("key")
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        aggregated = lookup_join(facts, lookup, "key").groupBy("key").agg(F.max("x"))
        aggregated.collect()
        assert "skew=true" in plan_of(aggregated)
