from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.llm.sharding import assign_shards, jump_hash
from marketlake.plans.series import MAX_SERIES_ROWS_SETTING
from marketlake.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)


def jump_hash_reference(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    expected = [jump_hash_reference(key, n_shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], n_shards).tolist() == expected


def test_shards_are_balanced_and_resharding_only_moves_keys_to_new_shards():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 50)
    assert np.bincount(before) == pytest.approx([len(KEYS) / 40] * 40, rel=0.08)
    assert after[before != after].min() == 40
    assert (before != after).mean() == pytest.approx(10 / 50, rel=0.03)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    rows = (
        [(None, "no id")] * 2
        + [(7, "hot")] * 300
        + list(enumerate(EDGE_CASE_TEXTS * 40))
    )
    docs_df = documents(spark, rows).withColumn("slot", F.lit("stale"))
    sharded_df = assign_shards(docs_df, 5, grown_to=6)
    assert sharded_df.columns == [*docs_df.columns, "shard", "grown_shard"]

    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in sharded_df.collect():
        assert (
            row.grown_shard in (row.shard, 5)
            and row["group"] == row["_block"] == "extra"
        )
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())


def test_assignments_are_independent_of_partitioning_and_key_width(spark):
    keys_df = spark.range(500).toDF("doc_id")
    expected = collect_sorted_rows(assign_shards(keys_df, 4))
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        int_keys_df = keys_df.repartition(5).select(F.col("doc_id").cast("int"))
        assert collect_sorted_rows(assign_shards(int_keys_df, 4)) == expected


@pytest.mark.parametrize("hot_key", [-1, None])
def test_skewed_key_is_distributed_across_tasks(spark, hot_key):
    key_col = (
        F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("doc_id")
    )
    conf_overrides = {
        MAX_SERIES_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        sharded_df, rerun_df = (
            assign_shards(spark.range(0, 3000, 1, n).select(key_col), 2) for n in (1, 3)
        )
        rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
        assert collect_sorted_rows(sharded_df) == collect_sorted_rows(rerun_df)
    assert len(rows) == 3000 and max(Counter(row.task for row in rows).values()) < 500
    for shard in (0, 1):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_handles_empty_input_and_rejects_invalid_shard_counts(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    for n_shards, n_target_shards in ((0, None), (3, 2)):
        with pytest.raises(InvalidInput):
            assign_shards(documents(spark, []), n_shards, grown_to=n_target_shards)
