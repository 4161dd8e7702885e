"""Assign rows to shards using jump consistent hashing (Lamping and Veach, 2014)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.llm.cluster import add_group_row_number, configure_python_workers

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    tiebreaker_cols: Sequence[str] = (),
    grown_to: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    The shard depends only on the key and ``n_shards``, so no range lookup table is needed. If
    ``grown_to`` is set, ``grown_shard`` is the row's shard after scaling out to that many shards.
    Each row either keeps its shard or moves to a newly added one, which minimizes data movement.

    All rows are preserved. Rows with equal keys (including nulls) share a shard, and hot keys are
    spread across tasks. ``tiebreaker_cols`` orders rows with equal keys to make their slots
    deterministic. Existing output columns are overwritten. Document text is not inspected.
    """
    if not 1 <= n_shards <= (n_shards if grown_to is None else grown_to) < 2**31:
        raise InvalidInput(
            "there must be at least one shard, and shards can only be appended"
        )
    configure_python_workers(df.sparkSession)
    shard_cols = {"shard": _shard_id(key_col, n_shards)}
    if grown_to is not None:
        shard_cols["grown_shard"] = _shard_id(key_col, grown_to)
    return add_group_row_number(
        df.withColumns(shard_cols), "shard", [key_col, *tiebreaker_cols], "slot"
    )


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key: its last jump target below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + 1
        target = (shards[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = target < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = target[in_range]
    return shards


def _shard_id(key_col: str, n_shards: int) -> Column:
    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    # Hash the key as a string so shards stay stable when the column is widened from int to long.
    return jump_hash_udf(F.xxhash64(F.col(key_col).cast("string")))
