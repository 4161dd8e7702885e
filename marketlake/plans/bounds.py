"""Size checks that determine whether data fits in one task or process, or must be partitioned."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.errors import TooLarge
from marketlake.session import is_local

MAX_METADATA_ROWS_SETTING = "spark.marketlake.maxMetadataRows"
DEFAULT_MAX_METADATA_ROWS = 200_000
MAX_BROADCAST_SETTING = "spark.marketlake.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 48 * 2**20
MAX_LARGE_GROUPS = 1000

# Estimated size of a row with a few numeric and digest columns in a broadcast hash table.
_NARROW_ROW_BYTES = 96


def in_large_group(rows: DataFrame, keys: Sequence[str], limit: int) -> Column | None:
    """Return a predicate matching keys with more than ``limit`` rows, or ``None`` if none exist.

    This lets callers use a more expensive plan for the few skewed keys and the default plan for the
    rest. If there are too many skewed keys to list, the predicate matches every row. Only the key
    columns are read, and only their counts are shuffled.
    """
    large_groups = rows.groupBy(F.xxhash64(*keys)).count().where(F.col("count") > limit)
    hashes = dict(large_groups.orderBy(F.desc("count")).take(MAX_LARGE_GROUPS))
    if not hashes:
        return None
    return (
        F.xxhash64(*keys).isin(*hashes)
        if len(hashes) < MAX_LARGE_GROUPS
        else F.lit(True)
    )


def broadcast_if_small(rows: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a stored table if its estimated size is within the limit.

    Larger tables fall back to a shuffle join. ``extra_bytes`` is the per-row size of any string and
    array columns.
    """
    conf = rows.sparkSession.conf
    max_bytes = int(conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))
    row_bytes = F.lit(_NARROW_ROW_BYTES) + (0 if extra_bytes is None else extra_bytes)
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    return F.broadcast(rows) if (total_bytes or 0) <= max_bytes else rows


def metadata_limit(spark: SparkSession) -> int:
    """Return the maximum number of metadata rows (months, runs or columns) per process."""
    return int(
        spark.conf.get(MAX_METADATA_ROWS_SETTING, str(DEFAULT_MAX_METADATA_ROWS))
    )


def collect_metadata(rows: DataFrame, label: str) -> list[Row]:
    """Collect metadata rows to the driver, raising :class:`TooLarge` rather than truncating."""
    limit = metadata_limit(rows.sparkSession)
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooLarge(
            f"more than {limit} {label}; raise {MAX_METADATA_ROWS_SETTING} to allow it"
        )
    return collected


def metadata_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from metadata rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def task_count(spark: SparkSession) -> int:
    """Return a partition count that uses all cores in a compute-heavy stage with small input."""
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_cores)
    return min(n_tasks, 4 * n_cores) if is_local(spark) else n_tasks
