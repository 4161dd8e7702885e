"""Cluster utilities for the operators: worker setup, intermediate tables and row numbering."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.bounds import in_large_group
from marketlake.plans.series import Series, max_series_rows
from marketlake.plans.workspace import materialize, new_scratch_path, get_shared_folder
from marketlake.sources import storage

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 10**6

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()

PersistFn = Callable[[DataFrame], DataFrame]


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers, so it need not be installed, and limit Arrow batch size.

    Batches are buffered off-heap in both the JVM and the worker, so they are kept small unless the
    session already configures their size.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    context = spark.sparkContext
    if context in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(storage.to_uri(spark, path))
    _prepared_contexts.add(context)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in shared storage, so it survives executor loss."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(storage.escape_glob(path))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    folder = storage.OwnedFolder(spark, get_shared_folder(spark))
    table_ids = count()
    try:
        yield lambda df: stored(df, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


def add_group_row_number(
    df: DataFrame, group_col: str, keys: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name``, a zero-based row number within each ``group_col``, ordered by key hash.

    Groups are partitioned by the hash's leading bits, so even the largest is spread over all tasks.
    Row numbers depend only on the ``keys`` columns; rows with equal keys get consecutive numbers.
    Hot keys with too many rows for one task are salted and share the last numbers in their group.
    """
    spark = df.sparkSession
    n_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    is_hot_key = in_large_group(df, keys, max_series_rows(spark))
    keyed_df = df.select(
        F.col(group_col).alias("group"),
        (F.lit(False) if is_hot_key is None else is_hot_key).alias("frequent"),
        F.xxhash64(*(F.col(key).cast("string") for key in keys)).alias("spread"),
        F.struct(*keys).alias("identity"),
        F.struct("*").alias("row"),
    )
    if is_hot_key is not None:
        # The salt is nondeterministic, so materialize it before the row numbering depends on it.
        salt = F.when(F.col("frequent"), F.xxhash64(F.monotonically_increasing_id()))
        keyed_df = materialize(
            keyed_df.withColumn("spread", F.coalesce(salt, "spread"))
        )
    bucket = (
        F.shiftright("spread", 64 - n_bits) + F.col("frequent").cast("long") * 2**n_bits
    )
    series = Series(("group",), ("frequent", "spread", "identity"), bucket)
    numbered_row = F.col("row").withField(name, F.col("number") - 1)
    return (
        series.numbered(keyed_df, "number")
        .select(numbered_row.alias("row"))
        .select("row.*")
    )
