"""Hive-style (``column=value``) partitioned tables with partition-level updates.

Plain files are not transactional, so each table must have a single writer.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.text import quoted
from marketlake.plans.bounds import collect_metadata, empty_frame, task_count
from marketlake.plans.latest import upsert_rows
from marketlake.plans.workspace import cached
from marketlake.session import settings
from marketlake.sources import csv_format, storage
from marketlake.sources.tables import write_table

Format = Literal["parquet", "csv"]
Partition = tuple

# Parallelize even small writes, since creating a file costs more than writing its rows.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@dataclass(frozen=True)
class PartitionedTable:
    """A table with the given ``schema``, partitioned by non-null integer or date columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    format: Format = "parquet"

    def read(
        self, partitions: Iterable[Partition] | None = None, tolerant: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other folder."""
        if partitions is None:
            paths = [self.path] if storage.exists(self.spark, self.path) else []
        else:
            paths = self._stored_folders(partitions)
        return self._load(paths, tolerant)

    def count_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` per table partition."""
        counts = collect_metadata(df.groupBy(*self.partition_by).count(), "partitions")
        return {tuple(row[:-1]): row[-1] for row in counts}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self.recover()
        self._write(df, "overwrite")

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> dict[Partition, int]:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        Partition overwrites are not atomic, so the merged rows are first staged in a write-ahead
        journal inside the table. If the overwrite is interrupted, the next write replays the
        journal, so no existing rows are lost. Returns the number of changes per partition.
        """
        self.recover()
        with cached(changes):
            partition_counts = self.count_by_partition(changes)
            existing_folders = self._stored_folders(partition_counts)
            merged = merge_fn(self._load(existing_folders), changes)
            if existing_folders:
                journal_entry = storage.OwnedFolder(self.spark, self._journal)
                write_table(merged, f"{journal_entry.path}/rows")
                self._apply(journal_entry.path)
                journal_entry.discard()
            elif partition_counts:
                self._write(merged, "overwrite")
        return partition_counts

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> dict[Partition, int]:
        """Upsert ``changes``, replacing existing rows that match on ``keys``."""
        return self.merge(
            changes, lambda existing, updates: upsert_rows(existing, updates, keys)
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> dict[Partition, int]:
        """Idempotently append distinct rows whose ``keys`` are not in the affected partitions."""
        if partition_counts := self.count_by_partition(df):
            existing_keys = self.read(partition_counts).select(*keys)
            self._write(
                df.distinct().join(existing_keys, list(keys), "left_anti"), "append"
            )
        return partition_counts

    def recover(self) -> None:
        """Complete any interrupted merge whose rows were fully written to the journal."""
        for marker in storage.glob(self.spark, self._journal, "*/rows/_SUCCESS"):
            entry_path = f"{self._journal}/{marker.partition('/')[0]}"
            recovery_log = storage.RecordLog(self.spark, f"{entry_path}/recovered")
            if recovery_log.last() is None:
                self._apply(entry_path)
                recovery_log.append({"table": self.path})

    def folder_of(self, partition: Partition) -> str:
        """Return the folder path of a partition."""
        parts = zip(self.partition_by, partition, strict=True)
        return "/".join([self.path, *(f"{name}={value}" for name, value in parts)])

    def holds(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        key_literals = ", ".join(
            f"'{'/'.join(map(str, partition))}'" for partition in partitions
        )
        key_expr = f"concat_ws('/', {', '.join(self.partition_by)})"
        return (
            F.expr(f"{key_expr} IN ({key_literals})") if key_literals else F.lit(False)
        )

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _apply(self, entry_path: str) -> None:
        df = self.spark.read.schema(self.schema).parquet(
            storage.escape_glob(f"{entry_path}/rows")
        )
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        with settings(df.sparkSession, _WRITE_SETTINGS):
            # Rebalancing coalesces a small partition into one file and splits a large one.
            sorted_df = (
                df.select(*map(quoted, self.schema.names))
                .hint("rebalance", 4 * task_count(self.spark), *self.partition_by)
                .sortWithinPartitions(*self.partition_by, *self.sort_by)
            )
            if self.format == "csv":
                writer = csv_format.to_text(sorted_df).write.options(
                    **csv_format.WRITE_OPTIONS
                )
            else:
                writer = sorted_df.write
            writer.partitionBy(*self.partition_by).save(
                self.path, self.format, mode, partitionOverwriteMode="dynamic"
            )

    def _stored_folders(self, partitions: Iterable[Partition]) -> list[str]:
        folders = map(self.folder_of, partitions)
        return [folder for folder in folders if storage.exists(self.spark, folder)]

    def _load(self, paths: list[str], tolerant: bool = False) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        paths = [storage.escape_glob(path) for path in paths]
        if self.format == "parquet":
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return reader.parquet(*paths).select(*map(quoted, self.schema.names))
        fields = [
            (
                field
                if field.name in self.partition_by
                else StructField(field.name, StringType())
            )
            for field in self.schema
        ]
        reader = csv_format.create_reader(self.spark, tolerant).schema(
            StructType(fields)
        )
        return csv_format.from_text(reader.load(paths, basePath=self.path), self.schema)


def monthly_table(
    spark: SparkSession, path: str, schema: StructType, format: Format = "csv"
) -> PartitionedTable:
    """Return a table partitioned by year and month, with files sorted by time and then symbol."""
    partition_cols = ("year", "month")
    fields = [schema[name] for name in partition_cols] + [
        f for f in schema if f.name not in partition_cols
    ]
    sort_cols = tuple(
        name for name in ("datetime", "symbol", "day") if name in schema.names
    )
    return PartitionedTable(
        spark, path, StructType(fields), partition_cols, sort_cols, format
    )
