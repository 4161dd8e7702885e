"""Append-only state tables whose per-batch cost scales with batch size, not total state size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.plans.bounds import empty_frame
from marketlake.sources import storage
from marketlake.sources.tables import write_table

# Number of folders at one level that are compacted into a single folder at the next level.
FOLDERS_PER_MERGE = 8


class StepLog:
    """Commit log for a stream's steps, numbered from 1. Steps commit after all their writes.

    An interrupted step is retried under the same number and overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._records = storage.RecordLog(spark, f"{folder}/_steps")
        self.last = self._records.last() or {"step": 0, "batch_id": None}

    @property
    def done(self) -> int:
        return self.last["step"]

    def is_replay(self, batch_id: int) -> bool:
        """Return whether the batch was committed to this log but not to Spark's checkpoint."""
        return batch_id == self.last["batch_id"]

    def record(self, **metadata) -> None:
        """Commit the next step, carrying over previous metadata unless it is overridden."""
        self.last = {**self.last, **metadata, "step": self.done + 1}
        self._records.append(self.last)


@dataclass(frozen=True)
class StepTable:
    """A table that appends one folder per step and uses tiered compaction to limit their number.

    Each base-8 digit of the step number gives the folder count at one level. Every eighth step
    compacts the previous seven into its own folder, every 64th also includes the seven compacted
    folders, and so on. A row is rewritten once per level, and paths are reused after compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    sort_by: str

    def read(self, n_steps: int) -> DataFrame:
        """Read the rows of all committed steps. ``n_steps`` must equal the committed step count."""
        return self._load(_folder_names(_to_digits(n_steps)))

    def append(
        self,
        step: int,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a step's rows. During compaction, ``compact`` may drop stale rows."""
        level, digit = next(
            level_digit for level_digit in enumerate(_to_digits(step)) if level_digit[1]
        )
        df = df.select(StructType.fromDDL(self.schema).names)
        if level:
            df = df.union(self._load(_folder_names(_to_digits(step - 1)[:level])))
            df = (compact(df) if compact else df).repartitionByRange(self.sort_by)
        write_table(
            df.sortWithinPartitions(self.sort_by), f"{self.path}/{level}-{digit}"
        )

    def _load(self, folder_names: list[str]) -> DataFrame:
        if not folder_names:
            return empty_frame(self.spark, StructType.fromDDL(self.schema))
        paths = (storage.escape_glob(f"{self.path}/{name}") for name in folder_names)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _to_digits(number: int) -> list[int]:
    """Return the digits of ``number`` in base ``FOLDERS_PER_MERGE``, least significant first."""
    quotient, digit = divmod(number, FOLDERS_PER_MERGE)
    return [digit, *_to_digits(quotient)] if number else []


def _folder_names(digits: list[int]) -> list[str]:
    return [
        f"{level}-{n + 1}" for level, digit in enumerate(digits) for n in range(digit)
    ]
