"""The master CSV, written by the download job and read by the publish job.

It is written as a folder of part files, each with a header. Reading also accepts a single file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.errors import InvalidInput
from marketlake.plans.bounds import empty_frame
from marketlake.schemas import BAR_SCHEMA, BAR_COLUMNS
from marketlake.sources import csv_format, storage


def read_master_csv(
    spark: SparkSession, path: str, with_row_id: bool = False, single_line: bool = False
) -> DataFrame:
    """Read the master CSV as string columns named by its header, including any extra columns.

    ``with_row_id`` adds a ``row_id`` that sorts in input line order. Files and folders are both
    read in multiline mode, which allows line breaks in quoted fields but limits each file to one
    task. Set ``single_line`` only if no field spans lines; it lets Spark split a very large file
    across tasks.
    """
    if not storage.exists(spark, path):
        raise InvalidInput(f"there is no master at {path}")
    df = csv_format.create_reader(spark).load(
        storage.escape_glob(path), multiLine=not single_line
    )
    if "datetime" not in df.columns:
        raise InvalidInput(
            f"the master at {path} has no datetime column, only {df.columns}"
        )
    if not with_row_id:
        return df
    position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    return df.withColumn("row_id", position)


def export_bars_csv(bars: DataFrame, path: str) -> bool:
    """Overwrite the master CSV with ``bars``. If empty, skip the write and return False."""
    if bars.isEmpty():
        return False
    write_master(bars.select(*BAR_COLUMNS), path)
    return True


def write_master(df: DataFrame, path: str) -> None:
    """Overwrite the master CSV with all columns of ``df``, whether typed or raw strings."""
    storage.ensure_replaceable(path, df)
    csv_format.to_text(df).write.mode("overwrite").options(
        **csv_format.WRITE_OPTIONS
    ).csv(path)


def read_exported_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the bars written by :func:`export_bars_csv`, preserving NaN values.

    Returns an empty DataFrame if the path does not exist.
    """
    schema = StructType.fromDDL(BAR_SCHEMA)
    if not storage.exists(spark, path):
        return empty_frame(spark, schema)
    return csv_format.from_text(read_master_csv(spark, path), schema)
