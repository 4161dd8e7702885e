"""Readers and writers for plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import InvalidInput
from marketlake.plans.bounds import task_count
from marketlake.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from marketlake.sources import storage

# Recovery detects completed writes by their _SUCCESS marker, which a cluster may have disabled.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table (a file or a folder of files) in a data folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data with the schema of input ``table``, validating the columns present.

    Missing optional columns are dropped. Missing required columns raise instead of reading as null.
    """
    if not storage.exists(spark, path):
        raise InvalidInput(f"there is no table of {table} at {path}")
    actual_cols = {
        name.lower() for name in spark.read.parquet(storage.escape_glob(path)).columns
    }
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(storage.escape_glob(path))
    missing_cols = set(df.columns) - actual_cols
    if missing_required := missing_cols.difference(OPTIONAL_COLUMNS.get(table, ())):
        raise InvalidInput(
            f"the {table} at {path} lack the columns {sorted(missing_required)}"
        )
    return df.drop(*missing_cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from a data folder, assuming it matches its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        storage.escape_glob(table_path(folder, name))
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table that is expensive to parse, repartitioning only if it has too few files.

    A Parquet row group cannot be split, so a handful of files would leave most cores idle.
    """
    df = read_table(spark, folder, name)
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(task_count(spark), df.columns[0])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    storage.ensure_replaceable(path, df)
    df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(path))
