"""The CSV dialect shared by all CSV files this library writes."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.text import quoted

# Use RFC 4180 quoting and disable trimming so that any symbol round-trips unchanged.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# About 130 MB of bars. Files are not splittable, because a quoted field may span lines.
MAX_ROWS_PER_FILE = 2_000_000
WRITE_OPTIONS = {
    **DIALECT,
    "header": "true",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
}

# U+FFFF is a reserved Unicode noncharacter, so it should never appear in real text.
NULL_SENTINEL = chr(0xFFFF)
# An empty field always reads as null. A custom nullValue preserves a quoted "" as an empty string.
READ_OPTIONS = {
    **DIALECT,
    "header": "true",
    "multiLine": "true",
    "nullValue": NULL_SENTINEL,
}


def create_reader(spark: SparkSession, tolerant: bool = False) -> DataFrameReader:
    """Create a CSV reader that fails on a header mismatch instead of misaligning columns.

    With ``tolerant``, corrupt files are read best-effort and the caller must validate the result.
    """
    tolerance_options = {"enforceSchema": tolerant, "ignoreCorruptFiles": tolerant}
    return spark.read.format("csv").options(**READ_OPTIONS, **tolerance_options)


def to_text(df: DataFrame) -> DataFrame:
    """Format timestamps as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in timestamp_cols}
    )


def from_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns back to their types in ``schema``."""
    return df.select(
        [
            F.col(quoted(field.name)).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
