"""Small helpers for text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
