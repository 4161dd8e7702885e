"""Column expressions and joins shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.plans.bounds import broadcast_if_small


def sanitized_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_key(column: Column | str = "text") -> Column:
    """Return a 16-byte hash of the text for use as a shuffle and join key."""
    return F.unhex(F.substring(F.sha2(F.coalesce(column, F.lit("")), 256), 1, 32))


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: list[str]
) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting any with the same names."""
    return docs.withColumns({name: struct[name] for name in field_names})


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against a materialized table of ``doc_id`` and ``text_key``.

    No text is shuffled as long as the key table is small enough to broadcast.
    """
    doc_keys = broadcast_if_small(doc_keys.select("doc_id", "text_key"))
    same_id = docs["doc_id"].eqNullSafe(doc_keys["doc_id"])
    return docs.join(
        doc_keys, same_id & (text_key(docs["text"]) == doc_keys["text_key"]), how
    )
