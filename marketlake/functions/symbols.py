"""Symbol names: ``EXCHANGE:NAME`` for instruments and ``EXCHANGE:ROOT<n>!`` for futures series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import full_match

FILE_PREFIX_LENGTH = 64


def extract_exchange(symbol: Column | str) -> Column:
    """Return the text before the first colon, or the whole symbol if it has no colon."""
    return F.substring_index(symbol, ":", 1)


def is_qualified(symbol: Column) -> Column:
    """Check whether the symbol has an exchange prefix."""
    return symbol.contains(":")


def qualify_symbol(exchange: Column | str, name: Column | str) -> Column:
    """Build a qualified symbol of the form ``EXCHANGE:NAME``."""
    return F.concat(exchange, F.lit(":"), name)


def futures_name(root: Column | str, contract: Column) -> Column:
    """Build the continuous futures symbol for a root and contract number."""
    return F.concat(root, contract.cast("string"), F.lit("!"))


def qualified_name(symbol: Column, exchange: Column, contract: Column) -> Column:
    """Build the qualified symbol that identifies a requested series in the feed.

    Already qualified symbols are returned unchanged. Otherwise, a non-integer contract yields null.
    """
    base_symbol = qualify_symbol(exchange, symbol)
    return (
        F.when(is_qualified(symbol), symbol)
        .when(contract.isNull(), base_symbol)
        .when(
            full_match(contract.cast("string"), "-?[0-9]+"),
            futures_name(base_symbol, contract),
        )
    )


def file_prefix(symbol: Column | str) -> Column:
    """Truncate, sanitize and lowercase a symbol for use as a file name prefix."""
    return F.translate(
        F.regexp_replace(
            F.substring(symbol, 1, FILE_PREFIX_LENGTH), "[^A-Za-z0-9]", "-"
        ),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def symbol_bucket(n_buckets: int) -> Column:
    """Compute the bucket ID for a table that is hash-partitioned by ``symbol``."""
    return F.pmod(F.xxhash64("symbol"), F.lit(n_buckets)).cast("int")
