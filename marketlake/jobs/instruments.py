"""Jobs that process stored replies from the remote symbol search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.instruments import extract_instrument_hits, merge_instruments
from marketlake.operators.search import (
    decode_replies,
    extract_search_hits,
    unreadable_replies,
)
from marketlake.plans.workspace import cached
from marketlake.sources.tables import write_table


def decode_searches(searches: DataFrame, output: str) -> DataFrame:
    """Write the hits to ``OUTPUT/hits``, and report bad replies in ``unreadable_replies``."""
    with cached(decode_replies(searches)) as replies:
        write_table(unreadable_replies(replies), f"{output}/unreadable_replies")
        return write_table(extract_search_hits(replies), f"{output}/hits")


def upsert_instruments(
    searches: DataFrame, instruments: DataFrame, output: str
) -> DataFrame:
    """Upsert the latest hits into ``instruments`` and write the result to ``OUTPUT/instruments``.

    Skipped records are written to ``OUTPUT/unreadable_replies`` and ``OUTPUT/skipped_hits``.
    """
    with cached(decode_replies(searches)) as replies:
        hits = extract_instrument_hits(replies)
        write_table(unreadable_replies(replies), f"{output}/unreadable_replies")
        write_table(
            hits.filter(F.isnull("symbol")).drop("symbol"), f"{output}/skipped_hits"
        )
        return write_table(
            merge_instruments(instruments, hits), f"{output}/instruments"
        )
