"""Normalize and validate history requests, and resolve them to instruments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.intervals import DAY, INTERVALS
from marketlake.functions.symbols import qualified_name
from marketlake.operators.sessions import with_zone

# Default values for omitted request fields.
DEFAULTS = {
    "exchange": "NSE",
    "interval_code": DAY,
    "n_bars": 10,
    "fut_contract": None,
    "extended_session": False,
}

BAD_CONTRACT = "contract"
BAD_INTERVAL = "interval"


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null fields and missing columns with :data:`DEFAULTS`."""
    filled_cols = {
        name: (
            F.coalesce(name, F.lit(value)) if name in requests.columns else F.lit(value)
        )
        for name, value in DEFAULTS.items()
    }
    filled_cols["fut_contract"] = filled_cols["fut_contract"].cast("string")
    return requests.withColumns(filled_cols)


def normalize(requests: DataFrame) -> DataFrame:
    """Apply defaults and add the qualified ``name`` and an ``error`` column (null if valid)."""
    name = qualified_name(F.col("symbol"), F.col("exchange"), F.col("fut_contract"))
    error = F.when(F.col("name").isNull(), BAD_CONTRACT).when(
        ~F.col("interval_code").isin(*INTERVALS), BAD_INTERVAL
    )
    return with_defaults(requests).withColumn("name", name).withColumn("error", error)


def qualify_symbols(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Return normalized requests as they would be sent. If ``strict``, raise on an invalid one."""
    qualified_requests = normalize(requests).select(
        "request_id", "name", "interval_code", "n_bars", "extended_session", "error"
    )
    if strict and (
        invalid_row := qualified_requests.filter(F.col("error").isNotNull()).first()
    ):
        raise InvalidInput(
            f"request {invalid_row.request_id} has an invalid {invalid_row.error}"
        )
    return qualified_requests


def resolve_symbols(
    requests: DataFrame, instruments: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Look up each request's instrument and time zone.

    Unmatched requests are kept, with ``resolved`` set to false.
    """
    detail_cols = ["exchange", "description", "type", "currency_code", "pricescale"]
    instrument_lookup = with_zone(
        instruments.select("symbol", *detail_cols), sessions, F.col("exchange")
    )
    return (
        normalize(requests)
        .select("request_id", "name")
        .join(instrument_lookup, F.col("name") == F.col("symbol"), "left")
        .withColumn("resolved", F.col("symbol").isNotNull())
        .select("request_id", "name", "resolved", *detail_cols, "zone")
    )
