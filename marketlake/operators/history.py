"""Serve a batch of history requests in a single query plan.

Requests for the same series share their computation. Each distinct series is built once, to the
maximum requested depth, and only the final bars are joined back to the requests.

A series is made up of *legs*, each a stored symbol with an effective date range. A plain symbol has
a single leg, and a futures series has one per contract. The *base bars* aggregated across the legs
are daily or one-minute bars. Trades older than any request's lookback are pruned at the scan, so a
request for a few bars processes a few days of data rather than the symbol's full history.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.intervals import INTRADAY, bucket_start
from marketlake.functions.symbols import is_qualified, qualify_symbol
from marketlake.functions.text import full_match
from marketlake.functions.times import day_of, floor_minutes
from marketlake.operators.bars import current_bars, nullify_non_finite, ohlcv_aggs
from marketlake.operators.futures import build_contract_legs, within_leg
from marketlake.operators.history_depth import trim_legs_to_depth, prune_rows_by_legs
from marketlake.operators.requests import BAD_CONTRACT, normalize
from marketlake.operators.sessions import filter_by_session
from marketlake.operators.splits import adjusted_values, with_split_factor
from marketlake.operators.ticks import priced_ticks, tick_bar_aggregates
from marketlake.plans.bounds import broadcast_if_small
from marketlake.plans.joins import fan_out_join, lookup_join
from marketlake.plans.series import Series, max_series_rows
from marketlake.plans.workspace import materialize, new_scratch_path
from marketlake.schemas import OHLCV_COLUMNS
from marketlake.sources.tables import write_table

BAD_COUNT, NO_BARS = "bar_count", "no_bars"

# ``source`` is a symbol when ``n`` is 0; otherwise it is a futures root with contract number ``n``.
_SERIES = ["source", "n", "interval_code", "extended_session"]


def is_futures_request() -> Column:
    """Return whether a request has a contract number and an unqualified symbol."""
    return F.col("fut_contract").isNotNull() & ~is_qualified(F.col("symbol"))


def is_intraday_request() -> Column:
    """Return whether a request's interval is in minutes or hours."""
    return F.coalesce(F.col("interval_code").isin(*INTRADAY), F.lit(False))


def history(
    requests: DataFrame,
    bars: DataFrame | None = None,
    *,
    ticks: DataFrame | None = None,
    minutes: DataFrame | None = None,
    sessions: DataFrame | None = None,
    splits: DataFrame | None = None,
    contracts: DataFrame | None = None,
) -> DataFrame:
    """Return the latest ``n_bars`` bars for each valid request, using its interval and session.

    Daily, weekly and monthly bars are built from the stored daily ``bars``. Intraday bars are built
    from ``ticks`` or, far more cheaply, from the stored one-minute bars in ``minutes``.
    Without ``sessions`` no session filter is applied, without ``splits`` bars are unadjusted, and
    without ``contracts`` futures requests return no rows. Futures are never adjusted, and can be
    requested as ``OIL`` with contract 1, as ``OIL1!`` or as ``EXCHANGE:OIL1!``.
    """
    if ticks is not None and minutes is not None:
        raise InvalidInput("history takes either ticks or minutes")
    if bars is None and ticks is None and minutes is None:
        raise InvalidInput("history needs bars, ticks or minutes")
    if contracts is not None:
        requests = expand_futures_names(requests, contracts)
    valid_requests = _with_series(requests).filter(F.col("error").isNull())
    series_requests = materialize(
        valid_requests.select("request_id", "name", "n_bars", *_SERIES)
    )
    legs = _build_series_legs(
        series_requests.groupBy(*_SERIES).agg(F.max("n_bars").alias("depth")), contracts
    )

    bar_dfs = []
    is_intraday = is_intraday_request()
    is_long = None
    if bars is not None:
        source_legs = legs.filter(~is_intraday)
        bar_dfs.append(
            _join_legs_and_adjust(
                _prepare_stored_bars(
                    prune_rows_by_legs(bars, source_legs), None, splits
                ),
                source_legs,
            )
        )
    if ticks is not None or minutes is not None:
        intraday_rows = (
            minutes if ticks is None else priced_ticks(ticks, has_copies=False)
        )
        session_rows = _filter_extended_hours(
            prune_rows_by_legs(intraday_rows, legs.filter(is_intraday)), sessions
        )
        source_legs = _materialize_legs_lookup(
            trim_legs_to_depth(legs.filter(is_intraday), session_rows, _SERIES)
        )
        min_date, max_depth = source_legs.agg(
            F.min("after").cast("string"), F.max("depth")
        ).first()
        recent_rows = prune_rows_by_legs(
            intraday_rows.filter(F.col("datetime") >= F.lit(min_date)), source_legs
        )
        build_base_bars = _prepare_stored_bars if ticks is None else _traded_pieces
        bar_dfs.append(
            _join_legs_and_adjust(
                build_base_bars(recent_rows, sessions, splits), source_legs
            )
        )
        # Series length is bounded by the calendar for daily data, and by depth otherwise.
        max_rows = max_series_rows(requests.sparkSession)
        is_long = (
            is_intraday & (F.col("depth") > max_rows)
            if (max_depth or 0) > max_rows
            else None
        )

    buckets = (
        reduce(DataFrame.unionByName, bar_dfs)
        .withColumn("bucket", bucket_start("datetime", F.col("interval_code")))
        .groupBy(*_SERIES, "depth", "bucket")
        .agg(*ohlcv_aggs())
    )
    by_recency = Series(
        tuple(_SERIES), ("bucket",), day_of("bucket"), is_long, descending=True
    )
    series_bars = by_recency.numbered(buckets, "recency").filter("recency <= depth")
    return _select_bars_per_request(series_bars, series_requests).select(
        "request_id",
        F.col("bucket").alias("datetime"),
        F.col("name").alias("symbol"),
        *OHLCV_COLUMNS,
    )


def find_unanswered_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Find requests with no matching row in ``results``.

    ``reason`` is contract, interval or bar_count for an invalid request, and no_bars otherwise.
    """
    return (
        _with_series(requests)
        .join(results.select("request_id").distinct(), "request_id", "left_anti")
        .select(
            "request_id",
            "name",
            "interval_code",
            "n_bars",
            F.coalesce("error", F.lit(NO_BARS)).alias("reason"),
        )
    )


def expand_futures_names(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Parse ``EXCHANGE:ROOT<n>!`` request names into root and contract number, for known roots.

    A root may itself end in digits; in that case the longest matching root is used.
    """
    name = F.col("name")
    digits = F.regexp_extract(name, r"\A[^:]*:[^:]+?([0-9]{1,9})!\z", 1)
    root = F.left(name, F.length(name) - 1 - F.col("n_digits")).alias("root")
    matched_roots = (
        normalize(requests)
        .filter(~is_futures_request() & (digits != ""))
        .withColumn("n_digits", F.explode(F.sequence(F.lit(1), F.length(digits))))
        .select("name", root)
        .distinct()
        .join(contracts, "root", "left_semi")
        .groupBy("name")
        .agg(F.max("root").alias("_root"))
    )
    parsed_fields = {
        "exchange": F.substring_index("_root", ":", 1),
        "symbol": F.substring_index("_root", ":", -1),
        "fut_contract": F.btrim(F.substr(name, F.length("_root") + 1), F.lit("!")),
    }
    updated_columns = {
        field: F.coalesce(value, field) for field, value in parsed_fields.items()
    }
    joined = lookup_join(
        normalize(requests), matched_roots, "name", "left", ~is_futures_request()
    )
    return joined.withColumns(updated_columns).drop("_root", "name", "error")


def _with_series(requests: DataFrame) -> DataFrame:
    """Normalize and validate requests, and add the series key columns."""
    is_futures = is_futures_request()
    validation_error = F.when(
        is_futures & ~full_match(F.col("fut_contract"), "0*[1-9][0-9]*"), BAD_CONTRACT
    ).when(F.col("n_bars") < 1, BAD_COUNT)
    return normalize(requests).withColumns(
        {
            "source": F.when(
                is_futures, qualify_symbol("exchange", "symbol")
            ).otherwise(F.col("name")),
            "n": F.when(is_futures, F.col("fut_contract").try_cast("int")).otherwise(0),
            "extended_session": F.col("extended_session") & is_intraday_request(),
            "error": F.coalesce("error", validation_error),
        }
    )


def _build_series_legs(
    requested_series: DataFrame, contracts: DataFrame | None
) -> DataFrame:
    """Resolve each series to its stored symbols and their effective date ranges."""
    unbounded = F.lit(None).cast("date")
    symbol_legs = requested_series.filter("n = 0").withColumns(
        {"symbol": F.col("source"), "after": unbounded, "through": unbounded}
    )
    if contracts is None:
        return _materialize_legs_lookup(symbol_legs)
    futures_legs = build_contract_legs(
        contracts, requested_series.withColumn("root", F.col("source"))
    )
    return _materialize_legs_lookup(
        symbol_legs.unionByName(futures_legs.drop("root", "expiry"))
    )


def _materialize_legs_lookup(legs: DataFrame) -> DataFrame:
    """Materialize legs for reuse in joins, broadcasting them if small to avoid shuffling prices."""
    # A checkpoint would retain the inflated size estimate from the upstream joins.
    stored_legs = write_table(legs, new_scratch_path(legs.sparkSession, "legs"))
    return broadcast_if_small(stored_legs, F.octet_length(F.concat("source", "symbol")))


def _prepare_stored_bars(
    bars: DataFrame, sessions: DataFrame | None, splits: DataFrame | None
) -> DataFrame:
    """Return deduplicated, unadjusted bars with their session flag and split factor."""
    clean_bars = nullify_non_finite(current_bars(bars)).select(
        "symbol", "datetime", *OHLCV_COLUMNS
    )
    return _with_factor(_filter_extended_hours(clean_bars, sessions), splits)


def _traded_pieces(
    ticks: DataFrame, sessions: DataFrame | None, splits: DataFrame | None
) -> DataFrame:
    """Aggregate ticks into unadjusted minute bars; a mid-minute stock split starts a new bar."""
    minute = floor_minutes("datetime", 1).alias("minute")
    return (
        _with_factor(_filter_extended_hours(priced_ticks(ticks), sessions), splits)
        .groupBy("symbol", minute, "regular", "n_splits")
        .agg(
            F.min("datetime").alias("datetime"),
            F.min("factor").alias("factor"),
            *tick_bar_aggregates(),
        )
    )


def _filter_extended_hours(df: DataFrame, sessions: DataFrame | None) -> DataFrame:
    if sessions is None:
        return df.withColumn("regular", F.lit(True))
    return filter_by_session(df, sessions, extended=True)


def _with_factor(df: DataFrame, splits: DataFrame | None) -> DataFrame:
    if splits is None:
        return df.withColumns({"factor": F.lit(1.0), "n_splits": F.lit(0)})
    return with_split_factor(df, splits)


def _join_legs_and_adjust(base_bars: DataFrame, legs: DataFrame) -> DataFrame:
    """Join base bars to their series legs and apply split adjustments, except to futures."""
    is_in_series = within_leg() & (F.col("regular") | F.col("extended_session"))
    factor = F.when(F.col("n") == 0, F.col("factor")).otherwise(1.0)
    return (
        lookup_join(base_bars, legs, "symbol", where=is_in_series)
        .withColumns(adjusted_values(factor))
        .select(*_SERIES, "depth", "datetime", *OHLCV_COLUMNS)
    )


def _select_bars_per_request(
    series_bars: DataFrame, series_requests: DataFrame
) -> DataFrame:
    """Join each request to the latest ``n_bars`` bars of its series.

    Bars are grouped into recency tiers, each four times the size of the last, and a request joins
    only the tiers it needs. This limits fan-out: a small request is never joined to the thousands
    of bars built for a large one.
    """

    def get_tier(rank_column: str) -> Column:
        return F.shiftright(F.length(F.bin(rank_column)) - 1, 1)

    request_tiers = series_requests.select(
        *_SERIES,
        "request_id",
        "name",
        "n_bars",
        F.explode(F.sequence(F.lit(0), get_tier("n_bars"))).alias("tier"),
    )
    tiered_bars = series_bars.withColumn("tier", get_tier("recency"))
    return fan_out_join(
        request_tiers, tiered_bars, [*_SERIES, "tier"], "request_id"
    ).filter("recency <= n_bars")
