"""DuckDB reference queries for :mod:`marketlake.queries.history`."""

from marketlake.queries.common_sql import (
    IN_EXTENDED_HOURS,
    FINITE_BARS,
    INTERVAL_CODES,
    NAMED_REQUESTS,
    PRICED_TICKS,
    RANKED_CONTRACT_DAYS,
    IN_REGULAR_HOURS,
    USABLE_SPLITS,
    OHLCV_COLUMNS,
    bucket,
    exchange,
    factor,
)

_IS_DAILY_OR_LONGER = "interval_code IN ('1D', '1W', '1M')"

# Parse request names of the form EXCHANGE:ROOT<n>! into root and contract, if the root is known.
_WITH_FUTURES_NAMES = r"""(
    SELECT * REPLACE (
        coalesce(base, root) AS root,
        coalesce(rtrim(substr(name, length(base) + 1), '!'), contract) AS contract)
    FROM (
        SELECT *, (
            SELECT max(c.root) FROM futures_contracts c
            WHERE contract IS NULL AND starts_with(name, c.root)
                AND regexp_full_match(substr(name, length(c.root) + 1), '[0-9]{1,9}!')) AS base
        FROM named_requests))"""


def _answers(condition: str, requests: str = "named_requests") -> str:
    return f"""WITH {NAMED_REQUESTS}, {FINITE_BARS}, {PRICED_TICKS}, {USABLE_SPLITS},
{RANKED_CONTRACT_DAYS},
asked AS (
    SELECT *, {_IS_DAILY_OR_LONGER} AS daily FROM {requests}
    WHERE interval_code IN ({INTERVAL_CODES}) AND name IS NOT NULL AND {condition}),
stored AS (
    SELECT true AS daily, symbol, datetime, 0 AS tick_id, {OHLCV_COLUMNS}, true AS regular FROM finite_bars
    UNION ALL
    SELECT false, symbol, datetime, tick_id, price, price, price, price, size, {IN_REGULAR_HOURS}
    FROM priced_ticks LEFT JOIN sessions ON exchange = {exchange("symbol")} WHERE {IN_EXTENDED_HOURS}),
factored AS (SELECT *, {factor("stored")} AS factor FROM stored),
matched AS (
    SELECT a.*, s.* EXCLUDE (daily)
    FROM asked a JOIN factored s ON s.symbol = a.name AND s.daily = a.daily
    WHERE a.contract IS NULL
    UNION ALL
    SELECT a.*, s.* EXCLUDE (daily), 1
    FROM asked a
    JOIN contract_days c ON c.root = a.root AND c.n = TRY_CAST(a.contract AS INT)
    JOIN stored s ON s.symbol = c.symbol AND s.datetime::DATE = c.day AND s.daily = a.daily),
buckets AS (
    SELECT request_id, name, n_bars, {bucket("interval_code")} AS opening,
        first(open / factor ORDER BY datetime, tick_id) FILTER (open IS NOT NULL) AS open,
        max(high / factor) AS high, min(low / factor) AS low,
        last(close / factor ORDER BY datetime, tick_id) FILTER (close IS NOT NULL) AS close,
        sum(volume * factor) AS volume
    FROM matched WHERE regular OR extended_session GROUP BY ALL)
SELECT request_id, opening AS datetime, name AS symbol, {OHLCV_COLUMNS} FROM buckets
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY opening DESC) <= n_bars"""


HISTORY = _answers("true", _WITH_FUTURES_NAMES)

HISTORY_REQUESTS = HISTORY

HISTORY_DAILY_REQUESTS = _answers(f"contract IS NULL AND {_IS_DAILY_OR_LONGER}")

HISTORY_INTRADAY_REQUESTS = _answers(f"contract IS NULL AND NOT {_IS_DAILY_OR_LONGER}")

HISTORY_FUTURES_REQUESTS = _answers(f"contract IS NOT NULL AND {_IS_DAILY_OR_LONGER}")

PRICE_AT_REQUEST = f"""WITH {NAMED_REQUESTS}, {PRICED_TICKS},
moments AS (
    SELECT request_id, name,
        timezone(coalesce(zone, 'UTC'), timezone('UTC', requested_at)) AS local_time
    FROM named_requests LEFT JOIN sessions ON exchange = {exchange("name")})
SELECT request_id, name, local_time, tick_id, datetime AS tick_time, price
FROM moments LEFT JOIN priced_ticks ON symbol = name AND datetime <= local_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC, tick_id DESC) = 1"""
