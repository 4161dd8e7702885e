"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.prices`."""

from marketlake.queries.common_sql import (
    CURRENT_BARS,
    DAILY_BARS,
    IN_EXTENDED_HOURS,
    FINITE_BARS,
    INTERVAL_CODES,
    PRICED_TICKS,
    RANKED_CONTRACT_DAYS,
    IN_REGULAR_HOURS,
    ROLLUP_AGGREGATES,
    TICK_BAR_AGGREGATES,
    USABLE_SPLITS,
    OHLCV_COLUMNS,
    bucket,
    exchange,
    factor,
)

ADJUSTED_OHLCV = """open / factor AS open, high / factor AS high, low / factor AS low,
    close / factor AS close, volume * factor AS volume"""

TICKS_RESAMPLE = f"""WITH {PRICED_TICKS}
SELECT symbol, interval_code, {bucket("interval_code")} AS datetime, {TICK_BAR_AGGREGATES}, count(*) AS n_ticks
FROM (SELECT *, unnest([{INTERVAL_CODES}]) AS interval_code FROM priced_ticks)
GROUP BY 1, 2, 3"""

BARS_RESAMPLE = f"""WITH {FINITE_BARS}
SELECT symbol, interval_code, {bucket("interval_code")} AS datetime, {ROLLUP_AGGREGATES}, count(*) AS n_bars
FROM (SELECT *, unnest(['1W', '1M']) AS interval_code FROM finite_bars)
GROUP BY 1, 2, 3"""

SESSION_FILTER = f"""SELECT DISTINCT ticks.*, {IN_REGULAR_HOURS} AS regular
FROM ticks LEFT JOIN sessions ON exchange = {exchange("symbol")} WHERE {IN_EXTENDED_HOURS}"""

SPLIT_ADJUST = f"""WITH {USABLE_SPLITS}
SELECT bar_id, datetime, symbol, {ADJUSTED_OHLCV}, factor
FROM (SELECT *, {factor("bars")} AS factor FROM bars)"""

SPLIT_RESTATEMENT = f"""WITH {USABLE_SPLITS}, {CURRENT_BARS}
SELECT symbol, datetime, old_factor, factor AS new_factor, {ADJUSTED_OHLCV}
FROM (
    SELECT *, {factor("b", "s.effective < '2024-08-15'")} AS old_factor, {factor("b")} AS factor
    FROM current_bars b
    WHERE EXISTS (
        SELECT 1 FROM usable_splits s
        WHERE s.symbol = b.symbol AND s.effective > b.datetime AND s.effective >= '2024-08-15'))"""

DAILY_BARS_REFRESH = f"""WITH {DAILY_BARS}, {PRICED_TICKS},
built AS (
    SELECT symbol, datetime::DATE AS day, {TICK_BAR_AGGREGATES}
    FROM priced_ticks LEFT JOIN sessions ON exchange = {exchange("symbol")}
    WHERE {IN_REGULAR_HOURS} GROUP BY 1, 2)
SELECT symbol, day, {OHLCV_COLUMNS}, 'kept' AS action FROM daily_bars ANTI JOIN built USING (symbol, day)
UNION ALL SELECT *, 'inserted' FROM built ANTI JOIN daily_bars USING (symbol, day)
UNION ALL SELECT *, 'replaced' FROM built SEMI JOIN daily_bars USING (symbol, day)"""

CONTINUOUS_FUTURES = f"""WITH {CURRENT_BARS}, {RANKED_CONTRACT_DAYS}
SELECT root || n || '!' AS symbol, datetime, n, b.symbol AS contract, expiry, {OHLCV_COLUMNS}
FROM current_bars b JOIN contract_days c ON c.symbol = b.symbol AND day = datetime::DATE
WHERE n <= 3"""

FUTURES_ROLL_CALENDAR = f"""WITH {DAILY_BARS},
rolls AS (
    SELECT root, expiry + 1 AS roll_date, min(symbol) AS from_contract,
        lead(min(symbol)) OVER (PARTITION BY root ORDER BY expiry) AS to_contract
    FROM futures_contracts WHERE expiry IS NOT NULL GROUP BY root, expiry),
gaps AS (
    SELECT root, roll_date, a.day AS gap_date, a.close AS from_close, b.close AS to_close
    FROM rolls
    JOIN daily_bars a ON a.symbol = from_contract AND a.day < roll_date AND isfinite(a.close)
    JOIN daily_bars b ON b.symbol = to_contract AND b.day = a.day AND isfinite(b.close)
    QUALIFY a.day = max(a.day) OVER (PARTITION BY root, roll_date))
SELECT *, to_close - from_close AS gap
FROM rolls LEFT JOIN gaps USING (root, roll_date) WHERE to_contract IS NOT NULL"""

LAST_N_BARS = f"""WITH {CURRENT_BARS}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC))::INT AS recency,
    datetime, {OHLCV_COLUMNS}
FROM current_bars QUALIFY recency <= 10"""

BARS_COUNT = """SELECT symbol, count(*) AS n_rows, count(DISTINCT datetime) AS n_bars,
    count(DISTINCT date_trunc('month', datetime)) AS n_months,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM bars GROUP BY symbol"""

BARS_PREVIEW = f"""WITH {CURRENT_BARS}
SELECT symbol, datetime, {OHLCV_COLUMNS} FROM current_bars ORDER BY datetime, symbol LIMIT 5"""
