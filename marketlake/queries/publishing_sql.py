"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.publishing`."""

from marketlake.queries.common_sql import (
    CURRENT_BARS,
    DECIMAL_PATTERN,
    MASTER_LINES,
    USABLE_SPLITS,
    OHLCV_COLUMNS,
    format_ohlcv_columns,
    factor,
    finite_or_null,
    object_key,
    time,
)
from marketlake.queries.prices_sql import ADJUSTED_OHLCV

_FILE_PREFIX = "lower(regexp_replace(left(symbol, 64), '[^A-Za-z0-9]', '-', 'g'))"

DAILY_MASTER_EXPORT = f"""WITH {CURRENT_BARS}, {USABLE_SPLITS},
kept AS (
    SELECT *, {factor("b")} AS factor FROM current_bars b
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 1500)
SELECT datetime, symbol, {format_ohlcv_columns(finite_or_null("@"))}
FROM (SELECT datetime, symbol, {ADJUSTED_OHLCV} FROM kept)"""

BARS_CSV_EXPORT = f"SELECT datetime, symbol, {OHLCV_COLUMNS} FROM bars"

BARS_CSV_SCAN = f"SELECT datetime, symbol, {OHLCV_COLUMNS} FROM master_rows"

BARS_VALIDATE = f"WITH {MASTER_LINES} SELECT * EXCLUDE (year, month) FROM valid_lines"

MASTER_VALIDATE = f"""WITH fields AS (
    SELECT row_id, run_no,
        unnest(['datetime', 'symbol', 'open', 'high', 'low', 'close', 'volume']) AS field,
        unnest([datetime, symbol, {OHLCV_COLUMNS}]) AS content
    FROM master_rows)
SELECT row_id, run_no, field, nullif(content, '') AS raw,
    CASE WHEN raw IS NULL THEN 'missing' ELSE 'unparseable' END AS problem,
    field = 'datetime' AS fatal
FROM fields
WHERE raw IS NULL OR CASE field
    WHEN 'datetime' THEN {time("content")} IS NULL
    WHEN 'symbol' THEN false
    ELSE NOT regexp_full_match(content, '{DECIMAL_PATTERN}') END"""

MONTH_SORT = (
    "SELECT *, year(datetime)::INT AS year, month(datetime)::INT AS month FROM bars"
)

MONTH_KEY = f"SELECT *, {object_key()} AS object_key FROM ({MONTH_SORT})"

MONTHLY_MANIFEST = f"""WITH kept AS (
    SELECT *, year(day)::INT AS year, month(day)::INT AS month
    FROM (SELECT DISTINCT symbol, datetime::DATE AS day FROM bars)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day DESC) <= 1500)
SELECT year, month, {object_key()} AS object_key, count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols, min(day) AS first_day, max(day) AS last_day
FROM kept GROUP BY year, month"""

MONTHLY_PUBLISH = f"""WITH {MASTER_LINES}
SELECT year, month, {object_key()} AS object_key, datetime, symbol, {OHLCV_COLUMNS} FROM valid_lines"""

MONTHLY_PUBLISH_NAMED_FILES = f"""WITH {MASTER_LINES}
SELECT {object_key(_FILE_PREFIX)} AS object_key, count(*) AS n_rows,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM valid_lines WHERE symbol IS NOT NULL GROUP BY 1"""

MONTHLY_PUBLISH_RESUME = f"""WITH {MASTER_LINES}
SELECT year, month, {object_key()} AS object_key, count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols, min(datetime) AS first_datetime,
    max(datetime) AS last_datetime,
    CASE WHEN row_number() OVER (ORDER BY year, month) <= count(*) OVER () // 2
         THEN 1 ELSE 2 END AS attempt
FROM valid_lines GROUP BY year, month"""

MONTHLY_REPUBLISH = f"""WITH {MASTER_LINES}
SELECT run_no, {object_key()} AS object_key, count(*) AS n_rows FROM valid_lines GROUP BY 1, 2"""

MONTHLY_REPUBLISH_REPLACE = f"""WITH {MASTER_LINES}
SELECT year, month, datetime, symbol, {OHLCV_COLUMNS} FROM valid_lines
QUALIFY run_no = max(run_no) OVER (PARTITION BY year, month)"""

MONTHLY_REPUBLISH_MERGE = f"""WITH {MASTER_LINES}
SELECT year, month, datetime, symbol, {OHLCV_COLUMNS} FROM winning_lines"""

REPUBLISH_ROW_LOSS = f"""WITH {MASTER_LINES},
fates AS (
    SELECT symbol, datetime, year, month, replacing_run, bool_or(run_no = replacing_run) AS kept
    FROM (SELECT *, max(run_no) OVER (PARTITION BY year, month) AS replacing_run FROM valid_lines)
    WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT symbol, year, month, replacing_run, count(*) FILTER (NOT kept) AS n_lost,
    count(*) FILTER (kept) AS n_kept, min(datetime) FILTER (NOT kept) AS first_lost,
    max(datetime) FILTER (NOT kept) AS last_lost
FROM fates GROUP BY ALL HAVING n_lost > 0"""

BAR_VERSION_HISTORY = f"""WITH {MASTER_LINES},
seen AS (
    SELECT *, [{OHLCV_COLUMNS}] AS numbers FROM valid_lines WHERE symbol IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, datetime, run_no)),
changed AS (
    SELECT * FROM seen
    QUALIFY numbers IS DISTINCT FROM lag(numbers)
        OVER (PARTITION BY symbol, datetime ORDER BY run_no))
SELECT symbol, datetime, (row_number() OVER w)::INT AS version, run_no AS from_run,
    lead(run_no) OVER w AS to_run, {OHLCV_COLUMNS}
FROM changed WINDOW w AS (PARTITION BY symbol, datetime ORDER BY run_no)"""
