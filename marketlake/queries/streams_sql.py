"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.streams`."""

from marketlake.queries.common_sql import (
    MASTER_LINES,
    PRICED_TICKS,
    TICK_BAR_AGGREGATES,
    OHLCV_COLUMNS,
    finite_or_null,
)
from marketlake.queries.feed_sql import build_decode_ctes
from marketlake.queries.lake_sql import lake

STREAM_BARS = f"""WITH pauses AS (
    SELECT *,
        received_at - lag(received_at) OVER (PARTITION BY request_id ORDER BY received_at) AS pause
    FROM captures),
heard AS (
    SELECT * EXCLUDE (pause) FROM pauses
    QUALIFY count(*) FILTER (pause > INTERVAL 5 SECOND)
        OVER (PARTITION BY request_id ORDER BY received_at) = 0),
{build_decode_ctes("heard")},
outcomes AS (
    SELECT request_id,
        bool_or(contains(body, 'series_completed')) AND count(*) FILTER (seq >= 0) = max(seq) + 1
            AS completed
    FROM kept GROUP BY request_id)
SELECT request_id, bar_pos, datetime, symbol, {OHLCV_COLUMNS}, completed
FROM filled JOIN outcomes USING (request_id)"""

STREAM_REQUEST_TIMEOUTS = """SELECT r.request_id, count(seq) = 0 AS timed_out,
    count(DISTINCT seq) AS n_messages,
    min(epoch_us(received_at) - epoch_us(requested_at)) AS first_reply_us
FROM requests r LEFT JOIN captures c ON c.request_id = r.request_id
    AND received_at BETWEEN requested_at AND requested_at + INTERVAL 5 SECOND
GROUP BY 1"""

STREAM_QUOTES = f"""WITH {PRICED_TICKS}
SELECT symbol, last(price ORDER BY datetime, tick_id) AS lp, max(datetime) AS lp_time
FROM priced_ticks SEMI JOIN watchlist USING (symbol) GROUP BY symbol"""

STREAM_TICK_ARCHIVE = f"""SELECT symbol, datetime::DATE AS day, count(*) AS n_ticks,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime,
    coalesce(sum({finite_or_null("size")}), 0) AS volume
FROM (SELECT DISTINCT * FROM ticks) GROUP BY 1, 2"""

STREAM_MINUTE_BARS = f"""WITH {PRICED_TICKS}
SELECT symbol, date_trunc('minute', datetime) AS datetime, {TICK_BAR_AGGREGATES}, count(*) AS n_ticks
FROM priced_ticks GROUP BY 1, 2"""

STREAM_LAKE_MERGE = f"""WITH {MASTER_LINES}
SELECT year, month, datetime, symbol, {OHLCV_COLUMNS}, run_no FROM winning_lines"""

STREAM_LAKE_DISCOVERY = f"""WITH {lake("true")}
SELECT table_name, year, month, count(*) AS n_files, sum(len(data_lines))::BIGINT AS n_rows,
    count(DISTINCT header) AS n_headers, max(written_at) AS last_written_at
FROM files GROUP BY 1, 2, 3"""
