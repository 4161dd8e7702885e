"""DuckDB reference queries for :mod:`marketlake.queries.feed`."""

from marketlake.queries.common_sql import (
    DECIMAL_PATTERN,
    OHLCV_COLUMNS,
    format_ohlcv_columns,
    exchange,
)


def _parse_numeric_token(position: int) -> str:
    token = f"trim(tokens[{position}], ' ' || chr(9) || chr(10) || chr(13))"
    is_numeric = f"regexp_full_match({token}, '{DECIMAL_PATTERN}|NaN|[+-]?Infinity')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST({token} AS DOUBLE) END"


def build_decode_ctes(source: str = "captures") -> str:
    """Build the CTEs that decode the messages in ``source`` into bars and fill missing values."""
    return rf"""messages AS (SELECT DISTINCT * FROM {source}),
kept AS (
    SELECT * FROM messages m WHERE NOT EXISTS (
        SELECT 1 FROM messages e
        WHERE e.request_id = m.request_id AND e.seq < m.seq
            AND contains(e.body, 'series_completed'))),
blocks AS (
    SELECT request_id, symbol, regexp_extract(body, '(?s)"s":\[.*?\}}\]') AS block
    FROM kept WHERE block != ''
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq) = 1),
lists AS (
    SELECT request_id, symbol, (generate_subscripts(found, 1) - 1)::INT AS bar_pos,
        string_split(unnest(found), ',') AS tokens
    FROM (SELECT *, regexp_extract_all(block, '\[([^\[\]]*)\]', 1) AS found FROM blocks)),
decoded AS (
    SELECT request_id, symbol, bar_pos, {_parse_numeric_token(1)} AS epoch, {_parse_numeric_token(2)} AS open,
        {_parse_numeric_token(3)} AS high, {_parse_numeric_token(4)} AS low, {_parse_numeric_token(5)} AS close, {_parse_numeric_token(6)} AS volume
    FROM lists WHERE abs(epoch) <= 1e10),
timed AS (
    SELECT *, make_timestamp(round(epoch * 1e6)::BIGINT) AS datetime,
        (5 - list_count([{OHLCV_COLUMNS}]))::INT AS n_filled
    FROM decoded),
cells AS (
    SELECT request_id, symbol, bar_pos, epoch, datetime, n_filled, {format_ohlcv_columns("coalesce(@, 0)")},
        CASE WHEN sum(n_filled) OVER (PARTITION BY request_id ORDER BY bar_pos) > 0 THEN 0
             ELSE timed.volume END AS sticky_volume
    FROM timed),
filled AS (SELECT * REPLACE (sticky_volume AS volume) FROM cells)"""


_LOCAL_TIMES = f"""{build_decode_ctes()},
zoned AS (
    SELECT timed.*, coalesce(s.zone, 'UTC') AS zone,
        timezone(coalesce(s.zone, 'UTC'), timezone('UTC', datetime)) AS local_time
    FROM timed LEFT JOIN sessions s ON s.exchange = {exchange("symbol")})"""

HISTORY_DOWNLOAD = (
    f"WITH {build_decode_ctes()} SELECT datetime, symbol, {OHLCV_COLUMNS} FROM filled"
)

CAPTURE_CUT = f"WITH {build_decode_ctes()} SELECT * FROM kept"

BARS_DECODE = f"WITH {build_decode_ctes()} SELECT * FROM decoded"

FILL_MISSING = f"WITH {build_decode_ctes()} SELECT request_id, symbol, bar_pos, epoch, {OHLCV_COLUMNS} FROM filled"

FILL_MISSING_CELLS = f"""WITH {build_decode_ctes()}
SELECT request_id, symbol, bar_pos, epoch, {OHLCV_COLUMNS}, n_filled, sticky_volume FROM cells"""

EPOCH_TO_LOCAL = f"""WITH {_LOCAL_TIMES}
SELECT request_id, symbol, bar_pos, epoch, {OHLCV_COLUMNS}, zone, local_time AS datetime FROM zoned"""

BARS_PROJECT = f"WITH {_LOCAL_TIMES} SELECT local_time AS datetime, symbol, {OHLCV_COLUMNS} FROM zoned"

EXCHANGE_TIME_DOWNLOAD = f"""WITH {_LOCAL_TIMES}
SELECT year(local_time)::INT AS year, month(local_time)::INT AS month, local_time AS datetime,
    filled.symbol, {format_ohlcv_columns("filled.@")}
FROM filled JOIN zoned USING (request_id, bar_pos)"""

BARS_EXCHANGE_TIME = f"""WITH {_LOCAL_TIMES}
SELECT request_id, symbol, bar_pos, zone, datetime AS utc_time, local_time,
    month(datetime) != month(local_time) AS month_differs
FROM zoned"""

EMPTY_REQUESTS = f"""WITH {build_decode_ctes()}
SELECT request_id, symbol, exchange,
    CASE WHEN request_id NOT IN (SELECT request_id FROM captures) THEN 'no_messages'
         WHEN request_id NOT IN (SELECT request_id FROM blocks) THEN 'no_block'
         ELSE 'empty_block' END AS reason
FROM requests WHERE request_id NOT IN (SELECT request_id FROM decoded)"""

CAPTURED_BARS_UPSERT = f"""WITH {build_decode_ctes()},
versions AS (
    SELECT filled.*, requested_at, coalesce(interval_code, '1D') AS interval_code,
        coalesce(extended_session, false) AS extended_session
    FROM filled JOIN requests USING (request_id))
SELECT symbol, interval_code, extended_session, datetime, {OHLCV_COLUMNS}, request_id,
    count(*) OVER series AS n_versions
FROM versions
WINDOW series AS (PARTITION BY symbol, interval_code, extended_session, datetime)
QUALIFY row_number() OVER (series ORDER BY requested_at DESC, request_id DESC, bar_pos DESC) = 1"""

_LATEST_QUOTE_FIELDS = ", ".join(
    f"""last(TRY_CAST(json_extract_string(quote, '$.v.{name}') AS DOUBLE)
        ORDER BY received_at, request_id, seq, frame_pos)
    FILTER (json_type(quote, '$.v.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS {name}"""
    for name in ("lp", "lp_time", "ch", "chp", "volume")
)

QUOTE_UPDATES_MERGE = f"""WITH frames AS (
    SELECT received_at, request_id, seq, generate_subscripts(parts, 1) AS frame_pos,
        unnest(parts) AS payload
    FROM (SELECT DISTINCT *, regexp_split_to_array(body, '~m~[0-9]+~m~')[2:] AS parts
          FROM captures)),
calls AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS content FROM frames),
quotes AS (
    SELECT *, json_extract(content, '$.p[1]') AS quote
    FROM calls WHERE json_extract_string(content, '$.m') = 'quote_update')
SELECT json_extract_string(quote, '$.n') AS symbol, count(*) AS n_updates, {_LATEST_QUOTE_FIELDS}
FROM quotes
WHERE json_extract_string(quote, '$.s') = 'ok' AND json_type(quote, '$.n') = 'VARCHAR'
    AND json_type(quote, '$.v') = 'OBJECT'
GROUP BY 1"""

CAPTURE_SEQUENCE_AUDIT = """WITH messages AS (
    SELECT request_id, seq, received_at, body, count(*) AS copies FROM captures GROUP BY ALL),
placed AS (
    SELECT *,
        min(seq) FILTER (contains(body, 'series_completed')) OVER reply AS marker_seq,
        received_at < max(received_at) OVER (reply ORDER BY seq) AS overtaken,
        epoch_us(received_at) - epoch_us(lag(received_at) OVER (reply ORDER BY received_at))
            AS pause
    FROM messages WINDOW reply AS (PARTITION BY request_id)),
marked AS (SELECT *, marker_seq IS NULL OR seq <= marker_seq AS kept FROM placed)
SELECT request_id, count(*) AS n_messages, sum(copies - 1)::BIGINT AS n_repeats, marker_seq,
    count(*) FILTER (kept) AS n_kept,
    greatest(max(seq) FILTER (kept) + 1, 0) - count(*) FILTER (kept AND seq >= 0) AS n_missing,
    count(*) FILTER (overtaken) AS n_overtaken, coalesce(max(pause), 0) AS longest_silence_us
FROM marked GROUP BY request_id, marker_seq"""

REQUEST_OUTCOMES = f"""WITH outcomes AS (
    SELECT requested_at::DATE AS day,
        CASE WHEN contains(symbol, ':') THEN {exchange("symbol")}
             ELSE coalesce(exchange, 'NSE') END AS exchange,
        request_id IN (SELECT request_id FROM captures) AS answered,
        (SELECT epoch_us(min(received_at)) FROM captures c
         WHERE c.request_id = r.request_id AND contains(body, 'series_completed'))
            - epoch_us(requested_at) AS duration
    FROM requests r)
SELECT day, exchange, count(*) AS n_requests, count(duration) AS n_completed,
    count(*) FILTER (answered AND duration IS NULL) AS n_broken,
    count(*) FILTER (NOT answered) AS n_unanswered,
    list(duration ORDER BY duration NULLS LAST)[(count(duration) + 1) // 2] AS median_us,
    list(duration ORDER BY duration NULLS LAST)[(19 * count(duration) + 19) // 20] AS p95_us
FROM outcomes GROUP BY day, exchange"""
