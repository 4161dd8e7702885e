"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.symbols`."""

from marketlake.queries.common_sql import (
    INTERVAL_CODES,
    NAMED_REQUESTS,
    PRICED_TICKS,
    IN_REGULAR_HOURS,
    exchange,
    in_minute_range,
)

SYMBOL_QUALIFY = f"""WITH {NAMED_REQUESTS}
SELECT request_id, name, interval_code, n_bars, extended_session,
    CASE WHEN name IS NULL THEN 'contract'
         WHEN interval_code NOT IN ({INTERVAL_CODES}) THEN 'interval' END AS error
FROM named_requests"""

SYMBOL_RESOLVE = f"""WITH {NAMED_REQUESTS}
SELECT request_id, name, symbol IS NOT NULL AS resolved, exchange, description, type,
    currency_code, pricescale, CASE WHEN resolved THEN coalesce(zone, 'UTC') END AS zone
FROM named_requests LEFT JOIN instruments ON symbol = name LEFT JOIN sessions USING (exchange)"""

SYMBOL_SEARCH = """SELECT search_id, symbol, i.exchange, description, type
FROM searches s JOIN instruments i
    ON contains(lower(short_name), lower(text)) OR contains(lower(description), lower(text))
WHERE text != '' AND (coalesce(s.exchange, '') = '' OR s.exchange = i.exchange)"""

_STRING_FIELDS = ", ".join(
    f"CASE WHEN json_type(hit, '$.{name}') = 'VARCHAR' THEN hit ->> '$.{name}' END AS {name}"
    for name in ("symbol", "exchange", "description", "type", "currency_code")
)

INSTRUMENTS_UPSERT = f"""WITH replies AS (
    SELECT search_id, searched_at, replace(replace(body, '</em>', ''), '<em>', '') AS plain,
        json_extract(CASE WHEN json_valid(plain) THEN plain END, '$[*]') AS hits
    FROM searches),
listed AS (
    SELECT search_id, searched_at, generate_subscripts(hits, 1) AS place, unnest(hits) AS hit
    FROM replies WHERE list_bool_and([coalesce(json_type(h), '') = 'OBJECT' FOR h IN hits])),
newest AS (
    SELECT exchange || ':' || symbol AS name, description, type, currency_code
    FROM (SELECT search_id, searched_at, place, {_STRING_FIELDS} FROM listed)
    WHERE symbol != '' AND exchange != ''
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY searched_at DESC, search_id DESC, place DESC) = 1)
SELECT coalesce(symbol, name) AS symbol,
    coalesce(h.description, i.description) AS description, coalesce(h.type, i.type) AS type,
    coalesce(h.currency_code, i.currency_code) AS currency_code,
    CASE WHEN i.symbol IS NULL THEN 'inserted'
         WHEN coalesce(h.description, i.description) IS DISTINCT FROM i.description
           OR coalesce(h.type, i.type) IS DISTINCT FROM i.type
           OR coalesce(h.currency_code, i.currency_code) IS DISTINCT FROM i.currency_code
         THEN 'updated' ELSE 'unchanged' END AS action
FROM instruments i FULL JOIN newest h ON symbol = name"""

SYMBOL_ALIAS_RESOLVE = """WITH RECURSIVE walks AS (
    SELECT symbol, symbol AS here, original_name AS onward, [symbol] AS visited FROM instruments
    UNION ALL
    SELECT w.symbol, i.symbol, i.original_name, list_append(visited, i.symbol)
    FROM walks w JOIN instruments i
        ON i.symbol = w.onward AND NOT list_contains(visited, i.symbol)),
ends AS (
    SELECT *,
        CASE WHEN onward IS NULL OR onward = here THEN 'resolved'
             WHEN list_contains(visited, onward) THEN 'loop' ELSE 'dangling' END AS status
    FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY symbol))
SELECT symbol, status, CASE WHEN status != 'loop' THEN here END AS final_symbol,
    CASE WHEN status != 'loop' THEN len(visited) - 1 END::INT AS hops
FROM ends"""

QUOTE_SNAPSHOT = f"""WITH {PRICED_TICKS},
trades AS (
    SELECT t.*,
        CASE WHEN {IN_REGULAR_HOURS} THEN 'regular'
             WHEN {in_minute_range("extended_open", "regular_open")} THEN 'pre'
             WHEN {in_minute_range("regular_close", "extended_close")} THEN 'post'
             ELSE 'closed' END AS phase
    FROM priced_ticks t LEFT JOIN sessions ON exchange = {exchange("symbol")}
    WHERE symbol IN (SELECT symbol FROM watchlist)),
timed AS (
    SELECT *, max(datetime) FILTER (phase = 'regular') OVER (PARTITION BY symbol) AS lp_time
    FROM trades),
quotes AS (
    SELECT symbol, lp_time,
        last(price ORDER BY datetime, tick_id) FILTER (phase = 'regular') AS lp,
        sum(size) FILTER (phase = 'regular' AND datetime::DATE = lp_time::DATE) AS volume,
        last(price ORDER BY datetime, tick_id)
            FILTER (phase = 'regular' AND datetime::DATE < lp_time::DATE) AS earlier,
        last(price ORDER BY datetime, tick_id)
            FILTER (phase IN ('pre', 'post') AND datetime > lp_time) AS rtc,
        last(phase ORDER BY datetime, tick_id) AS current_session
    FROM timed GROUP BY ALL)
SELECT symbol, lp, lp_time, volume, lp - earlier AS ch, 100 * ch / nullif(earlier, 0) AS chp, rtc,
    100 * (rtc - lp) / nullif(lp, 0) AS rchp, current_session, description, local_description,
    language, exchange, fractional, is_tradable, minmov, minmove2, original_name, pricescale,
    pro_name, short_name, type, update_mode, currency_code
FROM quotes LEFT JOIN instruments USING (symbol)"""
