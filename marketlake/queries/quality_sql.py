"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.quality`."""

from marketlake.queries.common_sql import (
    CURRENT_BARS,
    DAILY_BARS,
    FINITE_BARS,
    USABLE_SPLITS,
    exchange,
    is_positive,
)

_COVERAGE = f"""present AS (
    SELECT DISTINCT symbol, {exchange("symbol")} AS exchange, datetime::DATE AS day FROM bars),
calendar AS (
    SELECT exchange, day, row_number() OVER (PARTITION BY exchange ORDER BY day DESC) AS age
    FROM present GROUP BY exchange, day),
missing AS (
    SELECT s.symbol, c.day, c.age, c.day < s.last_day AS inside
    FROM (SELECT symbol, exchange, min(day) AS first_day, max(day) AS last_day
          FROM present GROUP BY ALL) s
    JOIN calendar c ON c.exchange = s.exchange AND c.day > s.first_day
    ANTI JOIN present p ON p.symbol = s.symbol AND p.day = c.day)"""

BARS_QUALITY_AUDIT = f"""WITH {FINITE_BARS},
marked AS (
    SELECT *, [open, high, low, close] AS prices,
        max(datetime) FILTER (volume > 0) OVER (PARTITION BY symbol) AS last_traded
    FROM finite_bars)
SELECT symbol, count(*) AS n_bars,
    (SELECT count(*) FROM bars WHERE bars.symbol = marked.symbol) - count(*) AS n_superseded,
    count(*) FILTER (list_count(prices) < 4) AS n_missing_price,
    count(*) FILTER (list_min(prices) <= 0) AS n_nonpositive_price,
    count(*) FILTER (list_count(prices) = 4 AND list_min(prices) > 0
        AND (high != list_max(prices) OR low != list_min(prices))) AS n_bad_range,
    count(*) FILTER (volume IS NULL OR volume < 0) AS n_bad_volume,
    CASE WHEN last_traded IS NOT NULL
         THEN count(*) FILTER (volume = 0 AND datetime > last_traded) END AS zero_volume_tail
FROM marked GROUP BY symbol, last_traded"""

UNEXPLAINED_PRICE_JUMPS = f"""WITH {CURRENT_BARS}, {USABLE_SPLITS},
steps AS (
    SELECT symbol, datetime, lag(datetime) OVER w AS previous_datetime,
        lag(close) OVER w AS previous_close, close
    FROM current_bars WHERE {is_positive("close")}
    WINDOW w AS (PARTITION BY symbol ORDER BY datetime)),
ratios AS (
    SELECT *, coalesce((
        SELECT product(ratio) FROM usable_splits s
        WHERE s.symbol = b.symbol AND effective > previous_datetime AND effective <= datetime), 1)
        AS split_ratio
    FROM steps b)
SELECT *, close * split_ratio / previous_close AS jump FROM ratios WHERE jump > 1.4 OR jump < 0.7"""

BARS_GAPS = f"""WITH {_COVERAGE}
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS n_days
FROM (SELECT *, age + row_number() OVER (PARTITION BY symbol ORDER BY day) AS run
      FROM missing WHERE inside)
GROUP BY symbol, run"""

BACKFILL_REQUESTS = f"""WITH {_COVERAGE},
tradable AS (SELECT symbol FROM instruments WHERE is_tradable)
SELECT symbol, CASE WHEN bool_or(inside) THEN 'holes' ELSE 'stale' END AS reason,
    max(age)::INT AS n_bars, count(*) AS n_missing
FROM missing JOIN tradable USING (symbol) WHERE age <= 1500 GROUP BY symbol
UNION ALL SELECT symbol, 'new', 1500, NULL FROM tradable ANTI JOIN bars USING (symbol)"""

BARS_CALENDAR_FILL = f"""WITH {_COVERAGE}, {DAILY_BARS},
usable AS (SELECT * FROM daily_bars WHERE {is_positive("close")}),
grid AS (
    SELECT symbol, c.day
    FROM (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM usable GROUP BY ALL)
    JOIN calendar c ON exchange = {exchange("symbol")} AND c.day BETWEEN first_day AND last_day)
SELECT g.symbol, g.day, close,
    CASE WHEN u.day < g.day THEN 0 WHEN isfinite(volume) THEN volume END AS volume,
    u.day AS source_day, u.day < g.day AS filled
FROM grid g ASOF JOIN usable u ON u.symbol = g.symbol AND g.day >= u.day"""
