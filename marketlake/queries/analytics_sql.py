"""DuckDB reference queries for :mod:`marketlake.queries.analytics`."""

from marketlake.queries.common_sql import (
    CURRENT_BARS,
    DAILY_BARS,
    USABLE_SPLITS,
    exchange,
    factor,
    is_positive,
)

_CLOSES = f"""{CURRENT_BARS}, {USABLE_SPLITS},
closes AS MATERIALIZED (
    SELECT symbol, datetime, close / {factor("b")} AS adj_close,
        row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS n
    FROM current_bars b WHERE {is_positive("close")})"""

_MOVES = f"""{DAILY_BARS},
moves AS (
    SELECT symbol, day, close / open AS gross_return
    FROM daily_bars WHERE {is_positive("open")} AND {is_positive("close")})"""

_CORRELATIONS = f"""{_MOVES},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
        count(DISTINCT subscriber_id) AS n_subscribers
    FROM watchlist a JOIN watchlist b USING (subscriber_id) WHERE a.symbol < b.symbol GROUP BY ALL),
correlations AS (
    SELECT pairs.*, count(*) AS n_days,
        CASE WHEN count(DISTINCT a.gross_return) > 1 AND count(DISTINCT b.gross_return) > 1
             THEN corr(a.gross_return, b.gross_return) END AS correlation
    FROM pairs JOIN moves a ON a.symbol = symbol_a JOIN moves b ON b.symbol = symbol_b
    WHERE a.day = b.day GROUP BY ALL HAVING n_days >= 20)"""

ROLLING_PRICE_STATISTICS = f"""WITH {_CLOSES}
SELECT symbol, datetime, adj_close, gross_return,
    CASE WHEN n >= 20 THEN avg(adj_close) OVER (w ROWS 19 PRECEDING) END AS sma_20,
    CASE WHEN n >= 50 THEN avg(adj_close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
    CASE WHEN n > 20 THEN stddev_samp(ln(gross_return)) OVER (w ROWS 19 PRECEDING) END
        AS volatility_20
FROM (SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY n) AS gross_return
      FROM closes)
WINDOW w AS (PARTITION BY symbol ORDER BY n)"""

EXPONENTIAL_AVERAGES = f"""WITH RECURSIVE {_CLOSES},
averages AS (
    SELECT *, adj_close AS ema_12, adj_close AS ema_26, adj_close AS ema_200 FROM closes WHERE n = 1
    UNION ALL
    SELECT c.*, ema_12 + 2 / 13 * (c.adj_close - ema_12), ema_26 + 2 / 27 * (c.adj_close - ema_26),
        ema_200 + 2 / 201 * (c.adj_close - ema_200)
    FROM averages a JOIN closes c ON c.symbol = a.symbol AND c.n = a.n + 1)
SELECT * EXCLUDE (n) FROM averages"""

MAX_DRAWDOWN = f"""WITH {_CLOSES},
troughs AS (
    SELECT symbol, datetime, peak, adj_close / peak AS depth
    FROM (SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY n) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth, datetime) = 1)
SELECT symbol, arg_max(adj_close, n) / arg_min(adj_close, n) AS gross_return, depth AS trough_ratio,
    min(c.datetime) FILTER (depth < 1 AND adj_close = peak) AS peak_datetime,
    min(t.datetime) FILTER (depth < 1) AS trough_datetime,
    min(c.datetime) FILTER (depth < 1 AND c.datetime > t.datetime AND adj_close >= peak)
        AS recovery_datetime
FROM troughs t JOIN closes c USING (symbol) GROUP BY symbol, depth"""

TOP_MOVERS = f"""WITH {_MOVES}
SELECT {exchange("symbol")} AS exchange, day,
    CASE WHEN gross_return > 1 THEN 'gainer' ELSE 'loser' END AS side,
    (row_number() OVER (
        PARTITION BY exchange, day, side
        ORDER BY sign(1 - gross_return) * gross_return, symbol))::INT AS place,
    symbol, gross_return
FROM moves WHERE gross_return != 1 QUALIFY place <= 5"""

TURNOVER_ROLLUP = f"""WITH {CURRENT_BARS},
periods AS (
    SELECT *, unnest([strftime(datetime, '%Y-%m'), strftime(datetime, '%Y'), 'all']) AS period
    FROM current_bars)
SELECT {exchange("symbol")} AS exchange, coalesce(type, 'unknown') AS type, period,
    count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols,
    coalesce(sum(close * volume) FILTER ({is_positive("close")} AND {is_positive("volume")}), 0)
        AS turnover
FROM periods LEFT JOIN instruments USING (symbol) GROUP BY 1, 2, 3"""

INTRADAY_VOLUME_PROFILE = f"""SELECT symbol,
    (hour(datetime) * 60 + minute(datetime) // 30 * 30)::INT AS slot, count(*) AS n_ticks,
    sum(size) AS volume, sum(price * size) / sum(size) AS vwap,
    sum(size) / sum(sum(size)) OVER (PARTITION BY symbol) AS volume_share
FROM (SELECT DISTINCT * FROM ticks) WHERE {is_positive("price")} AND {is_positive("size")}
GROUP BY 1, 2"""

WATCHLIST_CORRELATIONS = f"WITH {_CORRELATIONS} SELECT * FROM correlations"

CORRELATED_GROUPS = f"""WITH RECURSIVE {_CORRELATIONS},
links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM correlations WHERE correlation > 0.6),
reachable AS (
    SELECT symbol, symbol AS member FROM watchlist
    UNION
    SELECT symbol, there FROM reachable JOIN links ON here = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol"""

CROSSOVER_BACKTEST = f"""WITH {CURRENT_BARS}, {USABLE_SPLITS},
prices AS MATERIALIZED (
    SELECT symbol, datetime, open / {factor("b")} AS open, close / {factor("b")} AS close,
        row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS n
    FROM current_bars b WHERE {is_positive("open")} AND {is_positive("close")}),
signals AS (
    SELECT symbol, n FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY n)
    QUALIFY n >= 50 AND avg(close) OVER (w ROWS 19 PRECEDING)
        > 1.000000001 * avg(close) OVER (w ROWS 49 PRECEDING)),
held AS (
    SELECT p.*, p.n - row_number() OVER (PARTITION BY p.symbol ORDER BY p.n) AS run
    FROM prices p JOIN signals s ON s.symbol = p.symbol AND s.n = p.n - 1),
trades AS (
    SELECT symbol, min(datetime) AS entry_datetime, arg_min(open, n) AS entry_price,
        arg_max(close, n) AS last_close, max(n) AS last_n, count(*) AS n_bars
    FROM held GROUP BY symbol, run)
SELECT t.symbol, entry_datetime, entry_price, p.datetime AS exit_datetime, p.open AS exit_price,
    n_bars, coalesce(p.open, last_close) / entry_price AS gross_return
FROM trades t LEFT JOIN prices p ON p.symbol = t.symbol AND p.n = last_n + 1"""
