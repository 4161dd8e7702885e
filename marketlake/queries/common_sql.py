"""DuckDB SQL fragments shared by the reference queries.

The reference queries define the expected results as simply as possible, without regard for scale,
and share no logic with the Spark code.
"""

OHLCV_COLUMNS = "open, high, low, close, volume"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTERVAL_CODES = (
    "'1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', '1D', '1W', '1M'"
)


def format_ohlcv_columns(template: str) -> str:
    """Build a select list by substituting each OHLCV column for ``@`` in ``template``."""
    return ", ".join(
        f"{template.replace('@', name)} AS {name}" for name in OHLCV_COLUMNS.split(", ")
    )


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_positive(expr: str) -> str:
    """Return a predicate that checks ``expr`` is finite and greater than zero."""
    return f"(isfinite({expr}) AND {expr} > 0)"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def time(expr: str) -> str:
    """Return SQL that parses ``YYYY-MM-DD[ HH:MM:SS[.f]]`` as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' "
        f"THEN TRY_CAST(left({expr}, 26) AS TIMESTAMP) END"
    )


def exchange(symbol: str) -> str:
    """Return SQL that extracts the exchange prefix before the symbol's first colon."""
    return f"split_part({symbol}, ':', 1)"


def in_minute_range(start: str, end: str) -> str:
    """Return a predicate for ``datetime`` in a minute-of-day range that may wrap past midnight."""
    minute = "(hour(datetime) * 60 + minute(datetime))"
    return (
        f"CASE WHEN {start} <= {end} THEN {minute} >= {start} AND {minute} < {end} "
        f"ELSE {minute} >= {start} OR {minute} < {end} END"
    )


def bucket(interval: str) -> str:
    """Return SQL that truncates ``datetime`` to the start of its bucket for an interval code."""
    minutes = f"TRY_CAST(rtrim({interval}, 'H') AS INT) * CASE WHEN {interval} LIKE '%H' THEN 60 ELSE 1 END"
    return f"""CASE {interval}
        WHEN '1D' THEN date_trunc('day', datetime)
        WHEN '1W' THEN date_trunc('week', datetime)
        WHEN '1M' THEN date_trunc('month', datetime)
        ELSE time_bucket(to_minutes({minutes}), datetime) END::TIMESTAMP"""


def factor(table_alias: str, condition: str = "true") -> str:
    """Return SQL for the product of the split ratios after a row; needs :data:`USABLE_SPLITS`."""
    return f"""coalesce((
        SELECT product(ratio) FROM usable_splits s
        WHERE s.symbol = {table_alias}.symbol AND s.effective > {table_alias}.datetime AND {condition}), 1)"""


def object_key(prefix: str = "'px'") -> str:
    """Return SQL for the monthly file's object key, built from a row's ``year`` and ``month``."""
    return f"printf('%04d/%s_%04d_%02d.csv', year, {prefix}, year, month)"


IN_REGULAR_HOURS = f"coalesce({in_minute_range('regular_open', 'regular_close')}, true)"
IN_EXTENDED_HOURS = (
    f"({IN_REGULAR_HOURS} OR {in_minute_range('extended_open', 'extended_close')})"
)

ROLLUP_AGGREGATES = """
    first(open ORDER BY datetime) FILTER (open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    last(close ORDER BY datetime) FILTER (close IS NOT NULL) AS close,
    sum(volume) AS volume"""

TICK_BAR_AGGREGATES = """
    first(price ORDER BY datetime, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY datetime, tick_id) AS close, sum(size) AS volume"""

CURRENT_BARS = """current_bars AS (
    SELECT * FROM bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, datetime))"""

FINITE_BARS = f"""{CURRENT_BARS},
finite_bars AS (SELECT symbol, datetime, {format_ohlcv_columns(finite_or_null("@"))} FROM current_bars)"""

DAILY_BARS = """daily_bars AS (
    SELECT *, datetime::DATE AS day FROM bars
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, datetime::DATE))"""

USABLE_SPLITS = f"""usable_splits AS (
    SELECT DISTINCT * FROM splits WHERE effective IS NOT NULL AND {is_positive("ratio")})"""

PRICED_TICKS = f"""priced_ticks AS (
    SELECT DISTINCT tick_id, symbol, datetime, price, coalesce({finite_or_null("size")}, 0) AS size
    FROM ticks WHERE isfinite(price))"""

NAMED_REQUESTS = """named_requests AS (
    SELECT request_id, requested_at,
        coalesce(exchange, 'NSE') || ':' || symbol AS root,
        CASE WHEN NOT contains(symbol, ':') THEN fut_contract END AS contract,
        CASE WHEN contains(symbol, ':') THEN symbol
             WHEN contract IS NULL THEN root
             WHEN regexp_full_match(contract, '-?[0-9]+') THEN root || contract || '!' END AS name,
        coalesce(interval_code, '1D') AS interval_code,
        coalesce(n_bars, 10) AS n_bars,
        coalesce(extended_session, false) AS extended_session
    FROM requests)"""

RANKED_CONTRACT_DAYS = """contract_days AS (
    SELECT c.root, c.symbol, c.expiry, d.day, (
        SELECT count(*) FROM futures_contracts o
        WHERE o.root = c.root AND o.expiry >= d.day
            AND (o.expiry < c.expiry OR o.expiry = c.expiry AND o.symbol <= c.symbol))::INT AS n
    FROM futures_contracts c
    JOIN (SELECT symbol, datetime::DATE AS day FROM bars
          UNION SELECT symbol, datetime::DATE FROM ticks) d
        ON d.symbol = c.symbol AND d.day <= c.expiry)"""

MASTER_LINES = f"""typed_lines AS (
    SELECT row_id, run_no, {time("datetime")} AS datetime, nullif(symbol, '') AS symbol,
        {format_ohlcv_columns(number("@"))}
    FROM master_rows),
valid_lines AS (
    SELECT *, year(datetime)::INT AS year, month(datetime)::INT AS month
    FROM typed_lines WHERE datetime IS NOT NULL),
winning_lines AS (
    SELECT * FROM valid_lines WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datetime ORDER BY run_no DESC, row_id DESC) = 1)"""
