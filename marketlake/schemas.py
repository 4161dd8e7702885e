"""Column names and declared schemas of the input tables.

All timestamps are timezone-naive. Columns ending in ``_at`` are in UTC, while ``datetime`` and
``effective`` are in the exchange's local time.
"""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("datetime", "symbol", *OHLCV_COLUMNS)

OHLCV_FIELDS = ", ".join(f"{name} double" for name in OHLCV_COLUMNS)
BAR_SCHEMA = f"datetime timestamp_ntz, symbol string, {OHLCV_FIELDS}"
BAR_TEXT_SCHEMA = ", ".join(f"{name} string" for name in BAR_COLUMNS)

TABLE_SCHEMAS = {
    "ticks": "tick_id bigint, symbol string, datetime timestamp_ntz, price double, size double",
    "bars": f"bar_id bigint, {BAR_SCHEMA}",
    "master_rows": f"row_id bigint, run_no int, {BAR_TEXT_SCHEMA}",
    "lake_files": "path string, written_at timestamp_ntz, removed_at timestamp_ntz, body string",
    "requests": (
        "request_id bigint, symbol string, exchange string, interval_code string, n_bars int, "
        "fut_contract string, extended_session boolean, requested_at timestamp_ntz"
    ),
    "captures": (
        "request_id bigint, symbol string, seq bigint, received_at timestamp_ntz, body string"
    ),
    "searches": (
        "search_id bigint, text string, exchange string, searched_at timestamp_ntz, body string"
    ),
    "instruments": (
        "symbol string, exchange string, short_name string, pro_name string, "
        "original_name string, description string, local_description string, language string, "
        "type string, currency_code string, update_mode string, pricescale bigint, "
        "minmov bigint, minmove2 bigint, fractional boolean, is_tradable boolean"
    ),
    "sessions": (
        "exchange string, zone string, extended_open int, regular_open int, regular_close int, "
        "extended_close int"
    ),
    "splits": "symbol string, effective timestamp_ntz, ratio double",
    "futures_contracts": "symbol string, root string, expiry date",
    "watchlist": "subscriber_id bigint, symbol string",
}

# Columns an input table may omit: bars loaded only once need no ID, and requests have defaults.
OPTIONAL_COLUMNS = {
    "bars": ("bar_id",),
    "requests": (
        "exchange",
        "interval_code",
        "n_bars",
        "fut_contract",
        "extended_session",
    ),
}
