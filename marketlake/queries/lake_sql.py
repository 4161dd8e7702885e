"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.lake`."""

from marketlake.queries.common_sql import (
    CURRENT_BARS,
    DECIMAL_PATTERN,
    MASTER_LINES,
    OHLCV_COLUMNS,
    format_ohlcv_columns,
    finite_or_null,
    number,
    time,
)
from marketlake.queries.feed_sql import build_decode_ctes

_DATA_FILE_PATTERN = r"[^/]+/\d{4}/[^/]+_\d{4}_(0[1-9]|1[0-2])\.csv"
_HEADER = "datetime,symbol,open,high,low,close,volume"
_CURRENT_SNAPSHOT_FILTER = "removed_at IS NULL"
_EARLIER_SNAPSHOT_FILTER = (
    "written_at < '2024-08-15' AND (removed_at IS NULL OR removed_at >= '2024-08-15')"
)


def _field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def lake(snapshot_filter: str = _CURRENT_SNAPSHOT_FILTER) -> str:
    """Build CTEs that parse the files matching ``snapshot_filter`` into lines, bars and cells."""
    return rf"""files AS (
    SELECT path, written_at, split_part(path, '/', 1) AS root, 'px_' || root AS table_name,
        TRY_CAST(path[-11:-8] AS INT) AS year, TRY_CAST(path[-6:-5] AS INT) AS month,
        [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line != ''] AS all_lines,
        all_lines[1] AS header, string_split(all_lines[1], ',') AS names,
        all_lines[2:] AS data_lines
    FROM lake_files WHERE regexp_full_match(path, '{_DATA_FILE_PATTERN}') AND {snapshot_filter}),
lines AS (
    SELECT path, written_at, root, year, month, names,
        generate_subscripts(data_lines, 1) AS line_no,
        string_split(unnest(data_lines), ',') AS fields
    FROM files),
lake_bars AS (
    SELECT *, {time(_field("datetime"))} AS datetime, {_field("symbol")} AS symbol,
        {format_ohlcv_columns(number(_field("@")))}
    FROM lines),
winners AS (
    SELECT * FROM lake_bars WHERE symbol IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datetime ORDER BY written_at DESC, path DESC, line_no DESC) = 1),
cells AS (
    SELECT table_name, path, line_no, column_name,
        nullif(fields[list_position(names, column_name)], '') AS content
    FROM (SELECT DISTINCT table_name, path, unnest(names) AS column_name FROM files)
    LEFT JOIN lines USING (path)),
column_types AS (
    SELECT table_name, column_name,
        CASE WHEN count(content) = 0 THEN 'string'
             WHEN bool_and(regexp_full_match(content, '[+-]?[0-9]+')) THEN 'bigint'
             WHEN bool_and(regexp_full_match(content, '{DECIMAL_PATTERN}')) THEN 'double'
             WHEN count({time("content")}) = count(content) THEN 'timestamp'
             ELSE 'string' END AS data_type,
        count(content) AS n_values
    FROM cells GROUP BY table_name, column_name)"""


LAKE_SCAN = f"""WITH {lake()},
others AS (
    SELECT path, line_no,
        string_agg(column_name || '=' || content, ';' ORDER BY column_name) AS extras
    FROM cells WHERE NOT list_contains(string_split('{_HEADER}', ','), column_name) GROUP BY ALL)
SELECT path, year, month, datetime, symbol, {OHLCV_COLUMNS}, extras
FROM lake_bars LEFT JOIN others USING (path, line_no)"""

LAKE_RANGE_SCAN = f"""WITH {lake()}
SELECT root, datetime, symbol, {OHLCV_COLUMNS} FROM lake_bars
WHERE year = 2024 AND month BETWEEN 3 AND 10
    AND datetime >= '2024-03-15' AND datetime < '2024-10-10'"""

LAKE_FILE_AUDIT = f"""WITH {lake()},
checked AS (
    SELECT path, line_no, datetime, len(fields) != len(names) AS ragged,
        year(datetime) != year OR month(datetime) != month AS misfiled,
        datetime < max(datetime) OVER (PARTITION BY path ORDER BY line_no) AS backwards
    FROM lake_bars)
SELECT path,
    CASE WHEN header IS NULL THEN 'empty' WHEN header = '{_HEADER}' THEN 'standard'
         WHEN starts_with(header, '{_HEADER},') THEN 'extended' ELSE 'other_header' END AS status,
    count(line_no) AS n_rows, count(*) FILTER (ragged) AS n_ragged,
    count(line_no) - count(datetime) AS n_bad_datetime, count(*) FILTER (misfiled) AS n_wrong_month,
    count(*) FILTER (backwards) = 0 AS in_order
FROM files LEFT JOIN checked USING (path) GROUP BY path, header
UNION ALL
SELECT path, 'stray', NULL, NULL, NULL, NULL, NULL
FROM lake_files ANTI JOIN files USING (path) WHERE {_CURRENT_SNAPSHOT_FILTER}"""

LAKE_COMPACTION = f"""WITH {lake()}
SELECT year(datetime)::INT AS year, month(datetime)::INT AS month, datetime, symbol, {OHLCV_COLUMNS},
    path AS source_path
FROM winners"""

LAKE_RECONCILE = f"""WITH {lake()}, {CURRENT_BARS},
compared AS (
    SELECT symbol, datetime,
        CASE WHEN bar_id IS NULL THEN 'lake' WHEN path IS NULL THEN 'store'
             WHEN {finite_or_null("w.close")} IS NOT DISTINCT FROM {finite_or_null("b.close")} THEN 'equal'
             ELSE 'different' END AS outcome
    FROM winners w FULL JOIN current_bars b USING (symbol, datetime))
SELECT symbol, year(datetime)::INT AS year, month(datetime)::INT AS month,
    count(*) FILTER (outcome = 'lake') AS n_lake_only,
    count(*) FILTER (outcome = 'store') AS n_store_only,
    count(*) FILTER (outcome = 'equal') AS n_equal,
    count(*) FILTER (outcome = 'different') AS n_different
FROM compared GROUP BY 1, 2, 3"""

CATALOG_REGISTER = f"""WITH {lake()}
SELECT * FROM column_types JOIN (
    SELECT table_name, count(*) AS n_files, count(DISTINCT (year, month)) AS n_partitions,
        sum(len(data_lines))::BIGINT AS n_rows
    FROM files GROUP BY table_name) USING (table_name)"""

CATALOG_EVOLVE = f"""SELECT table_name, column_name,
    a.data_type AS old_type, b.data_type AS new_type,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
         WHEN old_type = new_type THEN 'unchanged' ELSE 'retyped' END AS change
FROM (WITH {lake(_EARLIER_SNAPSHOT_FILTER)} SELECT * FROM column_types) a
FULL JOIN (WITH {lake()} SELECT * FROM column_types) b USING (table_name, column_name)"""

_MONTHS = "SELECT table_name, year, month, count(*) AS n FROM files GROUP BY ALL"

CATALOG_DEPRECATE = f"""SELECT table_name, year, month,
    CASE WHEN a.n IS NULL THEN 'new' WHEN b.n IS NULL THEN 'deprecated' ELSE 'active' END AS status,
    coalesce(b.n, 0) AS n_files, count(b.n) OVER (PARTITION BY table_name) = 0 AS table_deprecated
FROM (WITH {lake(_EARLIER_SNAPSHOT_FILTER)} {_MONTHS}) a
FULL JOIN (WITH {lake()} {_MONTHS}) b USING (table_name, year, month)"""

FEED_TO_CATALOG = f"""WITH {build_decode_ctes()}
SELECT symbol, year(datetime)::INT AS year, month(datetime)::INT AS month, count(*) AS n_bars,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime,
    coalesce(sum({finite_or_null("volume")}), 0) AS total_volume
FROM filled
WHERE request_id IN (SELECT request_id FROM requests WHERE coalesce(interval_code, '1D') = '1D')
GROUP BY 1, 2, 3"""

# Exact reference values for validating the approximate column statistics.
EXACT_COLUMN_STATISTICS = f"""WITH {lake()}
SELECT table_name, column_name,
    (SELECT sum(len(data_lines)) FROM files f WHERE f.table_name = c.table_name) - count(content)
        AS n_null,
    count(content) AS n_values, count(DISTINCT content) AS n_distinct,
    list(amount ORDER BY amount) FILTER (amount IS NOT NULL) AS numbers
FROM (SELECT *, {number("content")} AS amount FROM cells) c GROUP BY table_name, column_name"""

LAKE_ROOT_CATALOG = f"""WITH {MASTER_LINES}
SELECT 'px_lake' AS table_name, year, month, count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols, min(datetime) AS first_datetime,
    max(datetime) AS last_datetime, coalesce(sum({finite_or_null("volume")}), 0) AS total_volume
FROM valid_lines GROUP BY year, month"""
