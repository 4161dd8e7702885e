"""Parse and validate master CSV lines, and track changes between download runs."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.numbers import DECIMAL, parse_decimal
from marketlake.functions.text import full_match, null_if_empty
from marketlake.functions.times import parse_datetime, year_and_month
from marketlake.schemas import BAR_COLUMNS, OHLCV_COLUMNS

BAR_KEY = ("symbol", "datetime")
LINE_ORDER = ("run_no", "row_id")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse string bar columns, setting unparseable values to null. Other columns are unchanged."""
    _require_datetime(lines)
    parsers = {"datetime": parse_datetime, "symbol": null_if_empty}
    return lines.withColumns(
        {
            name: parsers.get(name, parse_decimal)(F.col(name))
            for name, dtype in lines.dtypes
            if name in BAR_COLUMNS and dtype == "string"
        }
    )


def get_publishable_lines(lines: DataFrame, need_symbol: bool = False) -> DataFrame:
    """Parse lines with a valid timestamp and, if required, a symbol, adding year and month."""
    valid_lines = lines.filter(_is_publishable(lines, need_symbol))
    return parse_lines(valid_lines).withColumns(year_and_month("datetime"))


def get_rejected_lines(lines: DataFrame, need_symbol: bool = False) -> DataFrame:
    """Return the lines that :func:`get_publishable_lines` filters out, unchanged."""
    return lines.filter(~_is_publishable(lines, need_symbol))


def fail_on_rejected(lines: DataFrame, need_symbol: bool = False) -> None:
    """Raise :class:`InvalidInput` if any line cannot be published."""
    if (line := get_rejected_lines(lines, need_symbol).first()) is not None:
        raise InvalidInput(
            f"the master has lines that cannot be published, such as {line}"
        )


def validate_bars(
    lines: DataFrame, on_error: Literal["fail", "drop"] = "fail"
) -> DataFrame:
    """Parse the lines, failing on or dropping invalid timestamps according to ``on_error``."""
    if on_error not in ("fail", "drop"):
        raise InvalidInput(f"on_error must be fail or drop; got {on_error!r}")
    if on_error == "fail":
        fail_on_rejected(lines)
    return get_publishable_lines(lines).drop("year", "month")


def find_field_errors(lines: DataFrame) -> DataFrame:
    """Return one row per missing or unparseable field, along with the line's non-bar columns.

    Only ``datetime`` errors are ``fatal``, meaning that the line cannot be published.
    """
    _require_datetime(lines)

    def validate_field(name: str) -> Column:
        raw = null_if_empty(F.col(name) if name in lines.columns else F.lit(""))
        if name == "datetime":
            is_parseable = parse_datetime(raw).isNotNull()
        else:
            is_parseable = (
                full_match(raw, DECIMAL) if name in OHLCV_COLUMNS else F.lit(True)
            )
        problem = F.when(raw.isNull(), "missing").when(~is_parseable, "unparseable")
        return F.struct(
            F.lit(name).alias("field"), raw.alias("raw"), problem.alias("problem")
        )

    return (
        lines.select("*", F.inline(F.array(*map(validate_field, BAR_COLUMNS))))
        .drop(*BAR_COLUMNS)
        .filter(F.isnotnull("problem"))
        .withColumn("fatal", F.col("field") == "datetime")
    )


def compute_republish_row_loss(lines: DataFrame) -> DataFrame:
    """Count the bars lost per symbol and month when each run overwrites whole month partitions."""
    valid_lines = get_publishable_lines(lines.select("run_no", *BAR_KEY))
    latest_runs = valid_lines.groupBy("year", "month").agg(
        F.max("run_no").alias("replacing_run")
    )
    lost_bar_time = F.when(
        F.col("last_run") < F.col("replacing_run"), F.col("datetime")
    )
    return (
        valid_lines.filter(F.isnotnull("symbol"))
        .groupBy(*BAR_KEY, "year", "month")
        .agg(F.max("run_no").alias("last_run"))
        # Years have four digits, so there are fewer than 120,000 months to broadcast.
        .join(F.broadcast(latest_runs), ["year", "month"])
        .groupBy("symbol", "year", "month", "replacing_run")
        .agg(
            F.count(lost_bar_time).alias("n_lost"),
            F.count_if(lost_bar_time.isNull()).alias("n_kept"),
            F.min(lost_bar_time).alias("first_lost"),
            F.max(lost_bar_time).alias("last_lost"),
        )
        .filter("n_lost > 0")
    )


def get_run_snapshots(lines: DataFrame) -> DataFrame:
    """Return each bar's values from its last line in each run, with the run as ``from_run``."""
    return (
        get_publishable_lines(lines, need_symbol=True)
        .groupBy(*BAR_KEY, F.col("run_no").alias("from_run"))
        .agg(*[F.max_by(name, "row_id").alias(name) for name in OHLCV_COLUMNS])
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the output of :func:`get_run_snapshots`.

    Keeps only the snapshots that changed a bar, adding ``version`` and ``to_run``. Versions are
    themselves valid snapshots, so a stored history can be extended incrementally with later runs.
    """
    # Each bar has one row per run, which bounds the window partition size.
    run_window = Window.partitionBy(*BAR_KEY).orderBy("from_run")
    ohlcv = F.struct(*OHLCV_COLUMNS)
    return (
        snapshots.withColumn(
            "changed", ~ohlcv.eqNullSafe(F.lag(ohlcv).over(run_window))
        )
        .filter("changed")
        .select(
            *BAR_KEY,
            F.row_number().over(run_window).alias("version"),
            "from_run",
            F.lead("from_run").over(run_window).alias("to_run"),
            *OHLCV_COLUMNS,
        )
    )


def _is_publishable(lines: DataFrame, need_symbol: bool) -> Column:
    _require_datetime(lines)
    time = F.col("datetime")
    has_valid_time = (
        parse_datetime(time) if ("datetime", "string") in lines.dtypes else time
    ).isNotNull()
    return (
        has_valid_time & null_if_empty(F.col("symbol")).isNotNull()
        if need_symbol
        else has_valid_time
    )


def _require_datetime(lines: DataFrame) -> None:
    if "datetime" not in lines.columns:
        raise InvalidInput(f"the master has no datetime column, only {lines.columns}")
