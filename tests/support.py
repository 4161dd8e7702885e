"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
CSV_HEADER = "datetime,symbol,open,high,low,close,volume"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def encode_frames(*payloads: str) -> str:
    """Encode the payloads as length-prefixed frames in a single feed message."""
    return "".join(f"~m~{len(payload)}~m~{payload}" for payload in payloads)


def build_bar_message(*bar_values: str) -> str:
    """Build a feed message with one block of bars, each given as comma-separated values."""
    bars = ",".join(
        f'{{"i":{position},"v":[{text}]}}' for position, text in enumerate(bar_values)
    )
    return encode_frames(
        f'{{"m":"series_data","p":["cs",{{"s1":{{"s":[{bars}],"t":"s1"}}}}]}}'
    )


SERIES_COMPLETED_MESSAGE = encode_frames('{"m":"series_completed","p":["cs"]}')


def build_arrow_table(name_or_ddl: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted fields with null."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(name_or_ddl, name_or_ddl))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, name_or_ddl: str, rows: Iterable[Sequence | dict] = ()
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, given an input table name or a DDL schema."""
    return spark.createDataFrame(
        build_arrow_table(name_or_ddl, rows),
        TABLE_SCHEMAS.get(name_or_ddl, name_or_ddl),
    )


def write_parquet(
    path: Path, name_or_ddl: str, rows: Iterable[Sequence | dict]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(name_or_ddl, rows), path)


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def snapshot_files(
    base_dir: Path | str, pattern: str = "**/*"
) -> dict[str, tuple[int, bytes]]:
    """Return each non-hidden file's modification time and content, for detecting rewrites."""
    return {
        str(path.relative_to(base_dir)): (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(base_dir).glob(pattern)
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(base_dir).parts)
    }


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over plan nodes whose name's first word is ``operator``."""
    df.collect()
    total = 0
    pending = [df._jdf.queryExecution().executedPlan()]
    while pending:
        plan = pending.pop()
        name, children = plan.nodeName().split()[0], plan.children()
        pending += [children.apply(i) for i in range(children.size())]
        if name == operator:
            total += plan.metrics().apply(metric).value()
        elif name == "AdaptiveSparkPlan":
            pending.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            pending.append(plan.plan())
    return total


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with every input table registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return tuple(map(value_key, row))
