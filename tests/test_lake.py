"""Tests for scanning data lake files. The malformed files are synthetic."""

from dataclasses import replace

import pytest

from marketlake.errors import InvalidInput
from marketlake.jobs.lake import audit_lake, compact_lake, scan_lake
from marketlake.jobs.publish import (
    monthly_publish,
    publish_named_files,
    publish_year_folders,
)
from marketlake.schemas import BAR_SCHEMA, BAR_COLUMNS
from marketlake.sources import task_files
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    at,
    snapshot_files,
    collect_sorted_rows,
    table,
    write_files,
)


def test_publish_and_scan_round_trip(spark, tmp_path):
    rows = [
        (at("2021-01-31 01:00:00.5"), 'EX:"A", B', 1.5, 1e-9, None, 12345678.9, 0.0),
        (at("2022-11-01"), None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    monthly_publish(table(spark, BAR_SCHEMA, rows), f"{tmp_path}/equities")
    assert_rows_equal(scan_lake(spark, str(tmp_path)).select(*BAR_COLUMNS), rows)


@pytest.mark.parametrize("publish", [monthly_publish, publish_year_folders])
def test_scan_reads_publish_root_directly(spark, tmp_path, publish):
    symbols = ['EX:"A",\nB', None, "EX:C"]
    rows = [
        (at(f"2021-0{month}-05"), symbol, 1.0, 2.0, 0.5, 1.5, None)
        for month in "12"
        for symbol in symbols
    ]
    publish(table(spark, BAR_SCHEMA, rows), f"{tmp_path}/equities")
    scan_df = scan_lake(spark, f"{tmp_path}/equities")
    assert_rows_equal(
        scan_df.select("root", *BAR_COLUMNS), [("equities", *row) for row in rows]
    )


def test_date_range_prunes_month_partitions_in_both_layouts(spark, tmp_path):
    def build_csv(*days: str) -> str:
        return "\n".join([CSV_HEADER, *(f"{day},A,1,1,1,1,1" for day in days)])

    files = {
        "a/2024/px_2024_03.csv": build_csv("2024-03-14", "2024-03-15"),
        "b/year=2024/month=4/part-0.csv": build_csv("2024-04-30", "2024-05-01"),
        "a/2024/px_2024_02.csv": build_csv("2024-03-20"),
        "b/year=2024/month=5/part-0.csv": build_csv("2024-04-20"),
    }
    scan_df = scan_lake(
        spark, write_files(tmp_path, files), at("2024-03-15"), at("2024-05-01")
    )
    # The files have already been listed, so the scan would fail if it opened a deleted one.
    for pruned_file in list(files)[2:]:
        (tmp_path / pruned_file).unlink()
    assert collect_sorted_rows(scan_df, "root", "datetime") == [
        ("a", at("2024-03-15")),
        ("b", at("2024-04-30")),
    ]


def test_scan_raises_for_missing_lake(spark, tmp_path):
    with pytest.raises(InvalidInput):
        scan_lake(spark, f"{tmp_path}/absent")


def test_publish_propagates_task_storage_access_error(spark, tmp_path, monkeypatch):
    def raise_permission_error(uri: str):
        raise PermissionError("no credentials")

    monkeypatch.setattr(task_files, "open_folder", raise_permission_error)
    with pytest.raises(InvalidInput, match="no credentials"):
        publish_named_files(
            table(spark, BAR_SCHEMA, [(at("2024-01-01"), "A")]), str(tmp_path)
        )
    assert not snapshot_files(tmp_path)
