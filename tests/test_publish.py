"""Tests for the files written by the publish jobs. The malformed input rows are synthetic."""

import random
import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from marketlake.errors import IncompleteOutput, InvalidInput
from marketlake.jobs import publish, upserts
from marketlake.jobs.resume import ResumablePublish
from marketlake.session import settings
from marketlake.sources.master_csv import read_master_csv
from marketlake.sources.partitioned import PartitionedTable
from tests.support import (
    CSV_HEADER,
    at,
    snapshot_files,
    collect_sorted_rows,
    table,
    write_files,
)


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def master(spark, tmp_path_factory):
    def build_master_df(*lines: str, header: str = CSV_HEADER, numbered: bool = False):
        input_dir = tmp_path_factory.mktemp("master")
        write_files(input_dir, {"master.csv": "\n".join([header, *lines]) + "\n"})
        return read_master_csv(spark, f"{input_dir}/master.csv", numbered)

    return build_master_df


def line(day: str, close: float = 1, symbol: str = "A") -> str:
    return f"{day},{symbol},1,1,1,{close},1"


def read_lines_by_file(root: str) -> dict[str, list[str]]:
    return {
        name: content.decode().splitlines()
        for name, (_, content) in snapshot_files(root).items()
    }


def closes(spark, root: str) -> list[tuple]:
    rows = collect_sorted_rows(
        publish.published_bars_table(spark, root).read(), "datetime", "close"
    )
    return [(time.date().isoformat(), close) for time, close in rows]


def test_each_file_has_header_and_sorted_rows_for_one_month(spark, lake):
    rng = random.Random(4)
    times = [
        f"2021-0{rng.choice('112')}-{rng.randint(10, 28)} 09:30:00" for _ in range(3000)
    ]
    rows = [
        (0, 1, time, rng.choice([None, "A", "B"]), str(rng.random())) for time in times
    ]
    master_df = table(spark, "master_rows", rows).drop("row_id", "run_no")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        publish.monthly_publish(master_df, lake)

    files = read_lines_by_file(lake)
    assert len(files) > 2, "a large month is split among tasks"
    assert sum(len(data) for _, *data in files.values()) == len(rows)
    for name, (header, *data) in files.items():
        keys = [csv_line.split(",")[:2] for csv_line in data]
        assert header == CSV_HEADER
        assert keys == sorted(keys)
        assert {f"year=2021/month={time[6]}" for time, _ in keys} == {
            str(Path(name).parent)
        }


def test_preserves_extra_columns_and_quarantines_invalid_dates_unchanged(master, lake):
    header = f"{CSV_HEADER},a note.x"
    master_df = master(
        line("2021-01-31") + ',"x,y"', line("2021-02-30") + ",z", header, header=header
    )
    report = publish.monthly_publish(master_df, lake, prefix="eq")
    assert report.months == {"2021/eq_2021_01.csv": 1}
    assert collect_sorted_rows(report.quarantined, "datetime", "close") == [
        ("2021-02-30", "1"),
        ("datetime", "close"),
    ]
    assert list(read_lines_by_file(lake).values()) == [
        [header, '2021-01-31 00:00:00,A,1.0,1.0,1.0,1.0,1.0,"x,y"']
    ]


def test_reads_multiline_csv_from_file_or_directory(spark, tmp_path):
    write_files(
        tmp_path, {"master.csv": f'{CSV_HEADER}\n2021-01-31,"A\nB",1,1,1,1,1\n'}
    )
    for path in (tmp_path, tmp_path / "master.csv"):
        assert collect_sorted_rows(
            read_master_csv(spark, str(path)), "symbol", "volume"
        ) == [("A\nB", "1")]


def test_large_month_is_split_into_multiple_files_in_year_directory(master, lake):
    master_df = master(
        *(line(f"2021-01-{day}") for day in range(28, 9, -1)), line("soon")
    )
    assert publish.publish_year_folders(master_df, lake, rows_per_file=10).count() == 1
    files = read_lines_by_file(lake)
    assert sorted(files) == ["2021/px-0_2021_01.csv", "2021/px-1_2021_01.csv"]
    assert all(
        header == CSV_HEADER and data == sorted(data)
        for header, *data in files.values()
    )
    assert sum(map(len, files.values())) == 19 + 2
    with pytest.raises(InvalidInput, match="new root"):
        publish.publish_year_folders(master_df, lake)


def test_invalid_master_raises_without_writing_output(spark, master, tmp_path, lake):
    with pytest.raises(InvalidInput, match="no master"):
        read_master_csv(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(InvalidInput, match="no datetime"):
        master("2021-01-31,A", header="date,symbol")
    with pytest.raises(InvalidInput, match="cannot be published"):
        publish.monthly_publish(master(line("2021-01-31"), line("")), lake, strict=True)
    with pytest.raises(InvalidInput, match="clash"):
        publish.monthly_publish(master("2021-01-31,5", header="datetime,Year"), lake)
    assert not Path(lake).exists()


def test_strict_validation_writes_quarantine_before_raising(spark, master, tmp_path):
    master_df = master(line("soon"), line("2021-01-31"))
    with pytest.raises(InvalidInput):
        publish.validate_master(master_df, str(tmp_path), strict=True)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "datetime"
    ) == [("soon",)]


def test_partition_write_error_fails_the_job(master, tmp_path, lake):
    write_files(
        tmp_path,
        {"lake/year=2021": "a file where a folder must go", "named/2021": "too"},
    )
    with pytest.raises(Py4JJavaError):
        publish.monthly_publish(master(line("2021-01-31")), lake)
    with pytest.raises(PythonException):
        publish.publish_named_files(master(line("2021-01-31")), f"{tmp_path}/named")


def test_publish_overwrites_partition_and_merge_upserts_rows(spark, master, lake):
    days = ["2021-02-01", "2021-01-31", "2020-12-31", "2021-01-01"]
    publish.monthly_publish(master(*map(line, days)), lake)
    other_months = snapshot_files(lake, "*/month=*2/*")

    publish.monthly_merge(
        master(line("2021-01-31", 5), line("2021-01-31", 2), numbered=True), lake
    )
    assert closes(spark, lake) == [
        (day, 2 if day == "2021-01-31" else 1) for day in sorted(days)
    ]

    publish.monthly_publish(master(line("2021-01-31", 3)), lake)
    assert closes(spark, lake) == [
        ("2020-12-31", 1),
        ("2021-01-31", 3),
        ("2021-02-01", 1),
    ]
    assert (
        len(other_months) == 2 and snapshot_files(lake, "*/month=*2/*") == other_months
    )


def test_merge_rejects_mismatched_column_order(master, lake):
    publish.monthly_publish(master(line("2021-01-01")), lake)
    files_before = snapshot_files(lake)
    swapped_header = CSV_HEADER.replace("high,low", "low,high")
    with pytest.raises(Exception, match="header"):
        publish.monthly_merge(
            master(line("2021-01-02"), header=swapped_header, numbered=True), lake
        )
    assert snapshot_files(lake) == files_before


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    spark, master, lake, monkeypatch
):
    publish.monthly_publish(master(line("2021-01-01")), lake)
    updates_df = master(line("2021-01-02", 2), numbered=True)

    def delete_partition_and_fail(self, rows, mode):
        shutil.rmtree(self.folder_of((2021, 1)))
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(PartitionedTable, "_write", delete_partition_and_fail)
        publish.monthly_merge(updates_df, lake)

    publish.monthly_merge(updates_df, lake)
    assert closes(spark, lake) == [("2021-01-01", 1), ("2021-01-02", 2)]

    publish.monthly_publish(master(line("2021-01-03", 3)), lake)
    publish.published_bars_table(spark, lake).recover()
    assert closes(spark, lake) == [
        ("2021-01-03", 3)
    ], "the journal is replayed only once"


def test_resume_skips_complete_partitions_and_rewrites_truncated_ones(
    spark, master, lake
):
    master_df = master(
        *(line(f"2021-0{month}-1{day}") for month in "12345" for day in "12"), line("x")
    )
    with pytest.raises(IncompleteOutput):
        ResumablePublish(master_df, lake).attempt(max_months=4)
    january_files = snapshot_files(lake, "*/month=1/*")
    for month, truncate_at, has_checksum in (
        (2, -6, False),
        (3, 12, False),
        (4, -6, True),
    ):
        (part_file,) = Path(lake).glob(f"*/month={month}/part-*")
        if not has_checksum:
            part_file.with_name(f".{part_file.name}.crc").unlink()
        part_file.write_bytes(part_file.read_bytes()[:truncate_at])

    resumed_job = ResumablePublish(master_df, lake)
    resumed_job.attempt()
    assert collect_sorted_rows(resumed_job.summary(), "month", "n_rows", "attempt") == [
        (1, 2, 1),
        (2, 2, 2),
        (3, 2, 2),
        (4, 2, 2),
        (5, 2, 2),
    ]
    assert snapshot_files(lake, "*/month=1/*") == january_files
    assert spark.read.parquet(f"{lake}/_quarantine/latest").count() == 1


def test_publish_named_files_overwrites_only_matching_filenames(master, lake):
    initial_lines = [
        line("2021-01-31", 1, "EX:A"),
        line("2021-01-01", 2, "ex-a"),
        line("2020-12-31"),
    ]
    rejected = publish.publish_named_files(
        master(*initial_lines, line("2021-01-05", symbol="")), lake
    )
    assert rejected.count() == 1
    publish.publish_named_files(master(line("2020-12-30", 3)), lake)
    assert read_lines_by_file(lake) == {
        "2020/a_2020_12.csv": [CSV_HEADER, "2020-12-30 00:00:00,A,1.0,1.0,1.0,3.0,1.0"],
        "2021/ex-a_2021_01.csv": [
            CSV_HEADER,
            "2021-01-01 00:00:00,ex-a,1.0,1.0,1.0,2.0,1.0",
            "2021-01-31 00:00:00,EX:A,1.0,1.0,1.0,1.0,1.0",
        ],
    }


def test_named_file_can_span_multiple_arrow_batches_and_symbols(spark, master, lake):
    master_df = master(
        *(line(f"2021-01-{day}", symbol=f"S{day}") for day in range(28, 9, -1))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        publish.publish_named_files(master_df, lake, prefix="px")
    ((name, (header, *data)),) = read_lines_by_file(lake).items()
    assert (name, header, len(data)) == ("2021/px_2021_01.csv", CSV_HEADER, 19)
    assert data == sorted(data)


def test_versioning_supports_as_of_reads_and_is_idempotent(spark, lake):
    open_by_run = {1: "1", 2: "1.0", 3: "2", 4: "1"}
    rows = [
        (run, run, "2021-01-01", "A", open_price)
        for run, open_price in open_by_run.items()
    ]
    master_df = table(spark, "master_rows", rows)
    versions = upserts.version_table(spark, lake)
    upserts.extend_versions(master_df, versions)
    upserts.extend_versions(master_df.filter("run_no = 4"), versions)
    assert collect_sorted_rows(
        versions.read(), "version", "from_run", "to_run", "open"
    ) == [
        (1, 1, 3, 1),
        (2, 3, 4, 2),
        (3, 4, None, 1),
    ]
    as_of_third_run = upserts.bars_as_of(versions.read(), 3)
    assert collect_sorted_rows(as_of_third_run, "datetime", "open") == [
        (at("2021-01-01"), 2)
    ]
