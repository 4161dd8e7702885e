import uuid

import pytest

from marketlake.cli import main
from marketlake.jobs.publish import published_bars_table
from marketlake.queries import streams_sql
from marketlake.sources.tables import read_table
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_sorted_rows,
    write_files,
    write_parquet,
)


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to an input table path and ``~`` to ``tmp_path``."""

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return f"{sample_dir}/{arg[1:]}.parquet"
        return arg.replace("~", str(tmp_path))

    return lambda line: main([expand_arg(arg) for arg in line.split()], spark)


def test_export_publish_and_crawl_run_end_to_end_via_files(spark, run):
    database = f"test_{uuid.uuid4().hex}"
    for line in (
        "export --bars @bars --splits @splits --output ~/master --reports ~/reports --n-bars 2",
        "validate --input ~/master --reports ~/reports --strict",
        "publish --input ~/master --root ~/lake/daily --merge",
        "resume --input ~/master --root ~/lake/daily",
        f"crawl --lake ~/lake --database {database} --store ~/store --prefix eq_",
    ):
        assert run(line) == 0
    counts_df = spark.table(f"{database}.eq_daily").groupBy("symbol").count()
    assert max(collect_sorted_rows(counts_df, "count")) == (2,)


def test_lake_commands(spark, run, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    csv_lines = [CSV_HEADER, "2024-01-02,A,1,1,1,1,1", "2024-02-02,A,2,2,2,2,2"]
    write_files(tmp_path, {"master.csv": "\n".join(csv_lines)})
    for line in (
        "publish-named --input ~/master.csv --root ~/lake/eq --prefix px",
        "scan --lake ~/lake --output ~/scan --start 2024-02-01",
        "audit --lake ~/lake --output ~/audit",
        "compact --lake ~/lake --output ~/compact",
        f"stream-catalog --lake ~/lake --database {database} --folder ~/store",
    ):
        assert run(line) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scan"), "path") == [
        ("eq/2024/px_2024_02.csv",)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/audit"), "status")
        == [("standard",)] * 2
    )
    assert collect_sorted_rows(spark.table(f"{database}.px_eq"), "month", "close") == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("line", "output"),
    [
        (
            "download --captures @captures --output ~/m --reports ~/r --zone Asia/Tokyo",
            "m/*.csv",
        ),
        (
            "history --requests @requests --bars @bars --output ~/out",
            "out/bars/*.parquet",
        ),
        (
            "daily --requests @requests --captures @captures --folder ~ --database d "
            "--stage download",
            "master/*.csv",
        ),
        (
            "load-bars --requests @requests --captures @captures --folder ~",
            "bars/*/*.parquet",
        ),
        (
            "refresh-daily --ticks @ticks --sessions @sessions --table ~",
            "year=*/*/*.parquet",
        ),
        ("restate --bars @bars --splits @splits --table ~", "bucket=*/*.parquet"),
        ("versions --master-rows @master_rows --table ~", "year=*/*.parquet"),
        (
            "instruments --searches @searches --instruments @instruments --output ~",
            "instruments/*.parquet",
        ),
        ("stream-archive --ticks @ticks --folder ~", "ticks/day=*/hour=*/*.parquet"),
        (
            "stream-minutes --ticks @ticks --folder ~ --files-per-batch 1",
            "bars/day=*/*/*.parquet",
        ),
        (
            "stream-quotes --ticks @ticks --watchlist @watchlist --folder ~",
            "quotes/*/*.parquet",
        ),
        (
            "stream-merge --master-rows @master_rows --folder ~",
            "lake/year=*/month=*/*.csv",
        ),
    ],
)
def test_commands_write_their_output(spark, run, tmp_path, line, output):
    assert run(line) == 0
    output_df = spark.read.load(
        f"{tmp_path}/{output}", output.rpartition(".")[2], header=True
    )
    non_null_counts = output_df.drop("previous_factor").summary("count").first()[1:]
    assert all(
        int(count) > 0 for count in non_null_counts
    ), "no column is null throughout"


@pytest.mark.parametrize(
    ("command", "output", "statement"),
    [
        ("stream-bars", "bars", streams_sql.STREAM_BARS),
        (
            "stream-timeouts --requests ~/requests",
            "verdicts",
            streams_sql.STREAM_REQUEST_TIMEOUTS,
        ),
    ],
    ids=["bars", "timeouts"],
)
def test_streams_process_out_of_order_files_without_data_loss(
    spark, run, sample_dir, tmp_path, command, output, statement
):
    for name in ("requests", "captures"):
        read_table(spark, sample_dir, name).repartition(4).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert (
        run(
            f"{command} --captures ~/captures --folder ~/out --files-per-batch 1 --last"
        )
        == 0
    )
    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(statement).fetchall()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/{output}").drop("step"), expected
    )


def test_history_command_reads_compacted_lake(spark, run, tmp_path, capsys):
    write_files(
        tmp_path, {"master.csv": f"{CSV_HEADER}\n2024-01-02,EX:A,1,4,0.5,2,30\n"}
    )
    write_parquet(tmp_path / "requests/0.parquet", "requests", [(7, "EX:A")])
    for line in (
        "publish-years --input ~/master.csv --root ~/lake",
        "compact --lake ~/lake --output ~/bars",
        "history --requests ~/requests --bars ~/bars --output ~/out",
    ):
        assert run(line) == 0
    actual_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/bars"))
    assert actual_rows == [(7, at("2024-01-02"), "EX:A", 1, 4, 0.5, 2, 30)]

    assert run("history --requests ~/requests --bars ~/requests --output ~/out") == 1
    assert "lack the columns" in capsys.readouterr().err


def test_stream_merge_upserts_incoming_master_files_into_published_lake(
    spark, run, tmp_path
):
    def build_master_csv(*closes: tuple[int, int]) -> str:
        return "\n".join(
            [
                CSV_HEADER,
                *(f"2024-01-0{day},A,1,1,1,{close},1" for day, close in closes),
            ]
        )

    write_files(tmp_path, {"master.csv": build_master_csv((1, 10), (2, 20))})
    assert run("publish --input ~/master.csv --root ~/lake") == 0
    for run_no, csv_text in (
        (2, build_master_csv((2, 21), (2, 22))),
        (1, build_master_csv((2, 0), (3, 30))),
    ):
        write_files(tmp_path, {f"landing/run_no={run_no}/master.csv": csv_text})
        assert (
            run("stream-merge --input ~/landing --root ~/lake --folder ~/stream") == 0
        )
    assert collect_sorted_rows(
        published_bars_table(spark, f"{tmp_path}/lake").read(), "close"
    ) == [(10,), (22,), (30,)]


def test_query_command_prints_result(run, sample_dir, capsys):
    assert run(f"query bars_count --data {sample_dir}") == 0
    assert "n_months" in capsys.readouterr().out


def test_failed_job_prints_error_and_returns_nonzero_exit_code(run, capsys):
    assert run("publish --input ~/absent.csv --root ~/lake") == 1
    assert "there is no master" in capsys.readouterr().err
