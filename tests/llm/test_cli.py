import subprocess
import sys
from pathlib import Path

import pytest

import marketlake
from marketlake.llm.cli import main
from marketlake.llm.token_store import TokenStore
from tests.llm.corpus import library_ids, generate_prose, unpack_token_ids
from tests.support import collect_sorted_rows, write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


def test_document_pipeline_end_to_end(spark, run, tmp_path):
    clean = generate_prose(1, 300)
    contaminated = generate_prose(2, 300)
    docs = enumerate([clean, clean + " too", contaminated, "short"])
    write_parquet(tmp_path / "0/docs.parquet", "doc_id long, text string", docs)
    write_parquet(tmp_path / "labels.parquet", "doc_id long, quality int", [])
    write_parquet(
        tmp_path / "items.parquet",
        "item_id long, text string",
        [(1, contaminated[:200])],
    )
    for command in (
        "classify --docs ~/0 --labels ~/labels.parquet --output ~/1",
        "rules --docs ~/1 --output ~/2",
        "deduplicate --docs ~/2 --output ~/3 --min-percent 90",
        "decontaminate --docs ~/3 --benchmark ~/items.parquet --output ~/4",
        "count --docs ~/4 --output ~/5",
        "shard --docs ~/5 --output ~/6 --shards 1",
        "pack --docs ~/6 --output ~/packed --end-id 2",
        "store --docs ~/6 --output ~/store --end-id 2",
    ):
        assert run(command) == 0

    ids = library_ids(clean)
    result = spark.read.parquet(f"{tmp_path}/6")
    assert collect_sorted_rows(result, "doc_id", "n_tokens", "shard", "slot") == [
        (0, len(ids), 0, 0)
    ]
    assert unpack_token_ids(spark.read.parquet(f"{tmp_path}/packed").first().ids) == [
        *ids,
        2,
    ]
    assert TokenStore(spark, f"{tmp_path}/store").get(0).tolist() == [*ids, 2]


def test_urls_applies_blocklist_and_audit_detects_archive_corruption(
    spark, run, tmp_path
):
    pages = [(1, "http://site.test/ads/1", "<p>", False)]
    write_parquet(
        tmp_path / "p.parquet",
        "page_id long, url string, html string, bad boolean",
        pages,
    )
    assert (
        run(
            "urls --pages ~/p.parquet --outcomes ~/p.parquet --output ~/u --block test/ads"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/u"), "rule", "verdict"
    ) == [("test/ads", "block")]

    assert run("archive --pages ~/p.parquet --output ~/archive") == 0
    assert run("seal --archive ~/archive --output ~/then") == 0
    # Simulate a corrupt archive file.
    next((tmp_path / "archive").iterdir()).write_bytes(b"damaged")
    assert run("seal --archive ~/archive --output ~/now") == 0
    assert run("audit ~/then ~/now --output ~/report") == 1
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"), "status") == [
        ("corrupt",),
        ("intact",),
    ]


def test_ships_code_to_executors_when_package_is_not_on_pythonpath(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(marketlake.__file__).parents[1])!r})
from marketlake.llm.sharding import assign_shards
from marketlake.session import build_session
print(assign_shards(build_session(master="local[1]").range(1), 1, "id").first().shard)
"""
    command = ["env", "-u", "PYTHONPATH", sys.executable, "-c", script]
    assert subprocess.check_output(command, cwd=tmp_path, text=True).split()[-1] == "0"
