"""Tests for replica fixity audits, using synthetic pages and simulated file corruption."""

import gzip
import hashlib
import shutil
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest

from marketlake.errors import IncompleteOutput, InvalidInput
from marketlake.llm import fixity
from marketlake.llm.fixity import Trees, audit, seal
from marketlake.llm.warc import hash_ranges, write_warc
from tests.llm.corpus import generate_prose
from tests.support import collect_sorted_rows, table

PAGES_SCHEMA = "page_id long, url string, html string, record string"
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)
SPANS = (2**11, 2**14)
EDGE_CASE_PAGES = [
    (None, None, None),
    (200, "http://site.test/\r\nContent-Length: 1", ""),
    (
        201,
        "http://site.test/nested",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n東京",
    ),
    (202, "http://site.test/long", generate_prose(0, 300_000)),
    (203, "http://site.test/twice", "same"),
    (203, "http://site.test/twice", "same"),
]


@pytest.fixture(scope="module", params=[True, False], ids=["gzip", "plain"])
def archive(spark, tmp_path_factory, request) -> tuple[Path, Trees]:
    archive_dir = tmp_path_factory.mktemp("fixity") / "an archive"
    pages = [(i, f"http://site.test/{i}", generate_prose(i, 60)) for i in range(200)]
    pages_df = table(spark, PAGES_SCHEMA, pages + EDGE_CASE_PAGES).coalesce(2)
    write_warc(pages_df, str(archive_dir), CAPTURED_AT, compress=request.param)
    return archive_dir, seal(spark, str(archive_dir), f"{archive_dir}-trees", SPANS)


def test_ranges_match_records_and_cover_every_byte(archive):
    archive_dir, trees = archive
    bodies = []
    for path in archive_dir.iterdir():
        content = path.read_bytes()
        ranges = sorted(trees.levels[0].filter(f"file = '{path.name}'").collect())
        end_offsets = list(accumulate(row.length for row in ranges))
        assert [row.offset for row in ranges] + [len(content)] == [0, *end_offsets]
        for row in ranges:
            raw_bytes = content[row.offset : row.offset + row.length]
            assert row.digest == hashlib.sha256(raw_bytes).digest()
            record = gzip.decompress(raw_bytes) if path.suffix == ".gz" else raw_bytes
            header, _, body = record.decode().partition("\r\n\r\n")
            assert f"WARC-Record-ID: {row.record_id}\r\n" in header
            bodies.append(body.removesuffix("\r\n\r\n"))
    expected = [generate_prose(i, 60) for i in range(200)] + [
        html or "" for *_, html in EDGE_CASE_PAGES
    ]
    assert sorted(bodies) == sorted(expected)


def test_splitting_files_across_tasks_yields_same_records(spark, archive):
    archive_dir, trees = archive
    assert collect_sorted_rows(
        hash_ranges(spark, str(archive_dir), split_bytes=20_000)
    ) == collect_sorted_rows(trees.levels[0])


def test_audit_locates_damaged_records_by_traversing_only_mismatched_branches(
    spark, archive, tmp_path, monkeypatch
):
    archive_dir, trees = archive
    path = min(shutil.copytree(archive_dir, tmp_path / "copy").iterdir())
    records = sorted(trees.levels[0].filter(f"file = '{path.name}'").collect())
    corrupt_body = records[3]
    corrupt_header = records[40]
    truncated = records[-1]
    content = bytearray(path.read_bytes())
    content[corrupt_body.offset + corrupt_body.length - 20] ^= 1
    content[corrupt_header.offset] ^= 1
    path.write_bytes(content[: truncated.offset])

    node_counts = []
    original_compare = fixity._side_by_side
    monkeypatch.setattr(
        fixity,
        "_side_by_side",
        lambda nodes, names: node_counts.append(nodes.count())
        or original_compare(nodes, names),
    )
    copy_trees = seal(spark, f"{tmp_path}/copy", f"{tmp_path}/trees", SPANS)
    report_df = audit(
        {"copy": copy_trees, "a": trees, "b": Trees.load(spark, f"{archive_dir}-trees")}
    )
    assert collect_sorted_rows(
        report_df.filter("status != 'intact'"), "offset", "replica", "status", "url"
    ) == [
        (corrupt_body.offset, "copy", "corrupt", corrupt_body.url),
        (corrupt_header.offset, "copy", "corrupt", corrupt_header.url),
        (truncated.offset, "copy", "missing", truncated.url),
    ]
    assert report_df.filter("status = 'intact'").count() == 5
    assert node_counts[-1] < 3 * 15, "of three times 206 records"


def test_audit_reports_missing_files_unexpected_files_and_trailing_bytes(
    spark, tmp_path
):
    write_warc(
        table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:2]).coalesce(1),
        f"{tmp_path}/a",
        CAPTURED_AT,
    )
    (path,) = shutil.copytree(tmp_path / "a", tmp_path / "b").iterdir()
    shutil.copyfile(path, tmp_path / "a/lost.warc.gz")
    (tmp_path / "b/empty.warc").touch()
    (tmp_path / "b/notes.txt").touch()
    original_size = path.stat().st_size
    path.write_bytes(path.read_bytes() + b"\x1f\x8b\x08 trailing bytes")

    report_df = audit(
        {
            name: seal(spark, f"{tmp_path}/{name}", f"{tmp_path}/trees/{name}", ())
            for name in "ab"
        }
    )
    assert collect_sorted_rows(report_df, "replica", "file", "status", "offset") == [
        ("a", "lost.warc.gz", "intact", 0),
        ("a", path.name, "intact", 0),
        ("b", "empty.warc", "unexpected_file", 0),
        ("b", "lost.warc.gz", "missing_file", 0),
        ("b", path.name, "unexpected", original_size),
    ]


def test_handles_empty_archive_and_rejects_invalid_inputs(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA), f"{tmp_path}/empty", CAPTURED_AT)
    assert hash_ranges(spark, f"{tmp_path}/empty").collect() == []
    trees = seal(spark, f"{tmp_path}/empty", f"{tmp_path}/trees", ())
    assert audit({"only": trees}).collect() == []
    with pytest.raises(InvalidInput):
        audit({"a": trees, "b": Trees((8,), trees.levels)})
    with pytest.raises(InvalidInput):
        seal(spark, f"{tmp_path}/empty", f"{tmp_path}/other", (8, 12))
    with pytest.raises(IncompleteOutput):
        Trees.load(spark, f"{tmp_path}/empty")
