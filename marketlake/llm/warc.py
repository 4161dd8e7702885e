"""Write pages to WARC files (ISO 28500) and locate records in possibly corrupt files."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.errors import InvalidInput
from marketlake.llm.cluster import configure_python_workers
from marketlake.plans.bounds import task_count
from marketlake.sources import storage
from marketlake.sources.task_files import list_files, open_folder

SPLIT_BYTES = 2**27
RANGES_SCHEMA = (
    "file string, offset long, length long, digest binary, record_id string, url string"
)

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)", re.I
)
_MAX_HEADER_BYTES = 2**20
_READ_CHUNK_BYTES = 2**13
_BUFFER_BYTES = 2**20
_GZIP_LEVEL = 3


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, compress: bool = True
) -> None:
    """Write pages (``page_id, url, html``) to a new folder, one WARC file per input partition.

    Each row becomes a ``resource`` record, in its own gzip member if ``compress`` is set. Null HTML
    becomes an empty body, a null URL becomes ``about:blank``, and control characters are stripped
    from URLs. Files are renamed into place once complete, so a failed task leaves no partial WARC.
    """
    spark = pages.sparkSession
    if storage.exists(spark, folder):
        raise InvalidInput(f"{folder} exists; an archive needs a new folder")
    configure_python_workers(spark)
    storage.make_folder(spark, folder)
    uri = storage.to_uri(spark, folder)
    extension = "warc.gz" if compress else "warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        first = next(records, None)
        if first is not None:
            fs, base_path = open_folder(uri)
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
                for data in chain([first], records):
                    stream.write(
                        gzip.compress(data, _GZIP_LEVEL, mtime=0) if compress else data
                    )
            fs.move(
                temp_path,
                f"{base_path}/pages-{TaskContext.get().partitionId():07d}.{extension}",
            )
        yield from ()

    written = pages.select(_build_record(captured_at).alias("record")).mapInArrow(
        write_partition, "file string"
    )
    written.write.format("noop").mode("append").save()


def hash_ranges(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return byte ranges and their SHA-256 for each ``.warc`` and ``.warc.gz`` under ``folder``.

    A range is either one record as stored or the unparseable bytes up to the next record, which get
    a null ``record_id``. The ranges cover every byte, and an empty file has one empty range. Large
    files are read in parallel splits of ``split_bytes``, each starting at its first record. Reads
    are streamed, so a record does not have to fit in memory.
    """
    configure_python_workers(spark)
    uri = storage.to_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RANGES_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_folder(uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{split['path']}") as raw:
                ranges = _scan_ranges(io.BufferedReader(raw, _BUFFER_BYTES), **split)
                while rows := list(islice(ranges, 4096)):
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    split_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    return (
        list_files(spark, folder)
        .where(F.col("path").rlike(r"\.warc(\.gz)?\z"))
        .select("path", "size", F.explode(split_offsets).alias("low"))
        .withColumn("high", F.least(F.col("low") + split_bytes, "size"))
        .repartition(task_count(spark))
        .mapInArrow(read_splits, RANGES_SCHEMA)
    )


def _build_record(captured_at: datetime) -> Column:
    body = F.coalesce("html", F.lit("")).cast("binary")
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x1F\x7F]", ""
    )
    record_hash = F.md5(
        F.concat_ws(
            " ", F.col("page_id").cast("string"), url, F.crc32(body).cast("string")
        )
    )
    record_uuid = F.regexp_replace(
        record_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_uuid, F.lit(">")),
        F.lit(f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    return F.concat(header.cast("binary"), F.lit(_BLANK_LINE), body, F.lit(_BLANK_LINE))


def _scan_ranges(
    file: BinaryIO, path: str, size: int, low: int, high: int
) -> Iterator[tuple]:
    """Yield ranges from the first record at or after ``low`` to the first at or after ``high``."""
    is_gzip = path.endswith(".gz")
    parse_record, marker = (
        (_parse_gzip_member, _GZIP_START)
        if is_gzip
        else (_parse_plain_record, _PLAIN_START)
    )

    def build_range_row(start: int, end: int, fields: dict[str, str]) -> tuple:
        digest = hashlib.sha256()
        file.seek(start)
        for offset in range(start, end, _BUFFER_BYTES):
            digest.update(file.read(min(end - offset, _BUFFER_BYTES)))
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        return path, start, end - start, digest.digest(), *identifiers

    def find_next_record(start: int) -> tuple[int, int, dict[str, str]]:
        while start < size:
            if record := parse_record(file, start, size):
                return start, *record
            start = _find_marker(file, marker, start + 1, size)
        return size, size, {}

    if size == 0:
        yield build_range_row(0, 0, {})
    position = find_next_record(low)[0] if low else 0
    stop = find_next_record(high)[0]
    while position < stop:
        start, end, fields = find_next_record(position)
        if position < start:
            yield build_range_row(position, start, {})
        if start < stop:
            yield build_range_row(start, end, fields)
        position = end


def _parse_plain_record(
    file: BinaryIO, start: int, size: int
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields of the record at ``start``, or None if invalid."""
    header_end = _find_marker(
        file, _BLANK_LINE, start, min(start + _MAX_HEADER_BYTES, size)
    )
    file.seek(start)
    fields = _parse_header_fields(file.read(header_end - start))
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = header_end + int(fields["content-length"]) + 2 * len(_BLANK_LINE)
    if end > size:
        return None
    file.seek(end - len(_BLANK_LINE))
    return (end, fields) if file.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _parse_gzip_member(
    file: BinaryIO, start: int, size: int
) -> tuple[int, dict[str, str]] | None:
    """Return a gzip member's end offset and header fields, or None unless its checksum passes."""
    file.seek(start)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    position = start
    while not decompressor.eof:
        if position >= size:
            return None
        compressed = file.read(min(_READ_CHUNK_BYTES, size - position))
        position = min(position + _READ_CHUNK_BYTES, size)
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if len(head) < _MAX_HEADER_BYTES and _BLANK_LINE not in head:
            head += decompressed
    return position - len(decompressor.unused_data), _parse_header_fields(
        head.partition(_BLANK_LINE)[0]
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    matches = (
        _HEADER_FIELD_PATTERN.findall(header) if header.startswith(_PLAIN_START) else []
    )
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in matches
    }


def _find_marker(file: BinaryIO, marker: bytes, start: int, end: int) -> int:
    """Return the offset of the first ``marker`` at or after ``start``, or ``end`` if not found."""
    for offset in range(start, end, _READ_CHUNK_BYTES):
        file.seek(offset)
        index = file.read(_READ_CHUNK_BYTES + len(marker) - 1).find(marker)
        if index >= 0:
            return min(offset + index, end)
    return end
