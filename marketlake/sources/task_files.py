"""Executor-side file I/O for operations that Spark's readers and writers do not support.

Spark chooses its own output file names, skips empty files, holds a folder's entire listing on the
driver and cannot take input paths from a DataFrame. Tasks use PyArrow to work around these limits.
If PyArrow cannot open the storage, the job fails with a descriptive error.
"""

import re
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marketlake.errors import InvalidInput
from marketlake.plans.bounds import metadata_frame, task_count
from marketlake.sources import storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum supported length, in characters, of a quoted field that contains line breaks.
MAX_SPANNING_FIELD = 1024

_BYTES_PER_TASK = 64 * 2**20
_BYTES_PER_OPEN = 2**15
_BYTES_PER_BATCH = 8 * 2**20
_READ_AHEAD = 2**16
_QUOTE_REACH = 4 * MAX_SPANNING_FIELD + 2
_OPEN_QUOTE = re.compile(rb'(?<![^,\n])"(?:[^"]|"")*+\Z')


def write_files(df: DataFrame, folder: str) -> None:
    """Write one file per ``name`` under ``folder``: its ``header``, then all its ``text`` in order.

    Rows with the same name must be contiguous within one partition. Each file is streamed to a
    hidden temporary file and then renamed, so a failed or retried task exposes no partial output.
    """
    storage.make_folder(df.sparkSession, folder)
    uri = get_pyarrow_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(uri)
        for name, chunks in groupby(
            _iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            target_path = _child_path(base, name)
            parent = target_path.rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for index, (_, header, text) in enumerate(chunks):
                    stream.write(((header if index == 0 else "") + text).encode())
            filesystem.move(temp_path, target_path)
        yield from ()

    write_df = df.select("name", "header", "text").mapInArrow(
        write_partition, "name string"
    )
    write_df.write.format("noop").mode("append").save()


def list_files(
    spark: SparkSession,
    folder: str,
    holds_files: Callable[[str], bool] = lambda path: True,
    is_wanted: Callable[[str], bool] = lambda path: True,
) -> DataFrame:
    """List the relative ``path``, ``size`` and ``written_at`` of non-hidden files under ``folder``.

    Folders matching ``holds_files`` are listed recursively on executors; the driver walks only the
    folders above them. Folders rejected by ``is_wanted`` are pruned without being listed.
    """
    uri = get_pyarrow_uri(spark, folder)
    filesystem, base = open_folder(uri)

    def iter_listing_roots(path: str) -> Iterator[tuple[str, bool]]:
        yield path, holds_files(path)
        if not holds_files(path):
            for entry in _list_visible_entries(filesystem, base, path, recursive=False):
                relative_path = entry.path.removeprefix(f"{base}/")
                if entry.type == fs.FileType.Directory and is_wanted(relative_path):
                    yield from iter_listing_roots(relative_path)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(uri)
        for root in (row for batch in batches for row in batch.to_pylist()):
            files = [
                f for f in _list_visible_entries(filesystem, base, **root) if f.is_file
            ]
            columns = {
                "path": pa.array(
                    [f.path.removeprefix(f"{base}/") for f in files], pa.string()
                ),
                "size": pa.array([f.size for f in files], pa.int64()),
                "written_at": pa.array(
                    [f.mtime_ns // 1000 for f in files], pa.timestamp("us")
                ),
            }
            yield pa.record_batch(columns)

    folders = metadata_frame(
        spark, iter_listing_roots(""), "path string, recursive boolean"
    )
    return folders.mapInArrow(
        list_partition, "path string, size bigint, written_at timestamp_ntz"
    )


def read_blocks(files: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """Read CSV files in blocks, given a materialized listing with ``file`` and ``size`` columns.

    Each row is exploded into one row per ``block``. Its ``body`` holds the header (the file's first
    non-empty line) followed by the complete lines that start in the block. Each block can therefore
    be parsed on its own, so large files are split across tasks. Task count scales with input size.
    """
    spark = files.sparkSession
    uri = get_pyarrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(uri)
        for batch in batches:
            bodies, n_bytes = [], 0
            for end, row in enumerate(
                batch.select(["file", "block"]).to_pylist(), start=1
            ):
                with filesystem.open_input_file(_child_path(base, row["file"])) as file:
                    bodies.append(_block(file, row["block"] * block_bytes, block_bytes))
                n_bytes += len(bodies[-1])
                if n_bytes > _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "body", pa.array(bodies)
                    )
                    bodies, n_bytes = [], 0

    (cost_bytes,) = files.agg(F.sum(F.col("size") + _BYTES_PER_OPEN)).first()
    n_tasks = max(
        (cost_bytes or 0) // _BYTES_PER_TASK, task_count(spark) if cost_bytes else 1
    )
    last_block = F.expr(f"greatest(size - 1, 0) div {block_bytes}")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    schema = StructType([*blocks.schema, StructField("body", BinaryType())])
    bodies = blocks.repartition(n_tasks, "file", "block").mapInArrow(
        read_partition, schema
    )
    return bodies.withColumn("body", F.col("body").cast("string"))


def get_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's URI after checking that it exists and that PyArrow can open it."""
    if not storage.exists(spark, folder):
        raise InvalidInput(f"there is no folder at {folder}")
    uri = storage.to_uri(spark, folder)
    try:
        filesystem, base = open_folder(uri)
        if filesystem.get_file_info(base).type != fs.FileType.Directory:
            raise NotADirectoryError(base)
    except (OSError, pa.ArrowException) as error:
        raise InvalidInput(
            f"this job needs PyArrow to open {uri}, which failed: {error}"
        ) from error
    return uri


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and a path within it."""
    parts = urlsplit(uri)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")


def _block(file: pa.NativeFile, offset: int, length: int) -> bytes:
    start = _find_line_start(file, offset)
    end = _find_line_start(file, offset + length)
    header, pos = b"", 0
    while pos < start and header in (b"", b"\n", b"\r\n"):
        header = file.read_at(_find_line_start(file, pos + 1) - pos, pos)
        pos += len(header)
    return header + file.read_at(end - start, start)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Find the first line start at or after ``offset`` that cannot be inside a quoted field."""
    while 0 < offset < file.size():
        buffer_start = max(offset - 1 - _QUOTE_REACH, 0)
        buffer = file.read_at(offset - 1 + _READ_AHEAD - buffer_start, buffer_start)
        pos = buffer.find(b"\n", offset - 1 - buffer_start)
        while pos >= 0 and _OPEN_QUOTE.search(buffer[max(pos - _QUOTE_REACH, 0) : pos]):
            pos = buffer.find(b"\n", pos + 1)
        if pos >= 0:
            return buffer_start + pos + 1
        offset += _READ_AHEAD
    return min(offset, file.size())


def _child_path(folder: str, name: str) -> str:
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} is not a path inside {folder}")
    return f"{folder}/{name}"


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, str]]:
    """Yield the name, header and concatenated text of each run of same-name rows in a batch."""
    for batch in batches:
        names = pc.run_end_encode(batch["name"])
        start = 0
        for name, end in zip(
            names.values.to_pylist(), names.run_ends.to_pylist(), strict=True
        ):
            text = "".join(batch["text"][start:end].to_pylist())
            yield name, batch["header"][start].as_py(), text
            start = end


def _list_visible_entries(
    filesystem: fs.FileSystem, base: str, path: str, recursive: bool
) -> list[fs.FileInfo]:
    """List entries, skipping names that start with ``_`` or ``.``, which Spark treats as hidden."""
    entries = filesystem.get_file_info(
        fs.FileSelector(f"{base}/{path}".rstrip("/"), False, recursive)
    )
    return [
        e
        for e in entries
        if not any(prefix in e.path[len(base) :] for prefix in ("/_", "/."))
    ]
