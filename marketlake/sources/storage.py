"""File system utilities and a small JSON record log, built on the Hadoop FileSystem API."""

import json
import re
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import IncompleteOutput, InvalidInput

_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path (see :func:`qualify_path`) as a percent-encoded URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``, relative to ``folder``.

    Intended for listing folders, not data files.
    """
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def ensure_replaceable(path: str, df: DataFrame) -> None:
    """Raise if ``path`` contains anything other than Spark output, or is an input of ``df``."""
    spark = df.sparkSession
    if not exists(spark, path):
        return
    n_entries, n_outputs = (
        len(_glob_status(spark, path, pattern)) for pattern in ("*", _SPARK_OUTPUT_GLOB)
    )
    if is_file(spark, path) or n_entries != n_outputs:
        raise InvalidInput(
            f"{path} holds files that no job wrote; choose another output folder"
        )
    # Compare the two file lists in the JVM, where they are already in memory.
    existing_df = spark.read.load(escape_glob(path), "binaryFile")
    to_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray
    existing_files, input_files = (
        to_seq(frame._jdf.inputFiles()) for frame in (existing_df, df)
    )
    if input_files.intersect(existing_files).nonEmpty():
        raise InvalidInput(
            f"{path} is also an input of the job; choose another output folder"
        )


class OwnedFolder:
    """A uniquely named folder that can be deleted only by the run that created it."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._system, self._target = _resolve_hadoop_path(spark, self.path)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._target, True)


class RecordLog:
    """A single-writer, append-only log that stores each small JSON record in a numbered file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def append(self, record: dict) -> None:
        """Append a record atomically."""
        seq_no = self._count() + 1
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        write_bytes(self._spark, temp_path, json.dumps(record, indent=1).encode())
        filesystem, source = _resolve_hadoop_path(self._spark, temp_path)
        _, target = _resolve_hadoop_path(self._spark, self._path(seq_no))
        if not filesystem.rename(source, target):
            raise IncompleteOutput(f"could not write record {seq_no} in {self._folder}")

    def all(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self._read(index + 1) for index in range(self._count())]

    def last(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        count = self._count()
        return self._read(count) if count else None

    def _count(self) -> int:
        """Count records by binary search, as a stream's log grows too large to list per batch."""

        def is_missing(seq_no: int) -> bool:
            return not exists(self._spark, self._path(seq_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _path(self, seq_no: int) -> str:
        return f"{self._folder}/{seq_no:010d}.json"

    def _read(self, seq_no: int) -> dict:
        filesystem, hadoop_path = _resolve_hadoop_path(self._spark, self._path(seq_no))
        stream = filesystem.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return filesystem.globStatus(hadoop_path) or []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # PySpark has no file system API, so call Hadoop's through the JVM.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
