"""On-disk store of raw token IDs with a perfect hash index for constant-time document lookup.

Directory layout::

    payload/   one file of little-endian token IDs per shard, globally sorted by doc_id
    index/     one perfect hash file per key partition (see ``perfect_hash``)
    shards/    Parquet manifest of the payload files and their global token offsets
    parts/     Parquet manifest of the index files
    format/    metadata with the token ID dtype and partition count, written last

Each task attempt writes to a unique file name, and only files listed in the manifests belong to the
store, so failed or duplicate task attempts cannot corrupt it.
"""

import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.errors import IncompleteOutput, InvalidInput
from marketlake.llm import perfect_hash
from marketlake.llm.cluster import configure_python_workers, scratch
from marketlake.llm.documents import sanitized_text
from marketlake.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from marketlake.plans.bounds import broadcast_if_small, task_count
from marketlake.sources import storage
from marketlake.sources.task_files import open_folder

KEYS_PER_PARTITION = 500_000

_ENTRIES_SCHEMA = "doc_id long, shard int, file string, offset long, n_tokens long"
_LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, start long, ids binary"
)

# Reads are coalesced for requested documents that start in the same block of this many tokens.
_IDS_PER_READ = 2**19
_SPARK_HASH_SEED = 42


def write_token_store(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer: str | None = None,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> "TokenStore":
    """Tokenize ``text``, append ``eos_id`` and write the token IDs and their index to ``folder``.

    The folder must not exist. Token IDs use two bytes if the vocabulary allows, otherwise four.
    Null or empty text produces just the EOS token. All rows are written, null keys first. A null
    ``doc_id`` cannot be looked up, and a duplicate resolves to its first row, ordered by text hash.
    Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    if storage.exists(spark, folder):
        raise InvalidInput(f"{folder} exists; a token store needs a new folder")
    vocabulary = Vocabulary.load(spark, tokenizer)
    id_dtype = "<u2" if max(vocabulary.largest_id(), eos_id) < 2**16 else "<u4"
    for name in ("payload", "index"):
        storage.make_folder(spark, f"{folder}/{name}")
    uri = storage.to_uri(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(vocabulary.encode(batches, eos_id), uri, id_dtype)

    def write_index_partition(entries: pa.Table) -> pa.Table:
        return _write_index_partition(entries, uri)

    # Salt with the source partition ID so that even identical rows can be spread across shards.
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    with scratch(spark) as materialize:
        entries = materialize(sorted_df.mapInArrow(write_shard, _ENTRIES_SCHEMA))
        _list_shards(entries).write.parquet(f"{folder}/shards")
        n_partitions = max(-(-entries.count() // keys_per_part), task_count(spark))
        (
            entries.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.min(F.struct("shard", "offset", "n_tokens")).alias("first"))
            .select("doc_id", "first.*", _index_partition_id(n_partitions))
            .groupBy("part")
            .applyInArrow(write_index_partition, "part int, file string")
            .write.parquet(f"{folder}/parts")
        )
    metadata = {"id_type": id_dtype, "n_parts": n_partitions, "end_id": eos_id}
    metadata["tokenizer_sha256"] = vocabulary.digest
    storage.RecordLog(spark, f"{folder}/format").append(metadata)
    return TokenStore(spark, folder)


class TokenStore:
    """Key-based reader for a completed store written by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = storage.RecordLog(spark, f"{folder}/format").last()
        if metadata is None:
            raise IncompleteOutput(f"{folder} holds no finished token store")
        configure_python_workers(spark)
        self._id_type = np.dtype(metadata["id_type"])
        self._n_parts = metadata["n_parts"]
        self._uri = storage.to_uri(spark, folder)
        self._parts = spark.read.parquet(storage.escape_glob(f"{folder}/parts"))
        self.shards = spark.read.parquet(storage.escape_glob(f"{folder}/shards"))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in ``keys`` using the index and read its tokens.

        Returns one row per key with ``shard``, ``offset`` (token offset in the shard),
        ``n_tokens``, ``start`` (token offset in the store) and ``ids`` (little-endian 32-bit).
        These columns are null for null or unknown keys.
        """
        uri, id_dtype = self._uri, self._id_type
        locations = (
            keys.select(F.col("doc_id").cast("long"))
            .distinct()
            .select("doc_id", _index_partition_id(self._n_parts))
            .repartition("part")
            .join(broadcast_if_small(self._parts, F.length("file")), "part", "left")
            .sortWithinPartitions("part")
            .mapInArrow(
                lambda batches: _lookup_locations(batches, uri), _LOCATIONS_SCHEMA
            )
        )
        shards = broadcast_if_small(self.shards.drop("n_tokens"), F.length("file"))
        # These rows are small but trigger large reads, so their partitions must not be coalesced.
        return (
            locations.join(shards, "shard", "left")
            .withColumn("start", F.col("start") + F.col("offset"))
            .withColumn("stretch", F.expr(f"offset div {_IDS_PER_READ}"))
            .repartition(
                task_count(keys.sparkSession), "shard", F.coalesce("stretch", "doc_id")
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                lambda batches: _read(batches, uri, id_dtype), _DOCUMENTS_SCHEMA
            )
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or ``None``, using a few small reads and no Spark job."""
        index_files, payload_files = self._files
        key_hash = xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        file_name = index_files.get((key_hash >> 1) % self._n_parts)
        if file_name is None:
            return None
        fs, base_path = open_folder(self._uri)
        with fs.open_input_file(f"{base_path}/{file_name}") as file:
            fetch = perfect_hash.from_file(file)
            (found,), (record,) = perfect_hash.find(fetch, np.array([doc_id]))
        if not found:
            return None
        with fs.open_input_file(
            f"{base_path}/{payload_files[record['shard']]}"
        ) as file:
            return _read_ids(
                file, self._id_type, int(record["offset"]), int(record["length"])
            )

    @cached_property
    def _files(self) -> tuple[dict[int, str], dict[int, str]]:
        return dict(self._parts.collect()), dict(
            self.shards.select("shard", "file").collect()
        )


def _index_partition_id(n_partitions: int) -> Column:
    return (
        (F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % n_partitions)
        .cast("int")
        .alias("part")
    )


def _list_shards(entries: DataFrame) -> DataFrame:
    """Return one row per payload file (one per task) with its token count and global offset."""
    shard_sizes = entries.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shard_sizes.withColumn("start", running_total - F.col("n_tokens"))


def _write_shard(
    encoded_batches: Iterator[tuple], uri: str, id_dtype: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(encoded_batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    file_name = f"payload/{shard:07d}-{uuid.uuid4().hex}.bin"
    fs, base_path = open_folder(uri)
    with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
        for doc_ids, token_ids, doc_offsets in chain([first_batch], encoded_batches):
            stream.write(token_ids.astype(id_dtype).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": np.full(len(doc_ids), shard, np.int32),
                    "file": pa.repeat(file_name, len(doc_ids)),
                    "offset": tokens_written + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
            )
            tokens_written += len(token_ids)


def _write_index_partition(entries: pa.Table, uri: str) -> pa.Table:
    records = np.zeros(len(entries), perfect_hash.RECORD_DTYPE)
    records["fingerprint"] = perfect_hash.fingerprints(entries["doc_id"].to_numpy())
    for field, column in (
        ("shard", "shard"),
        ("offset", "offset"),
        ("length", "n_tokens"),
    ):
        records[field] = entries[column].to_numpy()
    file_name = f"index/{entries['part'][0].as_py():07d}-{uuid.uuid4().hex}.mph"
    fs, base_path = open_folder(uri)
    with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
        stream.write(perfect_hash.build_index(records))
    return pa.table({"part": entries["part"][:1], "file": [file_name]})


def _lookup_locations(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_folder(uri)
    for file_name, file_batches in groupby(
        _split_batches_by_key(batches, "part"),
        key=lambda batch: batch["file"][0].as_py(),
    ):
        index_bytes = perfect_hash.build_index(np.zeros(0, perfect_hash.RECORD_DTYPE))
        if file_name is not None:
            with fs.open_input_file(f"{base_path}/{file_name}") as file:
                index_bytes = file.read()
        for keys in (batch["doc_id"] for batch in file_batches):
            fetch = perfect_hash.from_bytes(index_bytes)
            found, records = perfect_hash.find(fetch, keys.fill_null(0).to_numpy())
            is_missing = ~found | keys.is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": keys,
                    "shard": pa.array(
                        records["shard"].astype(np.int32), mask=is_missing
                    ),
                    "offset": pa.array(
                        records["offset"].astype(np.int64), mask=is_missing
                    ),
                    "n_tokens": pa.array(
                        records["length"].astype(np.int64), mask=is_missing
                    ),
                }
            )


def _read(
    batches: Iterator[pa.RecordBatch], uri: str, id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_folder(uri)
    for batch in _split_batches_by_key(batches, "shard", "stretch"):
        token_ids = [None] * len(batch)
        if batch["file"][0].is_valid:
            base_offset = batch["offset"][0].as_py()
            starts = batch["offset"].to_numpy() - base_offset
            ends = starts + batch["n_tokens"].to_numpy()
            with fs.open_input_file(f"{base_path}/{batch['file'][0].as_py()}") as file:
                block = _read_ids(file, id_dtype, base_offset, int(ends[-1]))
            token_ids = [
                block[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ]
        locations = batch.select(["doc_id", "shard", "offset", "n_tokens", "start"])
        yield locations.append_column("ids", pa.array(token_ids, pa.binary()))


def _read_ids(
    file: pa.NativeFile, id_dtype: np.dtype, offset: int, n_tokens: int
) -> np.ndarray:
    content = file.read_at(n_tokens * id_dtype.itemsize, offset * id_dtype.itemsize)
    if len(content) < n_tokens * id_dtype.itemsize:
        raise IncompleteOutput("a payload file is shorter than the index says")
    return np.frombuffer(content, id_dtype).astype(TOKEN_ID_DTYPE)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of consecutive rows that share the same integer key values."""
    for batch in filter(len, batches):
        key_values = np.stack(
            [batch[name].fill_null(-1).to_numpy() for name in key_cols]
        )
        starts = np.flatnonzero(np.diff(key_values).any(axis=0)) + 1
        for start, end in zip([0, *starts], [*starts, len(batch)], strict=True):
            yield batch[start:end]
