"""Streaming jobs that incrementally update the lake and its catalog as rows and files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.catalog.crawler import aligned_lines, kinds_by_root
from marketlake.catalog.database import LakeDatabase
from marketlake.catalog.entries import PartitionEntry, TableEntry
from marketlake.catalog.profile import column_kinds, page_kinds
from marketlake.jobs.publish import quarantine
from marketlake.operators import master
from marketlake.plans.bounds import collect_metadata
from marketlake.plans.latest import latest_per_key
from marketlake.plans.workspace import cached
from marketlake.schemas import BAR_TEXT_SCHEMA
from marketlake.sources import csv_format, storage, task_files
from marketlake.sources.lake_files import Lake, snapshot_pages
from marketlake.sources.partitioned import PartitionedTable, monthly_table
from marketlake.streaming.runner import start_batches

_LINE_ORDER_SCHEMA = "year int, month int, datetime timestamp_ntz, symbol string, run_no int, row_id long"
_ARRIVALS_SCHEMA = (
    "path string, root string, month int, header string, n_rows bigint, written_at timestamp_ntz, "
    "year int"
)


def watch_master_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of master CSV files as they land under ``folder``.

    ``run_no`` comes from the file's ``run_no=N`` folder and defaults to 0. Within a run, rows are
    ordered by file modification time.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(BAR_TEXT_SCHEMA).options(
        **csv_format.READ_OPTIONS, **rate_limit
    )
    reader = reader.options(
        enforceSchema=False, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    run_no = F.regexp_extract("_metadata.file_path", "/run_no=([0-9]+)/", 1).try_cast(
        "int"
    )
    return reader.csv(storage.escape_glob(folder)).select(
        F.unix_micros("_metadata.file_modification_time").alias("row_id"),
        F.coalesce(run_no, F.lit(0)).alias("run_no"),
        "*",
    )


def line_order_table(lake: PartitionedTable) -> PartitionedTable:
    """Return the lake's sidecar table that tracks the source run and line of each merged bar."""
    schema = StructType.fromDDL(_LINE_ORDER_SCHEMA)
    return monthly_table(lake.spark, f"{lake.path}/_line_order/rows", schema, "parquet")


def start_lake_merge(
    lines: DataFrame,
    lake: PartitionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert master CSV rows into the affected monthly partitions of a new or published lake.

    A merged bar is superseded only by a later run or line, so arrival order and replays do not
    affect the result. A bar published outside this stream is replaced by any matching row.
    """
    order_table = line_order_table(lake)
    key_cols = list(master.BAR_KEY)
    version = F.struct(*master.LINE_ORDER)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine(batch, lake.path, f"batch-{batch_id}", need_symbol=True)
        order_table.recover()
        indexed_df = batch.withColumn("line", F.monotonically_increasing_id())
        valid_df = master.get_publishable_lines(indexed_df, need_symbol=True)
        with cached(
            latest_per_key(valid_df, key_cols, [*master.LINE_ORDER, "line"])
        ) as latest_df:
            stored_versions = order_table.read(
                order_table.count_by_partition(latest_df)
            ).select(*key_cols, version.alias("held"))
            should_upsert = F.isnull("held") | (version >= F.col("held"))
            updates = latest_df.join(stored_versions, key_cols, "left").filter(
                should_upsert
            )
            # Write the order table last so a retry after a partial write selects the same updates.
            for table in (lake, order_table):
                table.upsert(updates.select(table.schema.names), key_cols)

    return start_batches(lines, upsert_batch, checkpoint, trigger_interval)


def start_lake_discovery(
    objects: DataFrame,
    database: LakeDatabase,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Register the tables, columns and partitions of new objects without rereading earlier files.

    ``objects`` has ``path``, ``written_at`` and ``body`` columns. A path's content must not change.
    """

    def register_batch(pages: DataFrame, _batch_id: int) -> None:
        _register_arrivals(pages.distinct(), database)

    database.restore()
    return start_batches(
        snapshot_pages(objects), register_batch, checkpoint, trigger_interval
    )


def start_folder_discovery(
    lake: Lake,
    database: LakeDatabase,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Register a folder's new files in the catalog, supporting either layout and any file size.

    Spark's file stream source skips empty files and cannot split large ones, so each trigger
    instead lists the folder on executors and reads only the unprocessed files.
    """

    def register_new_files(_trigger: DataFrame, _batch_id: int) -> None:
        processed_paths = _arrivals_table(database).read().select("path")
        _register_arrivals(
            lake.read(lake.objects().join(processed_paths, "path", "left_anti")),
            database,
        )

    database.restore()
    triggers = lake.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return start_batches(triggers, register_new_files, checkpoint, trigger_interval)


def partition_statistics(database: LakeDatabase) -> DataFrame:
    """Return file, row and distinct header counts and last write time per discovered partition."""
    table_name = F.concat(F.lit(database.prefix), "root")
    statistics = _aggregate_arrivals(_arrivals_table(database).read())
    return statistics.withColumn("root", table_name).withColumnRenamed(
        "root", "table_name"
    )


def _register_arrivals(pages: DataFrame, database: LakeDatabase) -> None:
    """Register new files, marking them processed last so an interrupted registration is retried."""
    arrivals = _arrivals_table(database)
    file_cols = [name for name in arrivals.schema.names if name != "n_rows"]
    with cached(pages):
        files = pages.groupBy(*file_cols).agg(F.sum(F.size("lines")).alias("n_rows"))
        existing_files = arrivals.read(arrivals.count_by_partition(files))
        all_files = existing_files.unionByName(
            files.join(existing_files, "path", "left_anti")
        )
        stats = collect_metadata(_aggregate_arrivals(all_files), "months")
        column_types = kinds_by_root(
            collect_metadata(column_kinds(page_kinds(pages)), "columns")
        )
        roots = {row.root for row in stats}
        existing_entries = database.entries(roots)
        for root in sorted(roots):
            entry = existing_entries[root].with_more_columns(column_types.get(root, {}))
            aligned_table = database.aligned_copy(entry)
            if root in column_types:
                task_files.write_files(_aligned_files(pages, entry), aligned_table.path)
            stats_by_month = {
                (row.year, row.month): row for row in stats if row.root == root
            }
            partitions = {
                month: PartitionEntry(
                    aligned_table.folder_of(month), row.n_files, row.n_rows
                )
                for month, row in stats_by_month.items()
            }
            database.register(
                entry.with_more_months(partitions), existing_entries[root]
            )
        arrivals.append_new(files, ["path"])


def _arrivals_table(database: LakeDatabase) -> PartitionedTable:
    schema = StructType.fromDDL(_ARRIVALS_SCHEMA)
    return PartitionedTable(
        database.spark, f"{database.store}/arrivals", schema, ("year",)
    )


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("root", "year", "month").agg(
        F.count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("header").alias("n_headers"),
        F.max("written_at").alias("last_written_at"),
    )


def _aligned_files(pages: DataFrame, entry: TableEntry) -> DataFrame:
    """Build one schema-aligned file per page, named deterministically so replays overwrite it."""
    file_name = F.format_string(
        "year=%d/month=%d/%s-%d.csv", "year", "month", F.sha2("path", 256), "page"
    )
    header = F.struct(*(F.lit(column.name) for column in entry.columns))
    header, text = (
        F.concat(F.to_csv(record, csv_format.DIALECT), F.lit("\n"))
        for record in (header, "row")
    )
    lines = aligned_lines(pages.withColumn("name", file_name), entry)
    return lines.select("name", header.alias("header"), text.alias("text"))
