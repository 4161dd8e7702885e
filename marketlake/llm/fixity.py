"""Audit replicas of a WARC archive with Merkle trees.

The leaves of a file's tree are its records. Each internal node covers a fixed byte range and
hashes, in order, the offsets and digests of the children that start in it; the root covers the
whole file. Because the ranges are fixed, each replica's trees can be built independently, and they
stay aligned even when corruption has destroyed record boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.errors import IncompleteOutput, InvalidInput
from marketlake.llm.cluster import stored
from marketlake.llm.warc import hash_ranges
from marketlake.plans.bounds import broadcast_if_small
from marketlake.sources import storage

# Bytes covered by a node at each level between the leaves and the root.
SPANS = (2**17, 2**24)

_MAX_NAMED_FILES = 1000


@dataclass(frozen=True)
class Trees:
    """The persisted Merkle trees of one replica, with one table per level from leaves to roots."""

    spans: tuple[int, ...]
    levels: tuple[DataFrame, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Trees":
        """Load the trees that :func:`seal` wrote to ``folder``."""
        metadata = storage.RecordLog(spark, f"{folder}/format").last()
        if metadata is None:
            raise IncompleteOutput(f"{folder} holds no finished trees")
        spans = tuple(metadata["spans"])
        paths = (
            storage.escape_glob(f"{folder}/level-{level}")
            for level in range(len(spans) + 2)
        )
        return cls(spans, tuple(map(spark.read.parquet, paths)))


def seal(
    spark: SparkSession, archive: str, folder: str, spans: Sequence[int] = SPANS
) -> Trees:
    """Read every WARC file under ``archive`` once and write its Merkle tree to a new ``folder``.

    The trees are a point-in-time snapshot of the archive, so an audit can compare one replica
    over time as well as several replicas with each other.
    """
    if any(
        child_span < 1 or parent_span % child_span
        for child_span, parent_span in zip(spans, [*spans[1:], 0])
    ):
        raise InvalidInput(
            "each span must be positive and a multiple of the one before it"
        )
    levels = [stored(hash_ranges(spark, archive), f"{folder}/level-0")]
    for span in (*spans, None):
        levels.append(
            stored(
                _build_parent_nodes(levels[-1], span), f"{folder}/level-{len(levels)}"
            )
        )
    storage.RecordLog(spark, f"{folder}/format").append({"spans": list(spans)})
    return Trees(tuple(spans), tuple(levels))


def audit(replicas: Mapping[str, Trees]) -> DataFrame:
    """Compare the roots of named replicas and follow mismatches down to individual records.

    Expected values are chosen by majority vote, with ties going to the first replica listed. Returns
    ``replica``, ``file``, ``status``, ``offset``, ``length``, the expected record's ``record_id``
    and ``url``, and the ``expected`` and ``found`` digests. Every file of every replica is reported:

    - ``intact``, ``missing_file`` or ``unexpected_file``: one row for the whole file;
    - ``corrupt``: one row per record with different bytes at its offset;
    - ``missing``: one row per record with no range starting at its offset, e.g. after truncation;
    - ``unexpected``: one row per range starting where no record should, e.g. after an insertion.

    The archives themselves are not read, and subtrees on which all replicas agree are not compared
    or shuffled. Identical records are distinguished by offset, and empty archives produce no rows.
    """
    if len({trees.spans for trees in replicas.values()}) != 1:
        raise InvalidInput(
            "an audit needs replicas that were sealed with the same spans"
        )
    names, (spans,) = list(replicas), {trees.spans for trees in replicas.values()}

    def union_level(level: int) -> DataFrame:
        replica_dfs = (
            trees.levels[level].withColumn("replica", F.lit(name))
            for name, trees in replicas.items()
        )
        return reduce(DataFrame.unionByName, replica_dfs)

    roots = nodes = stored(_side_by_side(union_level(-1), names))
    # If only a few files differ, push down an IN filter so scans skip the nodes of all other files.
    mismatched_files = [
        row.file for row in roots.filter("differs").take(_MAX_NAMED_FILES + 1)
    ]
    file_filter = (
        F.col("file").isin(mismatched_files)
        if len(mismatched_files) <= _MAX_NAMED_FILES
        else F.lit(True)
    )
    for level, span in reversed(list(enumerate((*spans, None)))):
        mismatched_parents = nodes.filter("differs").select(
            "file", F.col("offset").alias("parent")
        )
        children = (
            union_level(level)
            .filter(file_filter)
            .withColumn("parent", _aligned_offset(span))
        )
        parent_keys = broadcast_if_small(mismatched_parents, F.length("file"))
        children_to_compare = children.join(
            parent_keys, ["file", "parent"], "left_semi"
        )
        nodes = stored(
            _side_by_side(children_to_compare.drop("parent"), names).filter("differs")
        )

    found = F.col("found")
    expected = F.col("expected")
    file_status = (
        F.when(found["digest"] == expected["digest"], "intact")
        .when(found.isNull() & expected.isNotNull(), "missing_file")
        .when(found.isNotNull() & expected.isNull(), "unexpected_file")
    )
    record_status = F.when(found.isNull(), "missing").when(
        expected.isNull(), "unexpected"
    )
    files = (
        _compare_to_majority(roots, names)
        .withColumn("status", file_status)
        .dropna(subset="status")
    )
    records = (
        _compare_to_majority(nodes, names)
        .filter(~found["digest"].eqNullSafe(expected["digest"]))
        .join(files.filter("status != 'intact'"), ["replica", "file"], "left_anti")
        .withColumn("status", record_status.otherwise("corrupt"))
    )
    reference = F.coalesce(expected, found)
    null_string = F.lit(None).cast("string")
    record_report = _format_report(records, reference["record_id"], reference["url"])
    return record_report.union(_format_report(files, null_string, null_string))


def _aligned_offset(span: int | None) -> Column:
    """Round a node's offset down to a multiple of ``span``, or to 0 for the root level."""
    return (
        F.lit(0).cast("long")
        if span is None
        else F.col("offset") - F.col("offset") % span
    )


def _build_parent_nodes(nodes: DataFrame, span: int | None) -> DataFrame:
    children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    lines = F.transform(
        children,
        lambda child: F.concat_ws(
            ":", child["offset"].cast("string"), F.hex(child["digest"])
        ),
    )
    return nodes.groupBy("file", _aligned_offset(span).alias("offset")).agg(
        F.sum("length").alias("length"),
        F.unhex(F.sha2(F.array_join(lines, "\n"), 256)).alias("digest"),
    )


def _side_by_side(nodes: DataFrame, names: list[str]) -> DataFrame:
    """Return one row per node, with each replica's value in ``holds`` and a ``differs`` flag."""
    node = F.struct(
        *[name for name in nodes.columns if name not in ("file", "offset", "replica")]
    )
    by_replica = F.map_from_entries(F.collect_list(F.struct("replica", node))).alias(
        "by_replica"
    )
    replica_values = F.array(*[F.col("by_replica")[name] for name in names]).alias(
        "holds"
    )
    aligned = (
        nodes.groupBy("file", "offset")
        .agg(by_replica)
        .select("file", "offset", replica_values)
    )
    return aligned.withColumn("differs", F.size(F.array_distinct("holds.digest")) > 1)


def _compare_to_majority(nodes: DataFrame, names: list[str]) -> DataFrame:
    """Return the actual (``found``) and majority (``expected``) value per node and replica."""
    digests = F.col("holds.digest")
    votes = F.transform(
        digests,
        lambda digest: F.size(
            F.filter(digests, lambda other: other.eqNullSafe(digest))
        ),
    )
    majority_position = F.array_position(votes, F.array_max(votes)).cast("int")
    exploded = nodes.select(
        "file",
        "offset",
        F.element_at("holds", majority_position).alias("expected"),
        F.posexplode("holds").alias("index", "found"),
    )
    return exploded.withColumn("replica", F.lit(names)[F.col("index")])


def _format_report(df: DataFrame, record_id: Column, url: Column) -> DataFrame:
    return df.select(
        "replica",
        "file",
        "status",
        "offset",
        F.coalesce("expected.length", "found.length").alias("length"),
        record_id.alias("record_id"),
        url.alias("url"),
        F.lower(F.hex("expected.digest")).alias("expected"),
        F.lower(F.hex("found.digest")).alias("found"),
    )
