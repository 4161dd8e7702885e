"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Two texts collide in a coordinate with probability equal to their Jaccard similarity, so similar
texts are expected to reach a minimum number of collisions. Each distinct text is indexed under all
its (coordinate, value) pairs, and its posting lists are sorted from shortest to longest. Texts that
reach the threshold must share a list in a prefix of that order, so prefix filtering skips the rest:

1. Short lists in the prefix are aggregated into a collision count per pair. A pair remains a
   candidate if the skipped lists could still bring it up to the threshold.
2. A long list in the prefix, e.g. from a large near-duplicate cluster, is never expanded into
   pairs. Its texts form a block, as do the pairs from step 1 that have the same first text.
3. Blocks are split into tiles of bounded size (see ``duplicate_tiles``). Each tile compares full
   signatures, then verifies pairs that meet the threshold with exact Jaccard similarity.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.cluster import PersistFn, configure_python_workers, scratch, stored
from marketlake.llm.documents import filter_by_doc_keys, text_key, sanitized_text
from marketlake.llm.duplicate_tiles import link_blocks
from marketlake.llm.minhash import SimilarityConfig, sketch
from marketlake.llm.words import iter_slices
from marketlake.plans.bounds import broadcast_if_small
from marketlake.plans.graphs import connected_components
from marketlake.plans.joins import lookup_join

# Extend the minimum prefix by this many lists, so a candidate pair needs several collisions in it.
_PREFIX_EXTENSION = 7


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row a ``component_id``: the minimum ``doc_id`` in its connected component.

    Two texts are linked if their shingle sets meet the ``similarity`` threshold. There are no false
    positives, and a pair exactly at the threshold is missed with probability at most
    ``similarity.miss_rate``. Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``
    (whether ``doc_id`` equals ``component_id``) and ``text_key``.

    A null or blank text has no shingles and forms its own component. Each row is matched on its own
    text, even if its id is duplicated. A row with a null id joins a component but never supplies
    its id, and is kept only if all ids in the component are null. Other columns are ignored.
    """
    configure_python_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    with scratch(docs.sparkSession) as persist:
        sketches = persist(_sketch_distinct(texts, similarity))
        prefixes = persist(_select_prefixes(sketches, similarity))
        members = persist(_build_candidate_blocks(prefixes, similarity))
        candidates = persist(_join_texts(sketches, members, texts, persist))
        edges = link_blocks(members, candidates, similarity, persist)
        components = stored(
            _assign_component_ids(sketches, connected_components(edges))
        )

    joined = lookup_join(texts.drop("text"), components, "text_key")
    component_id = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("doc_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "text_key", "kept")
        .count()
    )
    duplicate_keys = stored(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = filter_by_doc_keys(docs, duplicate_keys, "left_anti")
    keys_to_dedupe = duplicate_keys.filter("kept")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    deduplicated = filter_by_doc_keys(docs, keys_to_dedupe, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated)


def _sketch_distinct(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its minimum id, shingle count and signature."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures = zip(
                *(
                    sketch(text_slice, similarity)
                    for text_slice in iter_slices(batch["text"])
                )
            )
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.concat_arrays(sizes)
            )
            yield with_sizes.append_column("signature", pa.concat_arrays(signatures))

    return (
        texts.withColumn("text", sanitized_text())
        .mapInArrow(
            sketch_batches,
            "doc_id long, text_key binary, n_shingles long, signature array<long>",
        )
        .groupBy("text_key")
        .agg(F.min("doc_id"), F.first("n_shingles"), F.first("signature"))
        .toDF("text_key", "doc_id", "n_shingles", "signature")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _select_prefixes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the prefix (``lists``) and shared list count of each node with enough shared lists."""
    postings = sketches.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    shared_lists = (
        postings.groupBy("list")
        .agg(F.count("*").alias("length"), F.min("node").alias("head"))
        .filter("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("length", "list", "head")))
    # Posting lists unique to a node sort first and count toward its prefix length.
    prefix_length = F.size("lists") - similarity.min_matches + 1
    return (
        lookup_join(postings, shared_lists, "list")
        .groupBy("node")
        .agg(sorted_lists.alias("lists"))
        .filter(prefix_length > 0)
        .select(
            "node",
            F.size("lists").alias("n_shared"),
            prefix_length.alias("prefix_length"),
            F.slice("lists", 1, prefix_length + _PREFIX_EXTENSION).alias("lists"),
        )
    )


def _build_candidate_blocks(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(block, node)`` rows such that every pair meeting the threshold shares a block."""
    short_lists = F.filter(
        "lists",
        lambda posting_list: posting_list["length"] <= similarity.max_short_list,
    )
    entry = F.struct(
        "node", (F.col("n_shared") - F.size(short_lists)).alias("n_skipped")
    )
    candidate_pairs = (
        prefixes.select(entry.alias("entry"), short_lists["list"].alias("short"))
        .select("entry", F.explode("short").alias("list"))
        .groupBy("list")
        .agg(F.collect_list("entry").alias("entries"))
        .select(F.explode("entries").alias("one"), "entries")
        .select("one", F.explode("entries").alias("other"))
        .filter("one.node < other.node")
        .groupBy(F.col("one.node").alias("block"), F.col("other.node").alias("partner"))
        .agg(
            F.expr("count(*) + max(greatest(one.n_skipped, other.n_skipped))").alias(
                "at_most"
            )
        )
        .filter(F.col("at_most") >= similarity.min_matches)
    )
    pair_blocks = candidate_pairs.select(
        "block", F.explode(F.array("block", "partner")).alias("node")
    )
    # Key blocks by minimum node so a near-duplicate cluster's many lists collapse into a few blocks.
    long_list_blocks = (
        prefixes.select("node", F.inline(F.slice("lists", 1, F.col("prefix_length"))))
        .filter(F.col("length") > similarity.max_short_list)
        .select(F.col("head").alias("block"), "node")
    )
    return pair_blocks.union(long_list_blocks).distinct()


def _join_texts(
    sketches: DataFrame, members: DataFrame, texts: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return the nodes that belong to a block, with their signatures and texts."""
    candidates = persist(
        sketches.join(broadcast_if_small(members.select("node")), "node", "left_semi")
    )
    candidate_texts = filter_by_doc_keys(
        texts.drop("text_key"), candidates, "left_semi"
    )
    candidate_texts = candidate_texts.select(
        text_key().alias("text_key"), sanitized_text().alias("text")
    )
    joined = candidates.join(candidate_texts.dropDuplicates(["text_key"]), "text_key")
    return joined.select("node", "n_shingles", "signature", "text")


def _assign_component_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Return each distinct text's shingle count and the minimum ``doc_id`` in its component."""
    nodes = sketches.drop("signature").join(components, "node", "left")
    connected_nodes = nodes.dropna(subset="component")
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("doc_id").alias("least_id")
    )
    labeled = lookup_join(connected_nodes, min_ids, "component").select(
        "text_key", "n_shingles", "least_id"
    )
    return labeled.union(
        nodes.filter("component IS NULL").select("text_key", "n_shingles", "doc_id")
    )
