"""Link near duplicates within blocks of any size without enumerating all pairs.

Only connected components matter, so a pair is skipped once its texts are known to be connected, and
a task emits at most one edge per text. A large block is split into chunks and takes two passes:

1. Each chunk is linked independently, along with a few anchor texts replicated to all chunks. In a
   large cluster of near duplicates, almost every text ends up connected to the same anchor.
2. The block's largest component is then resolved: its texts need no comparison with each other.
   Each chunk of the remaining texts is compared with every chunk of the block, so no edge is lost.

If many texts remain unresolved, for example when they only share a long passage, the shingles
unique to each text are counted first. This prunes most comparisons, again without losing an edge.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.cluster import PersistFn
from marketlake.llm.minhash import Shingles, SimilarityConfig
from marketlake.llm.words import lengths_to_offsets, iter_slices, spans
from marketlake.plans.bounds import broadcast_if_small, task_count
from marketlake.plans.joins import lookup_join

_ANCHORS = 12

# Up to this many unresolved chunks, exhaustive comparison is cheaper than counting unique shingles.
_FEW_CHUNKS = 4

# When sizing chunks, a longer text is weighted in multiples of this many shingles.
_USUAL_SHINGLES = 2000


def link_blocks(
    members: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    persist: PersistFn,
) -> DataFrame:
    """Return edges that span the connected components of near duplicates within each block.

    ``members`` has ``block`` and ``node``; ``nodes`` has ``node, n_shingles, signature, text``.
    """
    weight = (
        F.greatest(F.col("n_shingles") / _USUAL_SHINGLES, F.lit(1))
        / similarity.chunk_texts
    )
    nodes = nodes.withColumn("weight", weight)
    block_sizes = persist(
        members.join(nodes.select("node", "weight"), "node")
        .groupBy("block")
        .agg(F.count("*").alias("size"), F.ceil(F.sum("weight")).alias("n_chunks"))
        .filter("size > 1")
    )
    labels = persist(
        _link_tiles(_assign_chunks(members, block_sizes), nodes, similarity)
    )
    large_blocks = block_sizes.filter("n_chunks > 1").select("block")
    if not large_blocks.isEmpty():
        large_block_labels = lookup_join(
            labels, broadcast_if_small(large_blocks), "block", "left_semi"
        )
        assignments = _assign_chunk_pairs(
            *_find_unresolved_texts(large_block_labels, nodes, similarity, persist)
        )
        labels = labels.union(persist(_link_tiles(assignments, nodes, similarity)))
    return labels.filter("node != label").select("node", "label")


def _assign_chunks(members: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Assign each text to one chunk of its block, and replicate anchors to every chunk."""
    is_anchor = F.pmod(F.xxhash64("block", "node"), F.col("size")) < _ANCHORS
    n_chunks = F.col("n_chunks")
    chunks = F.when(is_anchor, _index_range(n_chunks)).otherwise(
        F.array(_chunk_id(n_chunks))
    )
    return lookup_join(members, broadcast_if_small(block_sizes), "block").select(
        "block",
        "node",
        F.col("node").alias("label"),
        is_anchor.alias("leads"),
        F.lit(0).alias("side"),
        F.explode(chunks).alias("tile"),
    )


def _find_unresolved_texts(
    labels: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    persist: PersistFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the texts in large blocks that may still match, and their :func:`_chunk_counts`.

    In a ``crowded`` block (many unresolved chunks), a text with too many unique shingles cannot
    match any other. One with half as many is ``passive``: it cannot match another passive text.
    Only texts in crowded blocks are counted, so the count cannot prune matches in other blocks.
    """
    texts = persist(
        labels.groupBy("block", "node", "weight").agg(F.min("label").alias("label"))
    )
    texts = texts.withColumn("passive", F.lit(False))
    chunk_counts = persist(_chunk_counts(texts))
    blocks_to_prune = chunk_counts.select(
        "block", (F.col("n_loose") > _FEW_CHUNKS).alias("crowded")
    )
    blocks_to_prune = blocks_to_prune.filter("crowded")
    if blocks_to_prune.isEmpty():
        return texts, chunk_counts

    texts = lookup_join(texts, broadcast_if_small(blocks_to_prune), "block", "left")
    unique_counts = _count_unique_shingles(
        nodes.join(texts.filter("crowded"), "node", "left_semi"), similarity
    )
    n_shingles = F.col("n_shingles")
    n_unique = F.col("n_own")

    def is_below_threshold(union_size: Column) -> Column:
        low_overlap = (
            100 * (n_shingles - n_unique) < similarity.min_percent * union_size
        )
        return F.coalesce(F.col("crowded") & low_overlap, F.lit(False))

    candidates = texts.join(unique_counts, "node", "left").filter(
        ~is_below_threshold(n_shingles)
    )
    texts = persist(
        candidates.withColumn("passive", is_below_threshold(n_shingles + n_unique))
    )
    return texts, persist(_chunk_counts(texts))


def _count_unique_shingles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the shingles unique to each node as ``n_own``, omitting nodes that have none."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"]):
                shingles = Shingles(texts, similarity.shingle_words)
                _, first_indices, n_texts = np.unique(
                    shingles.ids, return_index=True, return_counts=True
                )
                row_indices = (
                    offset
                    + np.searchsorted(shingles.bounds, first_indices, "right")
                    - 1
                )
                node_columns = {
                    name: batch[name].take(row_indices)
                    for name in ("node", "n_shingles")
                }
                hashes = shingles.hashes()[first_indices].view(np.int64)
                yield pa.record_batch({**node_columns, "shingle": hashes, "n": n_texts})
                offset += len(texts)

    return (
        nodes.select("node", "n_shingles", "text")
        .mapInArrow(count_shingles, "node long, n_shingles long, shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n"), F.min("node"), F.min("n_shingles"))
        .toDF("shingle", "n", "node", "n_shingles")
        .filter("n = 1")
        .groupBy("node", "n_shingles")
        .agg(F.count("*").alias("n_own"))
    )


def _chunk_counts(texts: DataFrame) -> DataFrame:
    """Count the unresolved (``n_loose``) and total (``n_chunks``) chunks of each block.

    ``settled`` is the label of the block's largest component, whose internal comparisons are
    skipped. It is null if skipping comparisons between passive texts saves more work.
    """
    passive_weight = F.sum(F.col("weight") * F.col("passive").cast("int")).alias(
        "passive"
    )
    resolved_weight = F.greatest(F.max("weight"), F.sum("passive"))
    n_unresolved = F.ceil(F.sum("weight") - resolved_weight)
    return (
        texts.groupBy("block", "label")
        .agg(F.sum("weight").alias("weight"), passive_weight)
        .groupBy("block")
        .agg(
            F.when(
                F.max("weight") == resolved_weight, F.max_by("label", "weight")
            ).alias("settled"),
            n_unresolved.alias("n_loose"),
            (n_unresolved + F.ceil(resolved_weight)).alias("n_chunks"),
        )
        .filter("n_loose > 0")
    )


def _assign_chunk_pairs(texts: DataFrame, chunk_counts: DataFrame) -> DataFrame:
    """Assign texts in large blocks to tiles that pair each unresolved chunk with every chunk."""
    is_unresolved = F.coalesce(F.col("label") != F.col("settled"), ~F.col("passive"))
    n_unresolved = F.col("n_loose")
    n_chunks = F.col("n_chunks")
    chunk_id = F.when(is_unresolved, _chunk_id(n_unresolved)).otherwise(
        n_unresolved + _chunk_id(n_chunks - n_unresolved)
    )
    paired_chunks = F.when(is_unresolved, _index_range(n_chunks)).otherwise(
        _index_range(n_unresolved)
    )
    return (
        lookup_join(texts, broadcast_if_small(chunk_counts), "block")
        .select("*", chunk_id.alias("own"), F.explode(paired_chunks).alias("other"))
        .select(
            "block",
            "node",
            "label",
            F.expr("own < other").alias("leads"),
            F.expr("int(sign(own - other))").alias("side"),
            F.expr("least(own, other) * n_chunks + greatest(own, other)").alias("tile"),
        )
    )


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "block"), n_chunks)


def _index_range(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def _link_tiles(
    dealt: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set each row's ``label`` to the first node in its tile that it is known to connect to."""

    def label_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("leads", "descending"), ("node", "ascending")])
        labels = rows["node"].take(_Tile(rows, similarity).classes())
        return rows.select(["block", "node", "weight"]).append_column("label", labels)

    # Collect each text's tile assignments into one row so anchors do not become hot join keys.
    assignments = F.collect_list(
        F.struct("block", "tile", "label", "leads", "side")
    ).alias("places")
    return (
        nodes.join(dealt.groupBy("node").agg(assignments), "node")
        .select("node", "weight", "signature", "text", F.inline("places"))
        .repartition(task_count(nodes.sparkSession), "block", "tile")
        .groupBy("block", "tile")
        .applyInArrow(label_tile, "block long, node long, weight double, label long")
    )


class _Tile:
    """Texts compared within one chunk (``side`` 0) or only across two chunks (-1 and 1)."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self._rows, self._similarity = rows, similarity

    def classes(self) -> np.ndarray:
        """Return, for each row, the lowest row index in its connected component."""
        rows = self._rows
        _, first_indices, inverse = np.unique(rows["label"].to_numpy(), True, True)
        labels = first_indices[inverse]
        side = rows["side"].to_numpy()
        signatures = (
            rows["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        n_left = np.count_nonzero(side < 0)
        for row in range(n_left or np.count_nonzero(side == 0)):
            start = n_left or row + 1
            unconnected = start + np.flatnonzero(labels[start:] != labels[row])
            collisions = np.count_nonzero(
                signatures[unconnected] == signatures[row], axis=1
            )
            candidates = unconnected[collisions >= self._similarity.min_matches]
            if len(candidates):
                labels_to_merge = labels[[row, *self._confirmed(row, candidates)]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        shingles = self._sets
        in_row = np.zeros(len(shingles.ids), bool)
        in_row[shingles.ids[shingles.bounds[row] : shingles.bounds[row + 1]]] = True
        sizes = shingles.sizes[candidates]
        is_shared = in_row[shingles.ids[spans(shingles.bounds[candidates], sizes)]]
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = sizes + shingles.sizes[row] - intersection
        return candidates[100 * intersection >= self._similarity.min_percent * union]

    @cached_property
    def _sets(self) -> Shingles:
        return Shingles(
            self._rows["text"].combine_chunks(), self._similarity.shingle_words
        )
