"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.llm.bin_plans import BinGroup, plan_bins
from marketlake.llm.cluster import add_group_row_number, stored
from marketlake.llm.documents import sanitized_text
from marketlake.llm.vocabulary import CACHE_BYTES, Vocabulary
from marketlake.llm.words import to_binary_array, lengths_to_offsets, spans
from marketlake.plans.bounds import metadata_frame

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def pack_documents(
    docs: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer: str | None = None,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize, split and pack documents with :func:`split_documents` and :func:`pack_pieces`."""
    return pack_pieces(
        split_documents(docs, capacity, eos_id, tokenizer, memo_bytes), capacity
    )


def split_documents(
    docs: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer: str | None = None,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit). Only a document's first piece can be shorter than
    ``capacity``. Null or empty text produces just the EOS token. Each row is treated as a separate
    document, even with a null or duplicate ID. Other columns are dropped.
    """
    if capacity < 1:
        raise InvalidInput("a sequence must hold at least one token")
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer, memo_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in vocabulary.encode(batches, eos_id):
            yield _build_piece_batch(doc_ids, token_ids, doc_offsets, capacity)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to pieces with columns ``doc_id, piece, length``.

    Pieces of equal length are interchangeable, so the whole corpus is planned from a length
    histogram: dominant bins are fixed and the rest is packed by best fit (see ``bin_plans``). The
    histogram and plan sizes are bounded by ``capacity`` alone. Each piece is then assigned by its
    rank among pieces of the same length, in a single shuffle. Input partitioning only affects how
    pieces with heavily duplicated IDs are ordered among their assigned positions.

    All rows are preserved, and duplicate rows get distinct positions. Pieces whose length is null,
    0 or greater than ``capacity`` are left unassigned. Existing output columns are overwritten.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    nested_df = stored(
        pieces.select(
            valid_length.alias("size"), "doc_id", "piece", F.struct("*").alias("row")
        )
    )
    length_counts = dict(
        nested_df.dropna(subset="size").groupBy("size").count().collect()
    )
    placements = metadata_frame(
        pieces.sparkSession,
        _iter_placements(plan_bins(length_counts, capacity)),
        _PLACEMENTS_SCHEMA,
    )

    ranked_df = add_group_row_number(nested_df, "size", ["doc_id", "piece"], "rank")
    join_condition = F.expr("size = length AND rank >= first_rank AND rank < end_rank")
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div each")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % each * length")
        )
    )
    return (
        ranked_df.join(F.broadcast(placements), join_condition, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_full + 1)
    piece_indices = spans(np.zeros_like(n_full), n_full + 1)
    lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
        }
    )


def _iter_placements(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and start position for each length in each group of identical bins."""
    next_rank, first_sequence = Counter(), 0
    for sizes, n_bins in plan:
        offset = 0
        for length, group in groupby(sizes):
            per_bin = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * per_bin, first_sequence, per_bin, offset
            next_rank[length] += n_bins * per_bin
            offset += per_bin * length
        first_sequence += n_bins
