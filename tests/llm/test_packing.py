from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.bin_plans import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from marketlake.llm.packing import assemble_sequences, pack_documents, pack_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_prose,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows, table

CAPACITY = 30


@cache
def fewest_bins(items: tuple[int, ...]) -> int:
    """Return the optimal bin count by trying every subset that can share the first item's bin."""
    if not items:
        return 0
    first, rest = items[0], items[1:]
    return 1 + min(
        fewest_bins(tuple(size for i, size in enumerate(rest) if i not in subset))
        for n in range(len(rest) + 1)
        for subset in combinations(range(len(rest)), n)
        if first + sum(rest[i] for i in subset) <= CAPACITY
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(5, 18) | st.integers(1, CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_by_dominance(Counter(items), CAPACITY)
    assert all(sum(sizes) <= CAPACITY for sizes, _ in fixed_bins)
    assert sum((Counter(sizes * n) for sizes, n in fixed_bins), remaining) == Counter(
        items
    )
    n_fixed = sum(n for _, n in fixed_bins)
    assert n_fixed + fewest_bins(tuple(remaining.elements())) == fewest_bins(
        tuple(sorted(items))
    )


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed_bins, remaining = reduce_by_dominance(
        {30: 10**12, 22: 3, 8: 4, 12: 1, 9: 1}, CAPACITY
    )
    assert (
        fixed_bins
        == [BinGroup((30,), 10**12), BinGroup((22, 8), 3), BinGroup((12, 9, 8), 1)]
        and not remaining
    )
    assert reduce_by_dominance({3: 50}, CAPACITY) == ([], {3: 50})
    assert plan_bins({3: 50}, CAPACITY) == [BinGroup((3,) * 10, 5)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=200))
def test_best_fit_on_histogram_matches_per_item_best_fit(items):
    loads = []
    for size in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    plan = best_fit_decreasing(Counter(items), CAPACITY)
    assert sorted(sum(sizes) for sizes, n in plan for _ in range(n)) == sorted(loads)


def test_sequences_contain_every_token_once_without_gaps(spark):
    capacity = 128
    boundary_texts = [
        " the" * (capacity - 1),
        " the" * (2 * capacity - 1),
        " the" * capacity,
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *(generate_prose(i, i % 70) for i in range(300)),
            ]
        )
    )
    packed_df = pack_documents(documents(spark, rows), capacity, 2)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    pieces_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        token_ids = unpack_token_ids(sequences[row.sequence_id].ids)[
            row.offset : row.offset + row.length
        ]
        assert (row.piece, row.start) == (
            len(pieces_by_doc[row.doc_id]),
            sum(map(len, pieces_by_doc[row.doc_id])),
        )
        assert row.piece == 0 or row.length == capacity
        pieces_by_doc[row.doc_id].append(token_ids)
    expected = {doc_id: [*library_ids(text), 2] for doc_id, text in rows}
    assert {
        doc_id: sum(pieces, []) for doc_id, pieces in pieces_by_doc.items()
    } == expected

    lengths = [len(unpack_token_ids(row.ids)) for row in sequences.values()]
    assert max(lengths) == capacity and sum(lengths) == sum(map(len, expected.values()))
    assert len(lengths) <= 1.02 * sum(lengths) / capacity


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 30 + 1) AS length"
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, CAPACITY)) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(7), CAPACITY)
    )


def test_heavily_duplicated_pieces_get_unique_positions(spark, long_series):
    pieces_df = spark.range(600).selectExpr(
        "if(id < 400, 0, id) AS doc_id", "0 piece", "10 length"
    )
    positions = collect_sorted_rows(
        pack_pieces(pieces_df, CAPACITY), "sequence_id", "offset"
    )
    assert positions == [
        (sequence_id, offset) for sequence_id in range(200) for offset in (0, 10, 20)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    packed_docs_df = pack_documents(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")]), CAPACITY, 2
    )
    assert collect_sorted_rows(packed_docs_df, "sequence_id", "offset") == [
        (0, offset) for offset in accumulate([0, 2, 2])
    ]
    assert pack_documents(documents(spark, []), CAPACITY, 2).collect() == []

    pieces_df = table(
        spark,
        "doc_id long, piece int, length int",
        [(1, 0, length) for length in (None, 0, 5, 31)],
    )
    packed_pieces_df = pack_pieces(
        pieces_df.withColumns({"offset": F.lit("old"), "rank": F.lit("own")}), CAPACITY
    )
    assert collect_sorted_rows(packed_pieces_df, "length", "offset", "rank") == [
        (None, None, "own"),
        (0, None, "own"),
        (5, 0, "own"),
        (31, None, "own"),
    ]
