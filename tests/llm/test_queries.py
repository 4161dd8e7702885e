"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import queries, queries_sql
from marketlake.llm.cluster import stored
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, library_ids
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )


def compute_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_overlap"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_token_queries_match_tokenizer_library(spark, sample_dir, texts):
    ids_by_doc = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected_counts)

    offsets = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    expected_stored = [
        (
            doc_id,
            offset,
            len(ids_by_doc[doc_id]) + 1,
            compute_checksum([*ids_by_doc[doc_id], 0]),
        )
        for doc_id, offset in zip(ids_by_doc, offsets)
    ]
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected_stored)

    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for piece in pieces:
        assert piece.ids_crc32 == compute_checksum(
            [*ids_by_doc[piece.doc_id], 2][piece.start : piece.start + piece.length]
        )


def test_document_shards_report_size_and_checksum(spark, sample_dir, texts):
    shards_df = queries.document_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32"), expected)
    assert set(collect_sorted_rows(shards_df, "law", "shard")) == {
        ("key", shard) for shard in range(40)
    }


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_rows = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        > 0.95
    )

    evaluated_rows = (
        queries.quality_rules(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert (
        np.mean(
            [row.kept == row.quality for row in evaluated_rows if not row.base_failed]
        )
        > 0.98
    )


def test_each_stage_drops_its_injected_bad_row_and_keeps_clean_rows(spark, sample_dir):
    docs_df, labels_df, benchmark_df = (
        queries.read_corpus_table(spark, sample_dir, table_name)
        for table_name in ("documents", "labels", "benchmark")
    )
    high_quality_df = docs_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "lang = 'en' AND n_chars > 2000"
    )
    first_text, second_text = (
        " ".join(row.text.split()[::-1])
        for row in high_quality_df.orderBy("doc_id").take(2)
    )
    # Synthetic rows: one for each stage to drop, and one that passes every stage.
    injected_texts = {
        -1: " ".join(f"{word}###" for word in first_text.split()),
        -2: " ".join(first_text.split()[:45]),
        -3: f"{first_text} the end",
        -4: f"{second_text} {benchmark_df.first().text}",
        -5: first_text,
    }
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    injected_df = spark.createDataFrame(
        [*injected_texts.items(), (-5, first_text), *edge_case_rows],
        "doc_id long, text string",
    )
    docs_df = docs_df.unionByName(injected_df, allowMissingColumns=True)
    docs_df = docs_df.withColumns(
        {name: F.lit(1) for name in (*CONFLICTING_COLUMN_NAMES, "score", "kept")}
    )

    input_columns = docs_df.columns
    for dropped_id, (_, stage) in zip(injected_texts, corpus_pipeline.STAGES[:-1]):
        docs_df = stored(stage(spark, docs_df, sample_dir))
        assert docs_df.columns == input_columns
        assert set(collect_sorted_rows(docs_df.filter("doc_id < 0"), "doc_id")) == set(
            zip(range(-5, dropped_id))
        )
    pieces_df = corpus_pipeline.pack(spark, docs_df, sample_dir).filter("piece = 0")
    assert collect_sorted_rows(pieces_df, "doc_id") == sorted(
        set(collect_sorted_rows(docs_df, "doc_id"))
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
