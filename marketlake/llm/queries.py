"""Predefined queries that run the LLM operators on the full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.classifier import QualityModel, score_documents, train_classifier
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.divergence import fit_profiles, evaluate_documents
from marketlake.llm.minhash import SimilarityConfig
from marketlake.llm.near_duplicates import find_near_duplicates
from marketlake.llm.packing import split_documents, pack_pieces
from marketlake.llm.sharding import assign_shards
from marketlake.llm.token_counts import count_tokens
from marketlake.llm.token_store import write_token_store
from marketlake.plans.workspace import new_scratch_path
from marketlake.sources import storage
from marketlake.sources.tables import table_path

N_SHARDS = 40
MIN_QUALITY_SCORE = 0.3
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
STORE_END_ID = 0


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(storage.escape_glob(table_path(folder, name)))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityModel:
    """Train a quality classifier on ``docs`` and the folder's labels, excluding the holdout set."""
    return train_classifier(
        docs, read_corpus_table(spark, folder, "labels").filter(~_is_holdout())
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it matches a corpus language profile."""
    docs = read_corpus_table(spark, folder, "documents")
    return evaluate_documents(docs.select("doc_id", "text"), fit_profiles(docs)).drop(
        "text"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot for 40 shards, and its shard after resharding to 41."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(docs, N_SHARDS, grown_to=N_SHARDS + 1)
    return sharded_df.select(
        *docs.columns, F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4)).drop(
        "text_key"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a quality classifier, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = score_documents(docs, train_quality_model(spark, docs, folder))
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = split_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length."""
    return count_tokens(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then look up each by key and return its checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    store = write_token_store(docs, new_scratch_path(spark, "tokens"), STORE_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.lookup(docs).select("doc_id", "start", "n_tokens", checksum)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
