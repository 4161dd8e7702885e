"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and its result is materialized in the shared folder
before the next stage starts. The four filter stages preserve the input schema regardless of column
names, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import queries
from marketlake.llm.classifier import drop_low_quality
from marketlake.llm.cluster import stored
from marketlake.llm.decontamination import drop_contaminated
from marketlake.llm.divergence import drop_divergent, fit_profiles
from marketlake.llm.near_duplicates import drop_near_duplicates
from marketlake.llm.packing import pack_documents
from marketlake.plans.workspace import get_shared_folder
from marketlake.sources.storage import OwnedFolder

# Earlier stages fill the executor heaps, leaving less non-heap memory for tokenization.
_CACHE_BYTES = 12 * 2**20


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir`` labels; null text counts as empty."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    return drop_low_quality(docs, model, queries.MIN_QUALITY_SCORE)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or far from every input language's profile."""
    return drop_divergent(docs, fit_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group (80% 5-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    chunks = pack_documents(
        docs, queries.SEQUENCE_TOKENS, queries.SEQUENCE_END_ID, memo_bytes=_CACHE_BYTES
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", apply_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, keeping only the latest output on disk."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = OwnedFolder(spark, get_shared_folder(spark))
        docs = stored(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder is not None:
            previous_folder.discard()
        previous_folder = folder
    return docs
