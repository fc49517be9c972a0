"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but the last preserve
the input schema. Each stage's output is materialized as Parquet in the shared checkpoint directory and read back, so
losing an executor only requires retrying its running tasks.

Every stage returns no rows for empty input. Extra columns pass through regardless of name until packing drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from titlemill.llm import jaccard, language, packing, quality, secret_scan
from titlemill.llm.chunks import vocabulary_path
from titlemill.llm.queries import BYTE_BPE_FILE, END_ID, read_table
from titlemill.sources.scratch import materialize, delete_materialized


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents, then drop null, letterless and unidentifiable texts."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive texts and outliers per language and source, treating null as its own group."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, threshold=0.8)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. No rows are dropped, and null text stays null."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return segments with token ids; null text is just the end token."""
    segments_df = packing.pack_documents(
        docs, vocabulary_path(BYTE_BPE_FILE), END_ID, window=2048
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir), name), docs
        delete_materialized(previous_docs)
    return docs
