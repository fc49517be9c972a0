"""Named queries: functions of ``(spark, data_dir)`` that apply one operator to a full table in a corpus directory.

Texts and token ids are reduced to digests, so that two runs or two copies of a corpus can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from titlemill.llm import (
    embeddings,
    jaccard,
    language,
    packing,
    pieces,
    quality,
    secret_scan,
    sharding,
    urls,
)
from titlemill.llm.chunks import vocabulary_path
from titlemill.sources.datasets import dataset_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 1
URL_RULES = [
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    packed_df = packing.pack_documents(
        docs, vocabulary_path(BYTE_BPE_FILE), END_ID, window=2048
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds; the other fold is ``held_out``.

    Documents with a null id belong to no fold, so they are neither used for training nor marked as held out.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs.filter(fold != 0))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, the matches' digest, and all ``spans``, including the lexer's."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_findings(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors with cosine similarity >= 0.93, its cluster and keep flag."""
    return embeddings.cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts. Null text counts as empty."""
    text = coalesce("text", lit(""))
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(sizes_df, 16, group="text_hash", size="size")
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def shingle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        jaccard.SimilarityConfig(words=3, threshold=0.9),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its results for the fixed rules and the language/source outlier check."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))
