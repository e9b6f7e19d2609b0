"""Built-in reports over a corpus directory: ``plan(spark, data_dir) -> DataFrame``.

Each plan runs one operator over a whole table and summarises its large outputs as counts and
digests, which are enough to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from skillsift.llm import (
    bpe,
    embedding_dedup,
    packing,
    pii,
    quality,
    simhash,
    suffix_dedup,
)
from skillsift.llm.pii_patterns import PATTERN_KINDS
from skillsift.llm.runtime import text_or_empty
from skillsift.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table of a corpus."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_holdout() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return fold.eqNullSafe(0)


def train_corpus_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality model on ``docs`` using the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_holdout()))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(_read_documents(spark, data_dir))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return build_packing_report(_read_documents(spark, data_dir)).drop("ids")


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each chunk with its token ``ids`` and their checksum."""
    chunks = packing.pack_documents(
        docs, packing=packing.PackingConfig(window=CONTEXT_TOKENS)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return suffix_dedup.find_duplicate_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_simhash_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, flagging holdout documents for model evaluation."""
    docs = _read_documents(spark, data_dir)
    return quality.score_quality(
        docs, train_corpus_quality_model(docs, data_dir)
    ).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links and cluster, and whether deduplication keeps it."""
    return embedding_dedup.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans."""
    docs = _read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.find_pii(docs, pii.fit_pii_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
