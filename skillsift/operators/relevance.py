"""Rank jobs by text relevance to a search phrase using Okapi BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    log,
    size,
)

from skillsift.defaults import PAGE_SIZE
from skillsift.functions.scores import quantise_score
from skillsift.functions.text import words
from skillsift.operators.ordering import top_per_group
from skillsift.workspace import materialise

BM25_K1 = 1.2
BM25_B = 0.75

# Sentinel token appended to every document, so its index rows provide corpus-level statistics.
_ALL_JOBS_KEY = ""


def rank_by_relevance(
    documents: DataFrame, searches: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Rank (``id``, ``text``) documents by BM25 ``score`` and return the top ``k`` per search.

    Documents are read and tokenised once, and term frequencies are kept only for query terms.
    Scores are compared to six decimal places, with ties broken by id.
    """
    query_terms = searches.select(
        "search_id", explode(array_distinct(words("phrase"))).alias("word")
    )
    vocabulary_term = explode(array_append(words("phrase"), _ALL_JOBS_KEY))
    vocabulary = searches.select(vocabulary_term.alias("word"))
    index = materialise(
        documents.withColumn("words", words("text"))
        .withColumn("length", size("words"))
        .withColumn("word", explode(array_append("words", _ALL_JOBS_KEY)))
        .join(vocabulary, "word", "left_semi")
        .groupBy("id", "length", "word")
        .agg(count("*").alias("tf"))
    )

    corpus = index.filter(col("word") == _ALL_JOBS_KEY)
    n_docs = corpus.agg(count("*")).scalar()
    avg_doc_length = corpus.agg(avg("length")).scalar()
    doc_freq = col("count")
    idf = log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = query_terms.join(index.groupBy("word").count(), "word")
    weights = materialise(weights.select("search_id", "word", idf.alias("idf")))

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_doc_length)
    term_score = col("idf") * (BM25_K1 + 1) * col("tf") / (col("tf") + length_norm)
    term_scores = index.join(weights, "word").select(
        "search_id", "id", term_score.alias("gain")
    )
    scores = term_scores.groupBy("search_id", "id").agg(F.sum("gain").alias("score"))
    sort_cols = [quantise_score(col("score")).desc(), asc_nulls_last("id")]
    top_hits = top_per_group(scores, ["search_id"], sort_cols, k, "hit_rank")
    return top_hits.select("search_id", "hit_rank", "id", "score")
