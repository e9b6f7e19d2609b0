"""Topic modelling of job descriptions with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    unwrap_udt,
    xxhash64,
)

from skillsift.models.lda import fit_topics, infer_topic_distributions
from skillsift.workspace import materialise, repartition_for_parallelism

_LANGUAGES = ("english", "dutch")
# Numerals, quantifiers and modal verbs missing from Spark's English stop word list.
_EXTRA_STOP_WORDS = """
    one two three four five six seven eight nine ten every everyone everything many much several
    another others also may might must shall within without
""".split()
_HTML_ENTITY_PATTERN = r"&#?[A-Za-z0-9]+;"
_NUM_HASH_FEATURES = 1 << 16
_WORDS_PER_TOPIC = 8
_PASSES = 12
# Normalise every description to this word count so very long ones do not dominate the topics.
_WORDS_PER_JOB = 50.0
# Most hash buckets are empty, so the prior count per bucket must be small.
_WORD_PRIOR = 0.002


def extract_description_topics(
    jobs: DataFrame, n_topics: int = 8, seed: int = 1
) -> DataFrame:
    """Return one row per job and topic, with the topic's ``weight`` and top words.

    Every training pass uses all jobs and all words except stop words; feature hashing keeps the
    model size fixed. A job's weights sum to 1, and are uniform if its description has no words.
    """
    tokenised = materialise(
        repartition_for_parallelism(
            jobs.select("id", _content_words().alias("words")), xxhash64("id")
        )
    )
    if tokenised.filter(size("words") > 0).isEmpty():
        topic_names = [""] * n_topics
        distributions = tokenised.withColumn(
            "mix", array_repeat(lit(1 / n_topics), n_topics)
        )
    else:
        encoder = HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        hashed = encoder.transform(tokenised)
        documents = materialise(_normalise_document_lengths(hashed))
        # maxIter=0 gives the seeded random initialisation; the one row only sets the feature count.
        initial_topics = (
            LDA(k=n_topics, maxIter=0, seed=seed)
            .fit(hashed.limit(1))
            .topicsMatrix()
            .toArray()
        )
        topics = fit_topics(
            documents, np.ascontiguousarray(initial_topics), _PASSES, _WORD_PRIOR
        )
        topic_names = _build_topic_names(topics, tokenised, encoder)
        distributions = infer_topic_distributions(documents, topics)

    job_topics = distributions.select(
        "id", posexplode("mix").alias("topic_no", "weight")
    )
    topic_words = get(lit(topic_names), "topic_no").alias("topic_words")
    return job_topics.select("id", "topic_no", "weight", topic_words)


def _content_words() -> Column:
    text = lower(
        regexp_replace(coalesce("description", lit("")), _HTML_ENTITY_PATTERN, " ")
    )
    default_stop_words = map(StopWordsRemover.loadDefaultStopWords, _LANGUAGES)
    stop_words = set(_EXTRA_STOP_WORDS).union(*default_stop_words)
    words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
    return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))


def _normalise_document_lengths(hashed: DataFrame) -> DataFrame:
    vector = unwrap_udt("features")
    counts = transform(
        vector["values"], lambda count: count / size("words") * _WORDS_PER_JOB
    )
    return hashed.select("id", vector["indices"].alias("slots"), counts.alias("counts"))


def _build_topic_names(
    counts: np.ndarray, tokenised: DataFrame, encoder: HashingTF
) -> list[str]:
    """Label each topic with the most frequent word in each of its most distinctive hash buckets.

    Weighting by lift keeps boilerplate shared by all topics out of the labels.
    """
    lift = (
        counts / counts.sum(axis=0) / (counts.sum(axis=1, keepdims=True) / counts.sum())
    )
    top_slots = (-counts * np.log(lift)).argsort(axis=0)[:_WORDS_PER_TOPIC].T
    # Materialise, or Spark would push the filter below the count and hash every word occurrence.
    word_counts = materialise(
        tokenised.select(explode("words").alias("word")).groupBy("word").count()
    )
    hashed = encoder.transform(word_counts.withColumn("words", array("word")))
    word_slots = hashed.withColumn("slot", unwrap_udt("features")["indices"][0])
    by_slot = word_slots.filter(col("slot").isin(top_slots.ravel().tolist())).groupBy(
        "slot"
    )
    words = dict(by_slot.agg(max_by("word", struct("count", "word"))).collect())
    return [
        ", ".join(words[slot] for slot in topic if slot in words) for topic in top_slots
    ]
