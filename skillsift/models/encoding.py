"""Encode arrays of terms as feature vectors."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame

_MAX_VOCAB_SIZE = 2**31 - 1


def fit_full_vocabulary(df: DataFrame, column: str) -> CountVectorizerModel:
    """Fit a ``features`` vectorizer on all terms; Spark's default size limit drops rare ones."""
    return CountVectorizer(
        inputCol=column, outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    ).fit(df)
