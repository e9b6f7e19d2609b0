"""Helpers for comparing floating-point scores."""

from pyspark.sql import Column
from pyspark.sql.functions import rint


def quantise_score(score: Column) -> Column:
    """Quantise a score to six decimals for ranking, so summation order cannot break a tie.

    The result sorts like ``round(score, 6)``, which is far slower because it converts to decimal.
    """
    return rint(score * 1e6)
