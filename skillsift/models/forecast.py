"""Forecast weekly demand for each skill by extrapolating its recent trend."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)

from skillsift.defaults import LOOK_BACK_DAYS
from skillsift.operators.taxonomy import Taxonomy


def forecast_demand(
    jobs: DataFrame,
    taxonomy: Taxonomy,
    as_of: date,
    look_back: int = LOOK_BACK_DAYS,
    n_ahead: int = 4,
) -> DataFrame:
    """Forecast the number of new postings per skill for each of the next ``n_ahead`` weeks.

    The forecast is a least-squares line fitted to the complete weeks in the look-back window,
    clipped at 0. Centring the week index reduces the fit to two sums per skill, and weeks without
    jobs count as zero without needing a row.
    """
    start_date = as_of - timedelta(days=look_back)
    first_monday = start_date + timedelta(days=-start_date.weekday() % 7)
    n_weeks = ((as_of - first_monday).days + 1) // 7
    if n_weeks < 2:
        raise ValueError(
            "A trend needs a look-back that holds at least two whole weeks"
        )
    mean_week = (n_weeks - 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(n_weeks))

    week = floor(datediff("posted_date", lit(first_monday)) / 7)
    history_df = taxonomy.explode(
        jobs.withColumn("week", week).filter(week.between(0, n_weeks - 1))
    )
    sums_df = history_df.groupBy("skill").agg(
        count("*").alias("n_history_jobs"),
        F.sum(col("week") - mean_week).alias("moment"),
    )
    forecast_week = explode(sequence(lit(n_weeks), lit(n_weeks + n_ahead - 1)))
    trend = col("n_history_jobs") / n_weeks + col("moment") / sum_of_squares * (
        col("week") - mean_week
    )
    forecast_df = taxonomy.for_every_skill(sums_df).withColumn("week", forecast_week)
    return forecast_df.select(
        "skill",
        date_add(lit(first_monday), col("week") * 7).alias("week_start"),
        greatest(trend, lit(0.0)).alias("forecast_jobs"),
        "n_history_jobs",
    )
