"""Estimate each skill's pay premium, controlling for seniority and other skills."""

import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    stddev_pop,
    stddev_samp,
)

from skillsift.analytics.demand import count_jobs_by_skill
from skillsift.analytics.salaries import filter_jobs_with_salary
from skillsift.defaults import SALARY_CURRENCY
from skillsift.models.encoding import fit_full_vocabulary
from skillsift.operators.taxonomy import Taxonomy
from skillsift.workspace import materialise

# Use the single-pass normal equation solver up to this many features, and L-BFGS beyond that.
MAX_NORMAL_SOLVER_FEATURES = 4096
_MAX_ITERATIONS = 10_000


def estimate_skill_premiums(
    jobs: DataFrame,
    taxonomy: Taxonomy,
    penalty: float = 1.0,
    max_one_pass: int = MAX_NORMAL_SOLVER_FEATURES,
) -> DataFrame:
    """Return each skill's ``pay_factor`` and its number of jobs with a salary in euros.

    This is a ridge regression of log salary on skills and seniority level: it minimises the
    squared errors plus ``penalty`` times the squared weights, with an unpenalised intercept.
    """
    # Skills are lowercase, so the uppercase seniority feature cannot collide with one.
    level = concat_ws("=", lit("LEVEL"), "seniority_level")
    salaries_df = taxonomy.tag(
        filter_jobs_with_salary(jobs).filter(col("currency") == SALARY_CURRENCY)
    )
    features = array_append("skills", level).alias("traits")
    examples_df = materialise(
        salaries_df.select(features, log("salary_max").alias("label"))
    )

    counts_df = count_jobs_by_skill(
        examples_df.select(explode("traits").alias("skill"))
    )
    coefficients_df = counts_df.join(
        _fit_coefficients(examples_df, penalty, max_one_pass), "skill", "left"
    )
    pay_factor = exp("weight").alias("pay_factor")
    return taxonomy.for_every_skill(coefficients_df).select(
        "skill", "n_jobs", pay_factor
    )


def _fit_coefficients(
    examples_df: DataFrame, penalty: float, max_one_pass: int
) -> DataFrame:
    spark = examples_df.sparkSession
    stddev_exprs = stddev_pop("label").alias("normal"), stddev_samp("label").alias(
        "l-bfgs"
    )
    label_stats = examples_df.agg(count("*").alias("n"), *stddev_exprs).first()
    if not label_stats["normal"]:
        return spark.createDataFrame([], "skill STRING, weight DOUBLE")

    encoder = fit_full_vocabulary(examples_df, "traits")
    feature_names = encoder.vocabulary
    solver = "normal" if len(feature_names) <= max_one_pass else "l-bfgs"
    # Spark averages the errors and divides the penalty by the label stddev; this undoes both.
    reg_param = penalty * label_stats[solver] / label_stats["n"]
    ridge = LinearRegression(
        regParam=reg_param, standardization=False, solver=solver, tol=1e-12
    )
    ridge.setMaxIter(_MAX_ITERATIONS)
    weights = ridge.fit(encoder.transform(examples_df)).coefficients.toArray()
    return spark.createDataFrame(pa.table({"skill": feature_names, "weight": weights}))
