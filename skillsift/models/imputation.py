"""Impute missing salary, seniority and job category in job postings.

Models are evaluated on a time-based split to match how they are used: labelled jobs posted on or
after a cutoff are ``test``, the other labelled jobs are ``train``, and the rest are ``unlabelled``.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log10,
    lower,
    percentile_approx,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from skillsift.defaults import SALARY_CURRENCY
from skillsift.functions.text import normalize_name, folded_set, words
from skillsift.operators.ordering import top_per_group
from skillsift.workspace import materialise

log = logging.getLogger(__name__)

# Salaries further than this factor from the median are outliers: monthly figures or typos.
_PLAUSIBLE_FACTOR = 3.0
_NUM_HASH_FEATURES = 1 << 16

# Additive smoothing for naive Bayes, and the vocabulary size reserved for unseen tokens.
_SMOOTHING = 0.1
_UNSEEN_TOKENS = 1 << 16
# Sum log probabilities as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 1e6

# The title and required years of experience predict seniority better than other description words.
_EXPERIENCE_YEARS_PATTERN = r"[0-9]{1,2}\+? (?:year|jaar)"
_TITLE_WEIGHT = 4


@dataclass(frozen=True)
class ImputationResult:
    """Predictions for all jobs, with test scores for the model and a constant baseline."""

    predictions: DataFrame
    score: float | None
    baseline: float | None


def impute_salaries(jobs: DataFrame, cutoff: date) -> ImputationResult:
    """Estimate each job's annual salary in euros. The score is the median absolute error.

    The model is a ridge regression of log salary on role, seniority, location and tools. All
    features are included, however rare; feature hashing keeps the model size fixed.
    """
    salary = col("salary_max")
    label = when((col("salary_currency") == SALARY_CURRENCY) & (salary > 0), salary)
    examples_df = _build_examples(jobs, label, _salary_features(), cutoff)
    train_df = examples_df.filter(col("split") == "train")
    median = train_df.agg(percentile_approx("label", 0.5)).first()[0]
    if median is None:
        return _build_null_imputation(examples_df, "predicted_salary", "double")

    low = median / _PLAUSIBLE_FACTOR
    high = median * _PLAUSIBLE_FACTOR
    inliers_df = train_df.filter(col("label").between(low, high)).withColumn(
        "target", F.log("label")
    )
    encoder = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    regression = LinearRegression(
        labelCol="target",
        solver="l-bfgs",
        standardization=False,
        regParam=1 / inliers_df.count(),
    )
    model = regression.fit(encoder.transform(inliers_df))
    estimate = exp(
        greatest(least("prediction", lit(math.log(high))), lit(math.log(low)))
    )
    scored_df = model.transform(encoder.transform(examples_df)).withColumn(
        "predicted_salary", estimate
    )

    def median_absolute_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction - col("label")), 0.5)

    return _evaluate_predictions(
        scored_df,
        "predicted_salary",
        median,
        median_absolute_error,
        "Median salary error",
    )


def impute_seniority(jobs: DataFrame, cutoff: date) -> ImputationResult:
    """Predict ``seniority_level`` from title and description. The score is the accuracy."""
    title_tokens = _add_prefix("title", words("title"))
    experience = regexp_extract_all(
        lower("description"), lit(_EXPERIENCE_YEARS_PATTERN), 0
    )
    seniority_tokens = concat(
        title_tokens, array_distinct(coalesce(experience, array()))
    )
    weighted_tokens = flatten(array_repeat(seniority_tokens, _TITLE_WEIGHT))
    tokens = concat(weighted_tokens, array_distinct(words("description")))
    return _classify(jobs, "seniority_level", tokens, cutoff)


def impute_job_category(jobs: DataFrame, cutoff: date) -> ImputationResult:
    """Predict ``job_category`` from the listed tools. The score is the accuracy."""
    return _classify(jobs, "job_category", folded_set("technical_tools"), cutoff)


def _classify(
    jobs: DataFrame, label_col: str, tokens: Column, cutoff: date
) -> ImputationResult:
    examples_df = _build_examples(jobs, col(label_col), tokens, cutoff)
    examples_df = examples_df.withColumn("input", xxhash64("tokens"))
    train_df = examples_df.filter(col("split") == "train")
    count_exprs = count("*").alias("n_jobs"), F.sum(size("tokens")).alias("n_tokens")
    class_counts_df = materialise(train_df.groupBy("label").agg(*count_exprs))
    majority_class = class_counts_df.orderBy(desc("n_jobs"), "label").first()
    if majority_class is None:
        return _build_null_imputation(examples_df, "predicted", "string")

    predictions_df = materialise(
        _predict_naive_bayes(train_df, class_counts_df, examples_df)
    )
    scored_df = examples_df.join(predictions_df, "input", "left").fillna(
        {"predicted": majority_class.label}
    )

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("label")).cast("int"))

    return _evaluate_predictions(
        scored_df,
        "predicted",
        majority_class.label,
        accuracy,
        f"Accuracy of {label_col}",
    )


def _predict_naive_bayes(
    train_df: DataFrame, class_counts_df: DataFrame, examples_df: DataFrame
) -> DataFrame:
    """Return the ``predicted`` label for each distinct ``input``.

    Only labels seen with at least one of the input's tokens are considered. The model is a table
    of counts by token and label, so it scales to any number of either.
    """

    def fixed_point_log(ratio: Column) -> Column:
        return (F.log(ratio) * _FIXED_POINT_SCALE).cast("long")

    grouped = train_df.select("label", explode("tokens").alias("token")).groupBy(
        "token", "label"
    )
    weights_df = materialise(
        grouped.agg(fixed_point_log(1 + count("*") / _SMOOTHING).alias("weight"))
    )
    vocab_size = weights_df.select("token").distinct().count() + _UNSEEN_TOKENS

    inputs_df = (
        examples_df.select("input", "tokens")
        .distinct()
        .withColumn("size", size("tokens"))
    )
    tokens_df = inputs_df.select("input", "size", explode("tokens").alias("token"))
    weight_sums_df = (
        tokens_df.join(weights_df, "token")
        .groupBy("input", "size", "label")
        .sum("weight")
    )
    unseen_log_prob = fixed_point_log(
        _SMOOTHING / (col("n_tokens") + _SMOOTHING * vocab_size)
    )
    score = (
        fixed_point_log(col("n_jobs"))
        + col("size") * unseen_log_prob
        + col("sum(weight)")
    )
    top_labels_df = top_per_group(
        weight_sums_df.join(class_counts_df, "label"),
        ["input"],
        [-score, "label"],
        1,
        "_rank",
    )
    return top_labels_df.select("input", col("label").alias("predicted"))


def _build_examples(
    jobs: DataFrame, label: Column, tokens: Column, cutoff: date
) -> DataFrame:
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("posted_date") >= cutoff, "test")
        .otherwise("train")
    )
    columns = {"label": label, "split": split, "tokens": tokens}
    return materialise(jobs.withColumns(columns).select("id", *columns))


def _salary_features() -> Column:
    categorical_cols = (
        "core_job_title",
        "seniority_level",
        "job_category",
        "role_type",
        "workplace_type",
    )
    features = {name: normalize_name(name) for name in categorical_cols}
    features["company_size"] = floor(log10("company_size"))
    return concat(
        array(*(concat_ws("=", lit(name), value) for name, value in features.items())),
        _add_prefix("title", words("title")),
        _add_prefix("country", folded_set("workplace_countries")),
        _add_prefix("tool", folded_set("technical_tools")),
    )


def _add_prefix(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(f"{prefix}="), value))


def _evaluate_predictions(
    scored_df: DataFrame,
    prediction_col: str,
    baseline_value: float | str,
    metric: Callable[[Column], Column],
    metric_name: str,
) -> ImputationResult:
    test_df = scored_df.filter(col("split") == "test")
    score, baseline = test_df.agg(
        metric(col(prediction_col)), metric(lit(baseline_value))
    ).first()
    log.info(
        "%s on test jobs is %s, against %s for a constant guess",
        metric_name,
        score,
        baseline,
    )
    return ImputationResult(
        scored_df.select("id", "split", prediction_col), score, baseline
    )


def _build_null_imputation(
    examples_df: DataFrame, prediction_col: str, data_type: str
) -> ImputationResult:
    log.warning("There are no jobs to learn %s from", prediction_col)
    null_prediction = lit(None).cast(data_type).alias(prediction_col)
    return ImputationResult(
        examples_df.select("id", "split", null_prediction), score=None, baseline=None
    )
