"""Detect tool names that are synonyms of a skill, such as 'k8s' for 'kubernetes'."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    greatest,
    length,
    lit,
    log,
    rank,
    replace,
    sqrt,
    when,
    xxhash64,
)

from skillsift.functions.lists import explode_with_total
from skillsift.functions.terms import contains_word
from skillsift.functions.text import normalize_name, folded_set
from skillsift.operators.cooccurrence import symmetrise_pairs, count_cooccurrences
from skillsift.operators.ordering import top_per_group
from skillsift.operators.taxonomy import Taxonomy
from skillsift.workspace import materialise, repartition_for_parallelism

# How often a skill co-occurs with its synonym, relative to an unrelated tool.
_SYNONYM_COOCCURRENCE_RATE = 0.15
# Context vectors of rare tools are noisy, so this many top-ranked skills share the same prior.
_EQUALLY_LIKELY = 3
# Prior log odds that a tool is a synonym of one of those top-ranked skills.
_PRIOR = -4.0
# Power-law decay of the prior odds by rank, since some of many skills rarely co-occur by chance.
_PRIOR_DECAY = 4
# Likelihood ratio above which a candidate is flagged for manual review.
_REVIEW_RATIO = 10


def propose_synonyms(
    jobs: DataFrame, taxonomy: Taxonomy, min_confidence: float = 0.5
) -> DataFrame:
    """Return each tool that is a likely synonym, with its best-matching skill and the evidence.

    A synonym and its skill have a similar *context*, meaning the tools they co-occur with. So do
    tools from the same ecosystem, but a synonym also rarely co-occurs with the skill itself.
    ``n_expected`` is the number of the tool's jobs expected to list the skill given their roles,
    ``n_together`` is the observed number, and ``confidence`` scores the shortfall with a binomial
    likelihood ratio. Every skill with overlapping context is tested, and lower-ranked skills need
    more evidence. The tool may itself be a skill. String similarity is not used as evidence.

    The ``proposal`` is 'merge' unless the tool is a compound of the skill's name. Compounds often
    name something different, which usage data cannot detect, so they are marked for 'review'
    whenever the evidence suggests a synonym, regardless of confidence.
    """
    role = coalesce(normalize_name("core_job_title"), lit("")).alias("role")
    profiles = materialise(
        jobs.select(role, folded_set("technical_tools").alias("tools"))
    )
    evidence = _with_expected_counts(_find_related_skills(profiles, taxonomy), profiles)

    expected_rate = col("n_expected") / (col("n_jobs") + 1)
    n_tool_only = col("n_jobs") - col("n_together")
    rank_penalty = log(greatest(col("context_rank") / _EQUALLY_LIKELY, lit(1.0)))
    log_odds = (
        _PRIOR
        - when(_is_compound(), 0.0).otherwise(_PRIOR_DECAY * rank_penalty)
        + col("n_together") * math.log(_SYNONYM_COOCCURRENCE_RATE)
        + n_tool_only
        * log((1 - expected_rate * _SYNONYM_COOCCURRENCE_RATE) / (1 - expected_rate))
    )
    scored = evidence.withColumns(
        {
            "confidence": 1 / (1 + exp(-log_odds)),
            "proposal": when(_is_compound(), "review").otherwise("merge"),
        }
    )
    top_matches = top_per_group(
        scored, ["tool"], [F.round(log_odds, 6).desc(), "skill"], 1, "_rank"
    )
    exceeds_review_ratio = log_odds - _PRIOR > math.log(_REVIEW_RATIO)
    is_likely = (col("confidence") >= min_confidence) | (
        _is_compound() & exceeds_review_ratio
    )
    proposals = top_matches.filter(
        is_likely & ~contains_word(col("tool"), col("skill"))
    )
    return proposals.drop("_rank", "context_rank")


def _is_compound() -> Column:
    tool, skill = col("tool"), col("skill")
    has_skill_affix = (length(skill) > 1) & (
        tool.startswith(skill) | tool.endswith(skill)
    )
    return has_skill_affix & replace(tool, skill, lit(" ")).rlike(r"\p{L}{2}")


def _find_related_skills(profiles: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return (``tool``, ``skill``) pairs with overlapping context, and their ``context_rank``.

    Skills are ranked by cosine similarity, with frequent context tools down-weighted. Only exact
    skill names count, since false positives such as 'Go-live' would add noise to the context.
    """
    pairs = count_cooccurrences(profiles, "tools").filter(col("a") != col("b"))
    contexts = symmetrise_pairs(pairs, "tool", "companion")
    totals = materialise(contexts.groupBy("companion").agg(F.sum("n").alias("total")))
    weighted = contexts.join(totals, "companion").withColumn(
        "weight", col("n") / sqrt("total")
    )
    norms = weighted.groupBy("tool").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    unit_weight = (col("weight") / col("length")).alias("weight")
    vectors = weighted.join(materialise(norms), "tool").select(
        "tool", "companion", unit_weight
    )
    vectors = materialise(repartition_for_parallelism(vectors, xxhash64("tool")))

    skill_vectors = vectors.toDF("skill", "companion", "theirs").join(
        taxonomy.terms, "skill", "semi"
    )
    weight_pairs = vectors.join(materialise(skill_vectors), "companion").filter(
        "tool != skill"
    )
    cosine = F.round(F.sum(col("weight") * col("theirs")), 9).alias(
        "context_similarity"
    )
    similarities = weight_pairs.groupBy("tool", "skill").agg(cosine)
    rank_window = Window.partitionBy("tool").orderBy(desc("context_similarity"))
    ranked = similarities.withColumn("context_rank", rank().over(rank_window))
    with_counts = ranked.join(
        contexts.toDF("tool", "skill", "n_together"), ["tool", "skill"], "left"
    )
    return materialise(with_counts.fillna({"n_together": 0}))


def _with_expected_counts(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each tool's job count (``n_jobs``) and expected skill co-occurrences (``n_expected``)."""
    exploded = profiles.withColumn("tool", explode_with_total("tools"))
    usage = materialise(exploded.groupBy("role", "tool").count())
    role_totals = usage.filter(col("tool").isNull()).select(
        "role", col("count").alias("n_in_role")
    )
    by_role = (
        candidates.join(usage, "tool")
        .join(role_totals, "role")
        .join(usage.toDF("role", "skill", "n_with_skill"), ["role", "skill"], "left")
    )
    skill_rate = coalesce("n_with_skill", lit(0)) / col("n_in_role")
    return by_role.groupBy(*candidates.columns).agg(
        F.sum("count").alias("n_jobs"),
        F.sum(col("count") * skill_rate).alias("n_expected"),
    )
