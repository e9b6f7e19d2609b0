"""URL filtering against allowlists and blocklists of any size.

Each URL is expanded into a few lookup keys: its canonical form, and each combination of host suffix
and path prefix whose depth and length occur in the rules. A blocked Bloom filter rules out most
pages without a shuffle. Only candidate matches are hash joined with the lists, which removes the
false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from skillsift.llm.bloom import BlockedBloomFilter
from skillsift.llm.runtime import evaluate_once, checkpoint_and_cleanup, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"
# No host or path contains this character, so blocklist keys cannot collide with rule keys.
_BLOCKLIST_KEY_PREFIX = "#"
_MAX_RULE_CHARS = 2048
_MAX_BROADCAST_BYTES = 8 << 20
_ROW_BYTES = 64


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return _lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, ``www.``, default port, trailing slash, tracking parameters and fragment
    are removed, and the remaining query parameters are sorted.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(extract_path(url), lit("/"))
    params = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(extract_host(url) != "", concat_ws("?", concat(host, path), query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to the longer host and then to block. A page with no matching rule is
    blocked if its canonical URL equals that of a ``url`` in ``blocked_urls``, and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Rules with a
    null field or an empty host are ignored. Duplicate pages are preserved, and empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    entries_df = checkpoint_and_cleanup(_build_lookup_entries(rules, blocked_urls))
    depths, lengths, n_bytes = _compute_lookup_stats(entries_df)
    bloom = BlockedBloomFilter(entries_df, max_bytes=max_filter_bytes)

    url = text_or_empty("url")
    parsed_df = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("row"),
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    keyed_df = parsed_df.withColumn("keys", evaluate_once(_keys(depths, lengths)))
    prefiltered_df = keyed_df.withColumn(
        "keys", evaluate_once(bloom.possible_hits(col("keys")))
    )
    candidates_df = prefiltered_df.filter(size("keys") > 0)

    lookup_df = entries_df.hint(
        "broadcast" if n_bytes <= _MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    matches_df = candidates_df.select("url", explode("keys").alias("key")).join(
        lookup_df, "key"
    )
    best_match = F.max(
        struct(length("rule").alias("length"), "depth", "verdict", "rule")
    )
    verdicts_df = matches_df.groupBy("url").agg(best_match.alias("hit"))
    verdicts_df = checkpoint_and_cleanup(
        verdicts_df.select("url", "hit.rule", "hit.verdict")
    )

    unmatched_df = prefiltered_df.filter(size("keys") == 0)
    result_df = candidates_df.join(verdicts_df, "url", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    verdict = coalesce("verdict", lit(ALLOW)).alias("verdict")
    return result_df.select("row.*", "host", "path", "rule", verdict)


def _build_lookup_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    """Build the ``key`` lookup table. Blocklist entries have no ``rule``, so they rank lowest."""
    host = _lower_ascii(col("host"))
    rule_key = concat(host, "path")
    entries_df = (
        rules.dropna(subset=["host", "path", "verdict"])
        .filter(host != "")
        .select(
            rule_key.alias("key"),
            rule_key.alias("rule"),
            "verdict",
            size(split(host, r"\.")).alias("depth"),
            length("path").alias("path_length"),
        )
    )
    if blocked_urls is not None:
        blocklist_df = blocked_urls.select(
            _blocklist_key().alias("key"), lit(BLOCK).alias("verdict")
        )
        entries_df = entries_df.unionByName(
            blocklist_df.dropna(), allowMissingColumns=True
        )
    return entries_df.distinct()


def _compute_lookup_stats(entries_df: DataFrame) -> tuple[list[int], list[int], int]:
    """Return the rules' distinct host depths and path lengths, and the estimated hash table size.

    Rules are limited to 2,048 characters, which bounds the size of both sets.
    """
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (length("rule") <= _MAX_RULE_CHARS)
    depths, lengths, n_bytes, n_invalid = entries_df.agg(
        collect_set(when(is_valid, col("depth"))),
        collect_set(when(is_valid, col("path_length"))),
        F.sum(2 * octet_length("key") + _ROW_BYTES),
        count_if(~is_valid),
    ).first()
    if n_invalid:
        raise ValueError(
            f"Rules must allow or block, in at most {_MAX_RULE_CHARS} characters"
        )
    return sorted(depths), sorted(lengths), n_bytes or 0


def _keys(depths: list[int], lengths: list[int]) -> Column:
    depths, lengths = (lit(values).cast("array<int>") for values in (depths, lengths))
    full_host, dot = col("host"), lit(".")
    host_suffixes = transform(
        depths, lambda n: call_function("substring_index", full_host, dot, -n)
    )
    path_prefixes = array_distinct(transform(lengths, lambda n: left("path", n)))
    keys_by_host = transform(
        array_distinct(host_suffixes),
        lambda host: transform(path_prefixes, lambda p: concat(host, p)),
    )
    return array_compact(array_append(flatten(keys_by_host), _blocklist_key()))


def _blocklist_key() -> Column:
    return concat(lit(_BLOCKLIST_KEY_PREFIX), canonicalise_url(col("url")))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
