"""Allow or block URLs using explicit rules, falling back to host scores from `link_graph`.

Implemented entirely with DataFrame functions.
"""

import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.link_graph import is_distrusted, propagate

ALLOW, BLOCK = "allow", "block"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(F.col("url").cast("string"), "://([^/?#]*)([^?#]*)", group),
        F.lit(""),
    )


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` with its `rule_verdict`.

    Both rule columns are null if no rule matches. Block rules take precedence among rules of equal length.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    url_parts_df = pages_df.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return url_parts_df.select(
        "*", best_match[0].alias("rule"), best_match[1].alias("rule_verdict")
    )


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return cross-host links as `source`, `target` and `weight` (the number of pages containing the link)."""
    target_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINK_HOST_PATTERN)
    )
    links_df = pages_df.select(
        _ascii_lower(_extract_url_part(1)).alias("source"),
        F.explode(F.array_distinct(F.transform(target_hosts, _ascii_lower))).alias(
            "target"
        ),
    )
    return (
        links_df.filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def derive_seeds_from_rules(
    rule_results_df: DataFrame, suspect_words: Mapping[str, float]
) -> DataFrame:
    """Derive seed hosts (`host`, `trusted`, `mass`) from the output of `apply_rules`.

    A host is trusted if most of its rule-matched pages are allowed, and blocked if all of its pages are
    blocked. A hostname containing one of `suspect_words` as a whole word gets that word's distrust mass,
    which trust can outweigh.
    """
    host_counts_df = rule_results_df.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("rule_verdict") == ALLOW).alias("allowed"),
        F.count_if(F.col("rule_verdict") == BLOCK).alias("blocked"),
    )
    keyword_masses = (
        F.when(F.col("host").rlike(f"(?<![a-z]){re.escape(word)}(?![a-z])"), mass)
        for word, mass in suspect_words.items()
    )
    scored_df = host_counts_df.withColumn(
        "distrust",
        F.greatest(F.expr("double(blocked = pages)"), F.lit(0.0), *keyword_masses),
    )
    seeds_df = scored_df.selectExpr(
        "host",
        "stack(2, true, double(allowed > blocked), false, distrust) AS (trusted, mass)",
    )
    return seeds_df.filter("mass > 0")


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    seeds_df: DataFrame,
    threshold: float = 0.01,
) -> DataFrame:
    """Classify each row of `pages_df` (`page_id`, `url`, `html`) as allowed or blocked.

    `seeds_df` has the schema that `propagate` expects. Returns `page_id`, `host`, `path`, `rule`, `verdict`,
    `trust` and `distrust`. A matching rule takes precedence. Otherwise a host is blocked if it is a blocked
    seed, or if its distrust reaches `threshold` and exceeds its trust; ties are allowed.

    A URL that is null or lacks `://` has an empty host and path. Null HTML yields no links, and URLs and
    pages are never truncated. Null and duplicate IDs pass through, empty input returns no rows, and other
    columns are ignored.
    """
    # Tied scores never resolve to a verdict, so always use a tolerance: 1% of the threshold, clamped.
    scores_df = propagate(
        extract_host_links(pages_df),
        seeds_df,
        tolerance=min(max(threshold / 100, 1e-12), 1e-4),
        threshold=threshold,
    )
    scored_pages_df = (
        apply_rules(pages_df, rules)
        .join(scores_df, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    verdict = F.coalesce(
        "rule_verdict", F.when(is_distrusted(threshold), BLOCK).otherwise(ALLOW)
    )
    return scored_pages_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
