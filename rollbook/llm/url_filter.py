"""URL filtering with explicit rules and empirical-Bayes host reputation, implemented in pure Spark SQL.

Reputation is a hierarchical model. A host's bad-page rate has a beta prior centred on the rate of its
registered domain, the domain's on its public suffix, and the suffix's on the rate across all labelled
pages. The prior strength at each level is estimated from the data, so hosts with few labels shrink
towards their domain's rate while hosts with many labels stay close to their observed rate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from rollbook.operators.frames import summarise
from rollbook.operators.skew import lookup_join
from rollbook.workspace import materialize

# Common two-label public suffixes. Every top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "ac.in",
    "co.in",
    "gov.in",
    "co.jp",
    "ne.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)
HOST_LEVELS = ("suffix", "domain", "site")

# Bounds on the prior strength (a pseudo-count of labelled pages), and the default when it cannot be estimated.
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 200.0


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host and its subdomains, for the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationModel:
    """The overall bad-page rate, plus the prior strength (in pages) and materialized posteriors for each level."""

    overall: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]
    public_suffixes: Sequence[str]


def fit_reputation(
    labels: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> ReputationModel:
    """Fit a reputation model to (url, bad) rows. Duplicates count; rows with a null label or no host are ignored.

    Each level's table has its key column, labelled, bad_pages, and the beta posterior's `mean` and `weight`.
    """
    valid_labels = with_url_parts(labels.select("url", "bad"), public_suffixes).where(
        "bad IS NOT NULL AND site != ''"
    )
    sites = materialize(
        summarise(
            valid_labels, HOST_LEVELS, labelled="count(*)", bad_pages="count_if(bad)"
        )
    )
    overall_rate = sites.selectExpr(
        "(coalesce(sum(bad_pages), 0) + 0.5D) / (coalesce(sum(labelled), 0) + 1)"
    ).first()[0]

    strengths, posteriors = {}, {}
    for parent, level in zip((None, *HOST_LEVELS), HOST_LEVELS):
        keys = [parent, level] if parent else [level]
        counts = summarise(
            sites, keys, labelled="sum(labelled)", bad_pages="sum(bad_pages)"
        )
        if parent:
            parent_stats = posteriors[parent].selectExpr(
                parent, "mean AS prior", "labelled AS family"
            )
            counts = lookup_join(counts, parent_stats, [parent], [level])
        else:
            total_labelled = sites.selectExpr("coalesce(sum(labelled), 0)").first()[0]
            counts = counts.withColumns(
                {"prior": lit(overall_rate), "family": lit(total_labelled)}
            )
        strengths[level] = strength = _estimate_prior_strength(counts)
        posteriors[level] = materialize(
            counts.selectExpr(
                level,
                "labelled",
                "bad_pages",
                f"(bad_pages + {strength}D * prior) / (labelled + {strength}D) AS mean",
                f"labelled + {strength}D AS weight",
            )
        )
    return ReputationModel(overall_rate, strengths, posteriors, public_suffixes)


def _estimate_prior_strength(counts: DataFrame) -> float:
    """Estimate the prior strength by the method of moments, from the overdispersion around each parent's rate.

    With intra-class correlation r, a beta-binomial count has 1 + (n - 1) r times the binomial
    variance, and its prior strength is 1 / r - 1 pages. Each child's share of its parent's labels is
    discounted because it biases the parent's mean. A child with no siblings therefore adds no information.
    """
    correction = "(1 - labelled / family)"
    excess, scale = counts.selectExpr(
        f"sum(pow(bad_pages - labelled * prior, 2) / (labelled * prior * (1 - prior)) - {correction})",
        f"sum((labelled - 1) * {correction})",
    ).first()
    if not scale:
        return _DEFAULT_PRIOR
    return (
        min(max(scale / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify (page_id, url) rows as allowed or blocked.

    Returns page_id, host, path, rule, verdict, domain, bad_share and bad_share_bound.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is blocked
    when its host's bad-page rate exceeds `max_bad_share` with the given `confidence`. An unseen host falls
    back to its domain's or suffix's rate, with only the prior's weight. A URL that is null or has no `://`
    gets an empty host and path and the overall rate. If the model has no labels, only rules can block.
    """
    scored = with_url_parts(pages.select("page_id", "url"), reputation.public_suffixes)
    scored = scored.withColumns(
        {"bad_share": lit(reputation.overall), "doubt": lit(0.0)}
    )
    # `doubt` is the variance divided by mean * (1 - mean). Each unseen level adds its prior variance to its parent's.
    for level in HOST_LEVELS:
        posteriors = reputation.posteriors[level].select(level, "mean", "weight")
        fallback_variance = f"doubt + (1 - doubt) / {reputation.strengths[level] + 1}D"
        scored = (
            lookup_join(scored, posteriors, [level], ["page_id", "url"], "left")
            .withColumn("bad_share", coalesce("mean", "bad_share"))
            .withColumn(
                "doubt", expr(f"coalesce(1 / (weight + 1), {fallback_variance})")
            )
            .drop("mean", "weight")
        )
    scored = scored.withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "bad_share_bound": _posterior_lower_bound(confidence),
        }
    )
    return scored.selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, if(bad_share_bound > {float(max_bad_share)}D, 'block', 'allow')) AS verdict",
        "domain",
        "bad_share",
        "bad_share_bound",
    )


def with_url_parts(
    df: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Parse `url` and add host, path, site (hostname), domain (registered domain) and suffix (public suffix) columns.

    `host` is the authority after the first `://`, with ASCII letters lowercased, and `path` is not normalized.
    `site` is the host without user info, port or trailing dot.
    """
    url = coalesce("url", lit(""))
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    suffix_regex = "(?:" + "|".join([*map(re.escape, public_suffixes), "[^.]*+"]) + ")"
    is_ip = col("site").rlike(r"\A(\[|[0-9.]+\z)")
    return (
        df.withColumns(
            {"host": translate(host, uppercase, uppercase.lower()), "path": path}
        )
        .withColumn(
            "site",
            regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*+)?\z", ""),
        )
        .withColumns(
            {
                "domain": when(is_ip, col("site")).otherwise(
                    _extract_site_suffix(rf"(?:[^.]*+\.)?{suffix_regex}")
                ),
                "suffix": when(is_ip, "(address)").otherwise(
                    _extract_site_suffix(suffix_regex)
                ),
            }
        )
    )


def _extract_site_suffix(pattern: str) -> Column:
    return regexp_extract("site", rf"(?:\A|\.)({pattern})\z", 1)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _posterior_lower_bound(confidence: float) -> Column:
    """Return a lower quantile of the beta posterior, using a normal approximation under the arcsine transform."""
    margin = NormalDist().inv_cdf(confidence) * sqrt("doubt") / 2
    return F.pow(sin(greatest(asin(sqrt("bad_share")) - margin, lit(0.0))), 2)
