"""Candidate filters that decide which sets must share a signature tree. Neither produces false negatives."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.skew import salted_join
from rollbook.workspace import materialize, scratch_scope


def get_sample_fraction(threshold: Fraction) -> float:
    """Return a sampling fraction safely above the largest fraction of unshared shingles a matching set can have."""
    return min(1.0, 1.6 * float(1 - threshold))


def find_isolated_nodes(samples: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes in (node, size, sample) whose sampled shingles alone rule out any match.

    Every set samples the same hashes, so a shingle found in only one sample occurs in only one set.
    Most documents have too many unshared shingles to match, so their remaining shingles are never shuffled.
    """
    postings = samples.selectExpr(
        "node", "int(size) AS size", "explode(sample) AS shingle"
    )
    shingle_stats = summarise(
        postings, ["shingle"], node="min(node)", last="max(node)", size="max(size)"
    )
    unshared_counts = summarise(
        shingle_stats.where("node = last"), ["node"], size="max(size)", own="count(*)"
    )
    return unshared_counts.where(
        f"(size - own) * {threshold.denominator}L < size * {threshold.numerator}L"
    ).select("node")


def build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialise (bucket, node, size, usable, signature) so that any two matching sets share a bucket.

    Uses prefix filtering, with shingles ordered by ascending document frequency. For two sets to match,
    each must have enough `usable` shingles, counted from their first shared one, to reach the threshold.
    Only these prefix shingles create buckets, so boilerplate rarely does. Shingles that occur in exactly
    the same sets, such as those shared by a pair of near-duplicates, collapse into a single bucket.
    """
    with scratch_scope(sets.sparkSession) as materialize_result:
        postings = sets.selectExpr("node", "explode(shingles) AS shingle")
        shingle_stats = summarise(
            postings, ["shingle"], holders="count(*)", bucket="bit_xor(node)"
        )
        shared_postings = salted_join(
            postings,
            materialize(shingle_stats.where("holders > 1")),
            ["shingle"],
            ["node"],
        )
        entries = summarise(
            shared_postings, ["node", "holders", "bucket"], shingles="count(*)"
        ).selectExpr(
            "bucket",
            "node",
            "sum(shingles) OVER (PARTITION BY node ORDER BY holders DESC, bucket) AS usable",
        )
        enriched = entries.join(sets.select("node", "size", "signature"), "node")
        return materialize_result(
            enriched.where(
                f"usable * {threshold.denominator} >= size * {threshold.numerator}"
            )
        )
