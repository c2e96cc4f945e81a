"""Exact best-match join on Ratcliff-Obershelp similarity."""

from __future__ import annotations

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    length,
    lit,
    struct,
    when,
)

from rollbook.operators.frames import summarise
from rollbook.operators.skew import lookup_join, tiled_join
from rollbook.workspace import materialize, materialize_all, register_pickle_by_value

register_pickle_by_value(__name__)

_NGRAM_SIZE = 5
# N-gram sizes used to index candidates, most selective first.
_JOIN_NGRAM_SIZES = (10, 6, 4)
_EPSILON = 1e-9


def find_best_matches(
    probes: DataFrame, candidates: DataFrame, cutoff: float
) -> DataFrame:
    """Return (probe, candidate, score) for each probe's best match with a similarity of at least `cutoff`.

    The inputs must hold distinct, non-empty strings in columns `probe` and `candidate` respectively, and are
    read several times. Similarity is 2 * matched characters / combined length; ties go to the string that sorts last.

    A few seed candidates are scored first to give each probe a lower bound (`bar`) on its best score.
    Lossless filters then select every candidate that could meet that threshold for scoring.
    """
    if not 0 < cutoff <= 1:
        raise ValueError("The cutoff must be above 0 and at most 1")
    seed_scores = summarise(
        _score_pairs(_find_seed_pairs(probes, candidates)), ["probe"], seen="max(score)"
    )
    thresholds = probes.join(seed_scores, "probe", "left").selectExpr(
        "probe", f"greatest(seen, {cutoff}D) - {_EPSILON} AS bar"
    )
    scored = _score_pairs(_find_candidate_pairs(thresholds, candidates)).where(
        f"score >= {cutoff}D"
    )
    return summarise(
        scored, ["probe"], best="max(struct(score, candidate))"
    ).selectExpr("probe", "best.candidate", "best.score")


def _find_seed_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each probe with one candidate per n-gram: the shortest candidate containing that n-gram."""

    def extract_ngrams(df: DataFrame, text_col: str) -> DataFrame:
        starts = df.selectExpr(
            text_col,
            f"explode(sequence(1, greatest(length({text_col}) - {_NGRAM_SIZE - 1}, 1))) AS start",
        )
        return starts.selectExpr(
            text_col, f"substring({text_col}, start, {_NGRAM_SIZE}) AS gram"
        )

    shortest_sql = "min(struct(length(candidate), candidate)).candidate"
    seeds = materialize(
        summarise(
            extract_ngrams(candidates, "candidate"), ["gram"], candidate=shortest_sql
        )
    )
    return (
        extract_ngrams(probes, "probe")
        .join(seeds, "gram")
        .selectExpr("probe", "candidate", "0 AS needed")
        .distinct()
    )


def _find_candidate_pairs(thresholds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the pairs that may meet the probe's threshold, with the number of matched characters `needed` to do so.

    Two cheap upper bounds on the matched character count prune pairs inside the join.
    """
    pruning_filter = """bit_count(signature & ~candidate_signature) <= length(probe) - needed
                          AND bit_count(candidate_signature & ~signature) <= size - needed
                          AND levenshtein(probe, candidate) <= length(probe) + size - 2 * needed"""
    return (
        prefix_filter_join(thresholds, candidates)
        .where(pruning_filter)
        .select("probe", "candidate", "needed")
        .distinct()
    )


def prefix_filter_join(thresholds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join (probe, bar) rows to candidates on the probe's rarest tokens, keeping every pair that meets the threshold.

    The threshold `bar` lets a candidate of a given length lack at most k of the probe's tokens, so a
    match must contain one of any k + 1. Probes with a high threshold join on long, selective n-grams;
    those with a low threshold fall back to unigrams.
    """
    extension = _most_common_extension(candidates)
    suffix = when(col("candidate").endswith(extension), extension).otherwise("")
    candidate_features = candidates.withColumns(
        {"size": length("candidate"), "ending": suffix}
    )
    postings = _explode_ngrams(
        candidate_features.withColumn("run", explode(lit([1, *_JOIN_NGRAM_SIZES]))),
        "candidate",
    )
    frequencies, search_plans = materialize_all(
        summarise(postings, ["run", "token"], frequency="count(*)"),
        _plan_searches(thresholds, candidate_features),
    )
    probe_tokens = _explode_ngrams(
        search_plans.select("probe", "run").distinct(), "probe"
    )
    rarity_sql = "row_number() OVER (PARTITION BY probe, run ORDER BY frequency NULLS FIRST, token) AS rarity"
    prefix_tokens = materialize(
        lookup_join(probe_tokens, frequencies, ["run", "token"], ["probe"], "left")
        .selectExpr("*", rarity_sql)
        .join(search_plans, ["probe", "run"])
        .where("frequency > 0 AND rarity <= may_lack + 1")
        .select("probe", "run", "token", "size", "ending", "needed", "signature")
    )
    postings = postings.withColumnRenamed("signature", "candidate_signature")
    return tiled_join(prefix_tokens, postings, ["run", "token", "size", "ending"])


def _most_common_extension(candidates: DataFrame) -> str:
    extensions = candidates.selectExpr(
        r"regexp_extract(candidate, r'\.\w{1,4}\z', 0) AS ending"
    )
    return (
        extensions.groupBy("ending")
        .count()
        .selectExpr("max(struct(count, ending)).ending")
        .first()[0]
        or ""
    )


def _plan_searches(thresholds: DataFrame, candidate_features: DataFrame) -> DataFrame:
    """Choose the largest n-gram size (`run`) to join on for each probe and candidate (size, ending) bucket.

    `may_lack` is the maximum number of the probe's n-grams that a match can be missing. Each unmatched
    probe character invalidates `run` n-grams, and each character `inserted` in the candidate invalidates
    `run - 1`. The candidate's file extension invalidates none, except one for each character that could
    match the end of the probe (`borrowed`).
    """
    buckets = candidate_features.agg(collect_set(struct("size", "ending"))).scalar()
    probe_suffix = "right(probe, n + length(probe) - needed)"
    suffix_overlap = f"""array_max(filter(sequence(0, length(ending)),
                                    n -> length({probe_suffix}) - length(translate({probe_suffix}, ending, '')) >= n))"""
    max_missing = "run * (length(probe) - needed) + (run - 1) * inserted + borrowed"
    # Require spare n-grams so that the rarest ones can fall outside a prefix shared by all names.
    ngram_size = f"coalesce(get(filter(array{_JOIN_NGRAM_SIZES}, run -> {max_missing} + run + 2 <= length(probe)), 0), 1)"
    return (
        thresholds.withColumn("shapes", buckets)
        .selectExpr("probe", "bar", "inline(shapes)")
        .selectExpr("*", "int(ceil(bar * (length(probe) + size) / 2)) AS needed")
        .where("needed <= least(size, length(probe))")
        .selectExpr("*", f"{suffix_overlap} AS borrowed")
        .selectExpr("*", "size - length(ending) - needed + borrowed AS inserted")
        .where("inserted >= 0")
        .selectExpr("*", f"{ngram_size} AS run")
        .selectExpr(
            "*", f"if(run = 1, length(probe) - needed, {max_missing}) AS may_lack"
        )
        .select("probe", "size", "ending", "needed", "run", "may_lack")
    )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per n-gram of length `run`, with a 64-bit `signature` of the text.

    Unigrams are numbered by occurrence (a1, a2) to distinguish repeated characters.
    """
    with_chars = df.selectExpr("*", f"array_sort(split({text_col}, '')) AS characters")
    unigrams_sql = "transform(characters, (c, i) -> concat(c, i + 2 - array_position(characters, c))) AS singles"
    signature_sql = "aggregate(singles, 0L, (bits, token) -> bits | shiftleft(1L, pmod(hash(token), 64))) AS signature"
    with_signature = with_chars.selectExpr(*df.columns, unigrams_sql).selectExpr(
        "*", signature_sql
    )
    ngrams_sql = f"transform(array_repeat(0, length({text_col}) - run + 1), (_, at) -> substring({text_col}, at + 1, run))"
    return with_signature.selectExpr(
        *df.columns,
        "signature",
        f"explode_outer(if(run = 1, singles, {ngrams_sql})) AS token",
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on the score.
    similarity_udf = arrow_udf(_compute_similarities, "double").asNondeterministic()
    return pairs.withColumn("score", similarity_udf("candidate", "probe", "needed"))


def _compute_similarities(
    candidates: pa.Array, probes: pa.Array, needed: pa.Array
) -> pa.Array:
    """Return each pair's similarity, or null if the much cheaper LCS check rules out `needed` matched characters."""
    scores = [
        (
            SequenceMatcher(None, a, b, autojunk=False).ratio()
            if _lcs_length(a, b) >= min_matches
            else None
        )
        for a, b, min_matches in zip(
            candidates.to_pylist(), probes.to_pylist(), needed.to_pylist()
        )
    ]
    return pa.array(scores, pa.float64())


def _lcs_length(a: str, b: str) -> int:
    """Return the length of the longest common subsequence, using the Allison-Dix bit-vector algorithm."""
    char_masks: dict[str, int] = {}
    for index, character in enumerate(a):
        char_masks[character] = char_masks.get(character, 0) | 1 << index
    row = 0
    for character in b:
        matches = row | char_masks.get(character, 0)
        row = matches & (matches ^ (matches - (row << 1 | 1)))
    return row.bit_count()
