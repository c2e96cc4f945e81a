"""Rule-based quality filtering, with per-document metrics and a failure bitmask recorded in a ledger table.

Metrics are computed once per text, and each failed rule sets one bit. A policy is a mask over those
bits, so any policy or rule ablation can be evaluated from a stored ledger without rereading the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from rollbook.llm.arrays import (
    TokenizedWords,
    between,
    get_data_and_offsets,
    ngram_hashes,
    concat_ranges,
    struct_array,
    segment_sums,
    make_text_udf,
)
from rollbook.llm.corpus import repartition_small_input
from rollbook.operators.frames import summarise

METRICS = {
    "n_words": "runs of characters other than space, tab, LF, VT, FF and CR",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_repeat_words": "words inside five-word windows that occur twice or more, the first occurrence included",
    "n_echo_words": "words that equal the word before",
    "n_letters": "code points that are A to Z, a to z or outside ASCII",
    "n_capitals": "characters A to Z",
}

# Failure condition for each rule. A rule's position determines its bit, so append new rules and never remove any.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "tiny_words": "word_chars < 2 * n_words",
    "huge_words": "word_chars > 20 * n_words",
    "short": "n_words < 50",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "unusual_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 5


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass all of this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
_NOISE_RULES = (
    "many_symbols",
    "repeated_lines",
    "stuttering",
    "shouting",
    "few_letters",
    "tiny_words",
    "huge_words",
)
STANDARD_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, *_NOISE_RULES))
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "short", "some_repeated_lines", "unusual_word_length")
)


def ledger(docs: DataFrame) -> DataFrame:
    """Return doc_id, the `METRICS` of the full text and `failure_bits` for each (doc_id, text) row.

    A null or empty text has 0 for every metric and fails `too_short`. A value exactly at a rule's threshold passes.
    """
    return _with_quality_metrics(docs.select("doc_id", "text"), "text").drop("text")


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept` and `policy_version` columns to a ledger, overwriting any existing values."""
    return ledger_df.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, with all their columns. Rules are evaluated inline to avoid a join."""
    docs_with_metrics = _with_quality_metrics(
        docs.selectExpr("struct(*) AS row"), "row.text"
    )
    return docs_with_metrics.where(policy.keeps()).select("row.*")


def compute_ablations(
    ledger_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Summarise the impact of each rule under `policy`. An empty ledger produces no rows.

    `failing` counts the documents that fail the rule. `decided` counts those that fail no other rule
    in the policy, and `decided_words` is their total word count. These documents would be retained
    if the rule were removed from the policy, or filtered out if it were added.
    """
    counts_by_bitmask = summarise(
        ledger_df, ["failure_bits"], documents="count(*)", words="sum(n_words)"
    )
    rules = array(
        *(
            struct(lit(rule).alias("rule"), lit(bit).alias("bit"))
            for rule, bit in RULE_BITS.items()
        )
    )
    sole_failure_sql = f"failure_bits & ({policy.mask} | bit) = bit"
    return summarise(
        counts_by_bitmask.select("*", inline(rules)),
        ["rule"],
        in_policy=f"bool_or(bit & {policy.mask} != 0)",
        failing="sum(if(failure_bits & bit != 0, documents, 0))",
        decided=f"sum(if({sole_failure_sql}, documents, 0))",
        decided_words=f"sum(if({sole_failure_sql}, words, 0))",
    )


def _with_quality_metrics(df: DataFrame, text_col: str) -> DataFrame:
    metrics_udf = make_text_udf(
        lambda: _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS)
    )
    metrics_df = (
        repartition_small_input(df)
        .select("*", metrics_udf(text_col).alias("measured"))
        .select(*df.columns, "measured.*")
    )
    failure_bits = (
        expr(f"if({condition}, {RULE_BITS[rule]}L, 0L)")
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = get_data_and_offsets(texts)
    words = TokenizedWords.split(data, offsets)
    # Salt each hash with the text's index so that identical words in different texts do not match.
    word_hashes = words.hashes() + words.owners.astype(np.uint64)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.count_nonzero(mask[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            np.int64,
        )

    uppercase_counts = count_per_text(between(data, "A", "Z"))
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    repeats_previous_word = np.zeros(len(word_hashes), bool)
    repeats_previous_word[1:] = word_hashes[1:] == word_hashes[:-1]
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(words.ends - words.starts, words.bounds)
        - count_per_text(data & 0xC0 == 0x80),
        n_symbols=count_per_text(
            reduce(np.logical_or, (data == symbol for symbol in _SYMBOLS))
        ),
        n_lines=np.array([len(lines) for lines in lines_per_text], np.int64),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        n_repeat_words=segment_sums(
            _repeated_phrase_mask(words, word_hashes), words.bounds
        ),
        n_echo_words=segment_sums(repeats_previous_word, words.bounds),
        n_letters=uppercase_counts
        + count_per_text(between(data, "a", "z") | (data >= 0xC0)),
        n_capitals=uppercase_counts,
    )


def _repeated_phrase_mask(words: TokenizedWords, word_hashes: np.ndarray) -> np.ndarray:
    phrase_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    )
    phrase_hashes = ngram_hashes(word_hashes, _PHRASE_WORDS)[phrase_starts]
    order = np.argsort(phrase_hashes)
    duplicate_idx = np.flatnonzero(np.diff(phrase_hashes[order]) == 0)
    repeated_starts = phrase_starts[
        order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    mask = np.zeros(len(word_hashes), bool)
    for offset in range(_PHRASE_WORDS):
        mask[repeated_starts + offset] = True
    return mask
