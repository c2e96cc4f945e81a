import random
from collections import Counter

from rollbook.llm import jobs, quality
from rollbook.llm.corpus import read_table
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def failed_rules(bits):
    return {
        rule for rule in quality.STANDARD_POLICY.rules if bits & quality.RULE_BITS[rule]
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "é ",
        "#",
        "\n",
        "\t",
        "a b a b a\n",
        "x" * 8,
        "y" * 31,
        "\x00",
    ]
    rows = make_edge_case_documents() + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for i in range(400)
    ]
    ledger = quality.ledger(
        documents(spark, rows, "n_words", "measured", "failure_bits")
    )
    assert_same_rows(
        collect_sorted_rows(ledger, *BASE_COLUMNS),
        [(doc_id, *compute_text_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_violation_sets_its_own_failure_bit(spark):
    # The low-quality documents are synthetic test data.
    words = random_text(random.Random(2), 60).split()
    text_by_rule = {
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:10]),
        "many_symbols": " | ".join(words),
        "repeated_lines": "\n".join(f"{word}\nmenu\nhelp\nhome" for word in words),
        "stuttering": " ".join(word for word in words for _ in range(3)),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(str(1000 + i) for i in range(60)),
        "tiny_words": " ".join("abcdefghijklmnop"),
        "huge_words": " ".join(word * 8 for word in words),
    }
    ledger = quality.ledger(
        documents(
            spark, list(enumerate([*text_by_rule.values(), " ".join(words[:10])]))
        )
    )
    failures = [
        failed_rules(bits)
        for _, bits in collect_sorted_rows(ledger, "doc_id", "failure_bits")
    ]
    assert failures == [*({rule} for rule in text_by_rule), set()]


def test_policies_and_ablations_use_failure_bits_without_text(spark):
    too_short_bit, symbols_bit, short_bit = (
        quality.RULE_BITS[rule] for rule in ("too_short", "many_symbols", "short")
    )
    ledger = spark.createDataFrame(
        [
            (1, 0, 100),
            (2, short_bit, 20),
            (3, symbols_bit, 70),
            (4, symbols_bit | too_short_bit | short_bit, 5),
            (5, symbols_bit, 80),
        ],
        "doc_id bigint, failure_bits bigint, n_words bigint",
    )
    for policy, expected_ids in (
        (quality.BASE_POLICY, [1, 2, 3, 5]),
        (quality.STANDARD_POLICY, [1, 2]),
        (quality.STRICT_POLICY, [1]),
    ):
        assert [
            row[0]
            for row in collect_sorted_rows(
                quality.apply_policy(ledger, policy).where("kept")
            )
        ] == expected_ids
    ablations = {
        rule: stats
        for rule, *stats in collect_sorted_rows(quality.compute_ablations(ledger))
    }
    assert ablations["many_symbols"] == [True, 3, 2, 150]
    assert ablations["too_short"] == [True, 1, 0, 0]
    assert ablations["short"] == [False, 2, 1, 20]


def test_filter_preserves_rows_with_conflicting_column_names(spark):
    docs = documents(
        spark, make_edge_case_documents(50), "row", "n_words", "failure_bits", "kept"
    )
    filtered = quality.filter_by_policy(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(filtered),
        [row for row in collect_sorted_rows(docs) if len(split_words(row[1])) >= 10],
    )


def test_handles_empty_input(spark):
    ledger = quality.ledger(documents(spark, []))
    assert ledger.count() == quality.compute_ablations(ledger).count() == 0


def test_verdicts_agree_with_sample_labels(spark, medium_data):
    labelled_ledger = jobs.quality_ledger(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    outcomes = Counter(
        collect_sorted_rows(labelled_ledger, "base_failed", "quality", "kept")
    )
    assert not outcomes[True, 0, True] and not outcomes[True, 1, True]
    assert (
        outcomes[False, 1, False] + outcomes[False, 0, True] <= 0.01 * outcomes.total()
    )
