import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.toxicity.classifier import drop_toxic, score, train
from rollbook.llm.toxicity.label_model import fit_label_model
from tests.llm.support import documents, make_edge_case_documents, random_text
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_corpus(toxic_terms):
    """Yield synthetic documents, inserting a few toxic terms into every sixth one."""
    rng = random.Random(14)
    for doc_id in range(100, 700):
        words = random_text(rng, rng.randint(30, 200)).split()
        for term in rng.choices(toxic_terms, k=rng.randint(3, 6) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), term)
        yield doc_id, " ".join(words)


def get_flagged_ids(docs, model):
    return {
        doc_id
        for doc_id, toxicity_score in collect_sorted_rows(score(docs, model))
        if toxicity_score >= 0.5
    }


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(15)
    y_true = np.where(rng.random(20_000) < 0.3, 1, -1)
    accuracies = [0.95, 0.9, 0.85, 0.9, 0.8, 0.7]
    votes = np.column_stack(
        [
            np.where(rng.random(len(y_true)) < accuracy, y_true, -y_true)
            for accuracy in accuracies
        ]
    )
    votes *= rng.random(votes.shape) < 0.9
    votes = np.column_stack([votes, votes[:, -1]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        list("abcdefg"), patterns, counts, np.full(len(counts), np.nan)
    )
    report = model.report()
    assert np.allclose(report.accuracy, [*accuracies, 0.7], atol=0.05)
    assert model.prior == pytest.approx(0.3, abs=0.05)
    assert (report.depends_on["g"], report.correlation["g"]) == ("f", pytest.approx(1))
    assert abs(model.correlations()[0, 1]) < 0.2
    assert ((model.posterior(votes) > 0.5) == (y_true > 0)).mean() > 0.96


def test_classifier_learns_from_seed_lexicons_without_labels(spark):
    rows = list(
        make_corpus(["idiot", "Moron", "stupid", "scum!", "you loser", "worthless"])
    )
    docs = documents(spark, rows)
    assert get_flagged_ids(
        docs, train(docs, spark.createDataFrame([], LABELS_SCHEMA))
    ) == {row[0] for row in rows if row[0] % 6 == 0}


def test_learns_toxicity_in_unknown_language_from_partial_labels_with_edge_case_rows(
    spark,
):
    rows = list(make_corpus([f"grønk{suffix}" for suffix in "abcdefghijklmnopqrst"]))
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows[:250]] + [
        (None, 1),
        (4, None),
        (7, 0),
        (7, 1),
    ]
    docs = documents(
        spark, rows + make_edge_case_documents(), "score", "toxic", "votes"
    )
    model = train(docs, spark.createDataFrame(labels + labels[:5], LABELS_SCHEMA))
    toxic_ids = {doc_id for doc_id, _ in rows if doc_id % 6 == 0}
    assert get_flagged_ids(docs, model) == toxic_ids
    assert collect_sorted_rows(score(docs.where("doc_id IN (1, 2, 3)"), model)) == [
        (1, 0.0),
        (2, 0.0),
        (3, 0.0),
    ]
    assert_same_rows(
        collect_sorted_rows(drop_toxic(docs, model)),
        [row for row in collect_sorted_rows(docs) if row[0] not in toxic_ids],
    )

    text_with_toxic_suffix = (
        f"{random_text(random.Random(16), 5000)} {'grønka grønkb grønkz ' * 30}"
    )
    assert get_flagged_ids(documents(spark, [(1, text_with_toxic_suffix)]), model) == {
        1
    }


def test_training_is_unaffected_by_many_duplicates_of_long_toxic_document(spark):
    # The toxic terms are synthetic. Each one also occurs in one clean document.
    toxic_terms = [f"{prefix}grønk" for prefix in "abcdefgh"]
    term_by_clean_id = {101 + 6 * i: term for i, term in enumerate(toxic_terms)}
    rows = [
        (doc_id, f"{text} {term_by_clean_id.get(doc_id, '')}")
        for doc_id, text in make_corpus(toxic_terms)
    ]
    rows.append(
        (6000, f"{random_text(random.Random(17), 1500)} {'agrønk bgrønk ' * 20}")
    )
    duplicates = [
        (doc_id, rows[-1][1])
        for doc_id in [*range(6006, 7206, 6), *[6000] * 90, *[None] * 10]
    ]

    def train_model(rows):
        labels = spark.createDataFrame(
            [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows if doc_id],
            LABELS_SCHEMA,
        )
        return train(documents(spark, rows), labels, max_labelled=500, max_training=500)

    baseline = train_model(rows)
    with_duplicates = train_model(rows + duplicates)
    assert get_flagged_ids(documents(spark, rows), with_duplicates) == {
        doc_id for doc_id, _ in rows if doc_id % 6 == 0
    }
    assert [list(lexicon.terms) for lexicon in with_duplicates.lexicons] == [
        list(lexicon.terms) for lexicon in baseline.lexicons
    ]
    assert np.allclose(with_duplicates.label_model.joint, baseline.label_model.joint)
    assert np.allclose(with_duplicates.weights, baseline.weights, atol=1e-3)


def test_handles_empty_and_non_toxic_input(spark):
    empty_docs = documents(spark, [])
    clean_docs = documents(spark, make_edge_case_documents(50))
    labels = spark.createDataFrame([(4, 0)], LABELS_SCHEMA)
    model = train(empty_docs, labels)
    assert score(empty_docs, model).collect() == []
    assert (
        get_flagged_ids(clean_docs, model)
        == get_flagged_ids(clean_docs, train(clean_docs, labels))
        == set()
    )


def test_held_out_f1_on_sample_data_without_label_leakage(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    scored = jobs.toxicity_scores(spark, medium_data)
    confusion = Counter(
        collect_sorted_rows(
            scored.where("held_out").join(labels, "doc_id"), "toxic", "predicted"
        )
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )
    assert (
        jobs.read_training_labels(spark, medium_data)
        .join(scored.where("held_out"), "doc_id")
        .isEmpty()
    )
