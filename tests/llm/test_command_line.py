import pytest

from rollbook.llm.__main__ import main
from rollbook.llm.corpus import read_table
from tests.support import find_connected_components, collect_sorted_rows


@pytest.fixture
def saved(spark, tmp_path):
    def run_job(job, data_dir):
        main([job, data_dir, "--save", str(tmp_path / job)], spark)
        return spark.read.parquet(str(tmp_path / job))

    return run_job


def test_job_saves_one_row_per_document(spark, small_data, saved):
    documents = read_table(spark, small_data, "documents")
    assert collect_sorted_rows(
        saved("deduplicated_lines", small_data), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")


def test_rule_ablations_match_quality_ledger(small_data, saved):
    repetitive_docs = saved("quality_ledger", small_data).where(
        "100 * n_repeat_words > 20 * n_words"
    )
    ablations = saved("rule_ablations", small_data).where("rule = 'repeated_phrases'")
    assert collect_sorted_rows(ablations, "policy_version", "failing") == [
        (version, repetitive_docs.count()) for version in (1, 2, 3)
    ]
    assert collect_sorted_rows(ablations.where("policy_version = 1"), "decided") == [
        (repetitive_docs.where("n_words >= 10").count(),)
    ]


def test_jaccard_component_id_is_min_doc_id_of_connected_pairs(medium_data, saved):
    component_ids = dict(
        collect_sorted_rows(
            saved("jaccard_groups", medium_data), "doc_id", "component_id"
        )
    )
    components = find_connected_components(
        collect_sorted_rows(saved("jaccard_pairs", medium_data), "class_id", "other_id")
    )
    assert components and all(
        component_ids[doc_id] == min(component)
        for component in components
        for doc_id in component
    )


def test_training_sequences_include_all_pieces_within_max_length(small_data, saved):
    sequences = saved("training_sequences", small_data).selectExpr(
        "length(ids) div 4 AS length", "doc_ids"
    )
    num_tokens, num_pieces, max_length = sequences.selectExpr(
        "sum(length)", "sum(size(doc_ids))", "max(length)"
    ).first()
    assert (num_tokens, num_pieces) == saved("packed_pieces", small_data).selectExpr(
        "sum(length)", "count(*)"
    ).first()
    assert max_length == 1024
