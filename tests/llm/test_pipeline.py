import random

import corpus_pipeline
from rollbook.llm.corpus import SCHEMAS, read_table
from rollbook.workspace import materialize
from tests.llm.support import make_edge_case_documents, random_text
from tests.support import collect_sorted_rows


def write_corpus(spark, data_dir, rows, labels):
    document_rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]
    spark.createDataFrame(document_rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The low-quality and toxic documents are synthetic test data.
    rng = random.Random(17)
    clean = {
        doc_id: "\n".join(random_text(rng, 25) for _ in range(4))
        for doc_id in range(100, 300)
    }
    toxic = {
        doc_id: f"{random_text(rng, 30)} stupid idiot {random_text(rng, 30)} scum"
        for doc_id in range(300, 330)
    }
    unique_line = random_text(rng, 40)
    injected = {
        400: " | ".join(random_text(rng, 50).split()),
        401: clean[100],
        402: f"{unique_line}\n{clean[101]}",
        403: clean[102].replace("\n", " ") + " more",
    }
    rows = [*make_edge_case_documents(20_000), *(clean | toxic | injected).items()]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(200, 320)],
    )

    conflicting_columns = ("1 AS n_lines", "2 AS row", "3 AS original", "4 AS score")
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", *conflicting_columns
    )
    input_dtypes, removed_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        removed_ids.append(
            [
                row[0]
                for row in collect_sorted_rows(
                    stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert removed_ids == [[1, 2, 3, 4, 5, 400, None], list(toxic), [401], [7, 403]]
    assert collect_sorted_rows(docs.where("doc_id = 402")) == [
        (402, unique_line, None, "made up", len(unique_line), 1, 2, 3, 4)
    ]

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(
        packed.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
