"""Check that each corpus job returns the same rows as its SQL definition."""

import pytest

from rollbook.definitions import load_definition
from rollbook.llm import jobs
from rollbook.llm.corpus import SCHEMAS
from tests.llm.support import make_edge_case_documents
from tests.support import assert_matches_sql, run_checks_concurrently

# Definition name -> (job, number of leading columns expressible in SQL, or None for all).
JOBS_WITH_SQL = {
    "deduplicated_lines": (jobs.deduplicated_lines, None),
    "quality_ledger": (jobs.quality_ledger, None),
    "jaccard_groups": (jobs.jaccard_groups, None),
    "embedding_groups": (jobs.embedding_groups, None),
    "exact_license_phrases": (jobs.license_notices, 6),
    "fitting_url_rules": (jobs.url_verdicts, 4),
}

# Synthetic test data.
TEXTS = [
    "a\nb\nc\nd",
    "x\n a\t\n\nb\r\nc\ny\nb\nc\nd",
    "a\nb\nc",
    "A  B c",
    "z\n" * 7,
    "cc by cc by, CC-BY\ncc by acc by",
    "All rights reserved: general public license all rights reserved",
    "all right reserved all rights reserved rights reserved",
]
URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/1?to=http://a.net/es/",
    "http://a.example.com/en/#top",
    "http://notexample.com/en/",
    "http://a.net:80/es/",
    "://net/fr/\n",
]
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [float("inf"), 1.0]]
VECTORS = [*INVALID_VECTORS, [1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.2], [1.0, 0.4]]
EDGE_CASE_TABLES = {
    "documents": [
        (doc_id, text, None, None, None)
        for doc_id, text in (
            dict(make_edge_case_documents(3000)) | dict(enumerate(TEXTS, 100))
        ).items()
        if doc_id is not None
    ],
    "pages": [(page_id, url, None) for page_id, url in enumerate(URLS)],
    "embeddings": [
        (100 * label_index + vector_index, vector, label)
        for label_index, label in enumerate([1, 2, None])
        for vector_index, vector in enumerate(VECTORS)
    ],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, medium_data, tmp_path_factory):
    data_dirs = {"sample": medium_data}
    for name, tables in {"odd": EDGE_CASE_TABLES, "empty": {}}.items():
        data_dirs[name] = str(tmp_path_factory.mktemp(name))
        for table, schema in SCHEMAS.items():
            df = spark.createDataFrame(tables.get(table, []), schema)
            df.coalesce(2).write.parquet(f"{data_dirs[name]}/{table}.parquet")

    def check_job(name, folder):
        job, n_sql_columns = JOBS_WITH_SQL[name]
        result = job(spark, data_dirs[folder])
        assert_matches_sql(
            result.select(result.columns[:n_sql_columns]),
            load_definition(name),
            data_dirs[folder],
        )

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(request, outcomes, name, folder):
    outcomes[request.node.name].result()
