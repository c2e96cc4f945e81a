import random

import pytest

from rollbook.llm.line_dedup import remove_repeated_lines
from rollbook.operators.skew import BROADCAST_LIMIT_CONF
from rollbook.session import settings
from tests.llm.support import documents, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window))
        ):
            content = tuple(lines[i].strip() for i in window_indices)
            if content in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


@pytest.mark.parametrize("window, broadcast_bytes", [(3, 2**20), (3, 0), (1, 2**20)])
def test_matches_brute_force(spark, window, broadcast_bytes):
    rng = random.Random(3)
    lines = ["a", "b", " a\r", "c", "d", "é", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in rng.sample(range(-99, 999), 120)
    ]
    with settings(
        spark,
        {
            BROADCAST_LIMIT_CONF: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        result = collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows), window),
            "doc_id",
            "text",
            "n_removed_lines",
        )
    assert_same_rows(result, brute_force(rows, window))


def test_overlapping_windows_merge_into_one_span(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz"),
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
    ]
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, rows))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 9, 7, [(1, 5), (6, 9)]),
        (3, "a\nb\nz", 3, 0, []),
        (None, "", 3, 3, [(0, 3)]),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(
        spark,
        make_edge_case_documents(),
        "row",
        "document",
        "lines",
        "spans",
        "N_Lines",
    )
    result = remove_repeated_lines(docs)
    assert result.columns == [
        *docs.columns[:-1],
        "n_lines",
        "n_removed_lines",
        "removed_spans",
    ]
    assert_same_rows(
        collect_sorted_rows(result, *docs.columns[:-1]),
        collect_sorted_rows(docs.drop("N_Lines")),
    )
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_deduplicates_long_document_in_linear_time(spark):
    text = "\n".join(f"own {i}\nx\ny\nz" for i in range(40_000))
    ((deduplicated, n_removed),) = collect_sorted_rows(
        remove_repeated_lines(documents(spark, [(1, text)])), "text", "n_removed_lines"
    )
    assert n_removed == 3 * 39_999 and deduplicated.startswith(
        "own 0\nx\ny\nz\nown 1\nown 2\n"
    )
