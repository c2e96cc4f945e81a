import random
import re

import pytest

from rollbook.llm import jobs
from rollbook.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def min_substring_edit_distance(phrase, text):
    """Return the minimum edit distance between the phrase and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for phrase_char in phrase:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (phrase_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def test_misspelt_notices_match_iff_within_max_edit_distance(spark):
    # The notices are deliberately corrupted to exercise fuzzy matching.
    rng = random.Random(10)
    phrase = "general public license"
    rows = []
    for doc_id in range(400):
        chars = list(phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                "aelé x", k=rng.randrange(2)
            )
        rows.append(
            (
                doc_id,
                f"{random_text(rng, rng.randrange(3))} {''.join(chars)} {random_text(rng, rng.randrange(3))}",
            )
        )
    scanned = scan_licenses(documents(spark, rows), [LicenseNotice(phrase, "gpl", 2)])
    distances = [
        (
            doc_id,
            min_substring_edit_distance(
                f" {phrase} ", f" {' '.join(split_normalised_words(text))} "
            ),
        )
        for doc_id, text in rows
    ]
    expected = [(doc_id, [edits] if edits <= 2 else []) for doc_id, edits in distances]
    assert collect_sorted_rows(scanned, "doc_id", "matches.edits") == expected


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 é — ALL  Rigts\nReserved!! See (CC BY-NC), or the Apache Licence"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [
        (match.label, match.edits, match.word, text[match.start : match.stop])
        for match in row.matches
    ] == [
        ("reserved", 1, 3, "ALL  Rigts\nReserved"),
        ("cc-by", 0, 7, "CC BY"),
        ("cc-by-nc", 0, 7, "CC BY-NC"),
        ("apache", 1, 12, "Apache Licence"),
    ]
    assert (row.labels, row.score) == (["apache", "cc-by", "cc-by-nc", "reserved"], 1.0)


def test_edge_case_rows_have_no_matches(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows, "found", "labels", "score")
    expected = [
        (doc_id, len(split_normalised_words(text)), [], [], 0.0)
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(scan_licenses(docs)), expected)
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        LicenseNotice("mit", "mit", 2)


def test_job_counts_all_exact_base_phrase_matches(spark, tmp_path):
    rng = random.Random(11)
    fragments = [
        "cc",
        "CC by",
        "by",
        "acc",
        "byé",
        "all rights",
        "Reserved",
        "General_Public",
        "license",
        "licenses",
    ]
    fragments = [
        fragment + separator
        for fragment in fragments
        for separator in ("", " ", " ", "-\n")
    ]
    rows = make_edge_case_documents(100) + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for i in range(300)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        words = split_normalised_words(text)
        label_by_pos = {
            pos: label
            for pos in range(len(words))
            for phrase, label in BASE_LABELS.items()
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        return (
            doc_id,
            len(words),
            len(label_by_pos),
            *pos_bounds,
            ",".join(sorted(set(label_by_pos.values()))),
        )

    result = collect_sorted_rows(jobs.license_notices(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in result], [build_expected_row(*row) for row in rows]
    )
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) and 0 <= row[7] <= 1
        for row in result
    )
