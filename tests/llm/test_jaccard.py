import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from rollbook.llm.jaccard.shingles import signature
from rollbook.llm.jaccard.trees import Forest, TreeLevel
from rollbook.operators.skew import BROADCAST_LIMIT_CONF, GROUP_LIMIT_CONF
from rollbook.session import settings
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
)


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def brute_force(rows, shingle_size, threshold_pct):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    links = [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    component_by_doc = {
        doc_id: min(group)
        for group in find_connected_components(links)
        for doc_id in group
    }
    return [
        (doc_id, len(shingle_set), component_by_doc.get(doc_id, doc_id))
        for doc_id, shingle_set in sets.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def make_near_duplicate_clusters(rng):
    """Generate star and chain clusters with shared boilerplate and similarities above and below the threshold."""
    boilerplate = random_text(rng, 12)
    hub_text = random_text(rng, 90)
    long_text = random_text(rng, 6000)
    texts = [apply_random_edits(rng, hub_text, rng.randrange(6)) for _ in range(70)]
    texts += [apply_random_edits(rng, long_text, 150 + 20 * i) for i in range(8)]
    for _ in range(6):
        texts.append(random_text(rng, rng.randint(20, 120)))
        for _ in range(8):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 3)))
    texts += [
        long_text,
        long_text.upper(),
        *(random_text(rng, rng.randrange(4)) for _ in range(25)),
    ]
    return list(
        zip(
            rng.sample(range(-500, 500), len(texts)),
            (f"{boilerplate}\n{text}" for text in texts),
        )
    )


def test_similar_groups_match_brute_force(spark):
    rows = make_near_duplicate_clusters(random.Random(7))
    result = find_similar_groups(documents(spark, rows), words=5, threshold=0.8)
    assert_same_rows(collect_sorted_rows(result.drop("kept")), brute_force(rows, 5, 80))


def test_groups_match_brute_force_with_split_buckets_and_shuffle_joins(spark):
    rows = make_near_duplicate_clusters(random.Random(8))
    low_limit_conf = {
        BROADCAST_LIMIT_CONF: 0,
        GROUP_LIMIT_CONF: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, low_limit_conf):
        result = collect_sorted_rows(
            find_similar_groups(
                documents(spark, rows), words=4, threshold=0.85, tree_size=5
            ).drop("kept")
        )
    assert_same_rows(result, brute_force(rows, 4, 85))


def test_single_link_at_threshold_merges_two_dense_groups(spark):
    """Groups merge via a pair exactly at the threshold, though every member has closer matches in its own group."""
    words = [f"w{i}" for i in range(200)]
    left, right = words[:185], words[15:]
    word_lists = [
        left,
        right,
        *(
            base + [f"own{side}{i}"]
            for side, base in enumerate((left, right))
            for i in range(6)
        ),
    ]
    rows = list(enumerate(map(" ".join, word_lists)))
    assert {
        row[0]
        for row in collect_sorted_rows(
            find_similar_groups(documents(spark, rows), 1, 0.85), "component_id"
        )
    } == {0}


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    long_text, null_id_text = rows[5][1], rows[10][1]
    rows += [(30, "ONE"), (31, long_text + " and more"), (32, null_id_text), (33, "")]
    docs = documents(spark, rows, "row", "node", "size", "document", "kept")
    component_by_text = {"ONE": 4, long_text + " and more": 6, null_id_text: 32}
    expected = [
        (doc_id, len(shingles(text, 5)), component_by_text.get(text, doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(find_similar_groups(docs).drop("kept")), expected
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated, "doc_id", "text"),
        {row for row in rows if component_by_text.get(row[1], row[0]) == row[0]},
    )


def test_handles_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
    assert [
        collect_sorted_rows(df) for df in find_similar_pairs(documents(spark, []))
    ] == [[], []]


def test_pairs_and_members_match_brute_force_with_edge_case_rows(spark):
    rows = [
        (doc_id + 1000, text)
        for doc_id, text in make_near_duplicate_clusters(random.Random(10))
    ]
    rows += [rows[0], (2000, rows[1][1]), *make_edge_case_documents(3000)]
    sets = [shingles(text, 5) for _, text in rows]
    canonical_ids = [
        (
            min(
                other_id
                for (other_id, _), other_set in zip(rows, sets)
                if other_set == shingle_set
            )
            if shingle_set
            else doc_id
        )
        for (doc_id, _), shingle_set in zip(rows, sets)
    ]
    expected_pairs, n_links = set(), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        intersection = len(sets[a] & sets[b])
        union = len(sets[a]) + len(sets[b]) - intersection
        if intersection and 5 * intersection >= 4 * union:
            n_links[a] += 1
            n_links[b] += 1
            if intersection < union:
                expected_pairs.add(
                    (
                        *sorted([canonical_ids[a], canonical_ids[b]]),
                        intersection / union,
                    )
                )

    pairs, members = find_similar_pairs(
        documents(spark, rows, "a", "first", "rows", "n_links"), tree_size=8
    )
    assert_same_rows(collect_sorted_rows(pairs), expected_pairs)
    assert_same_rows(
        collect_sorted_rows(members),
        zip((doc_id for doc_id, _ in rows), map(len, sets), canonical_ids, n_links),
    )


def test_job_matches_brute_force_on_sample_data(spark, medium_data):
    rows = collect_sorted_rows(
        read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        collect_sorted_rows(jobs.jaccard_groups(spark, medium_data).drop("kept")),
        brute_force(rows, 4, 85),
    )


@pytest.mark.parametrize("connected", [False, True])
def test_traversal_finds_all_cross_component_links_with_few_false_positives(connected):
    rng = random.Random(9)
    bases = [
        [rng.getrandbits(64) for _ in range(60 + 10 * cluster)] for cluster in range(10)
    ]
    sets = [
        set(rng.sample(base, len(base) - rng.randrange(12)))
        for base in bases
        for _ in range(15)
    ]
    bitmaps = np.array(
        [
            np.frombuffer(signature(np.array(list(hashes), np.uint64)), np.uint64)
            for hashes in sets
        ]
    )
    sizes = np.array([len(hashes) for hashes in sets])
    indices = np.arange(len(sets))
    leaves = TreeLevel.of_leaves(
        bitmaps, sizes, sizes, indices // 15 if connected else indices
    )
    forest = Forest(leaves, np.array([50, 100]))
    chunks = forest.traverse(np.array([0, 0, 1]), np.array([0, 1, 1]), Fraction(17, 20))
    candidates = {pair for a, b, _ in chunks for pair in zip(a.tolist(), b.tolist())}
    links = {
        (a, b)
        for a, b in combinations(indices, 2)
        if 20 * len(sets[a] & sets[b]) >= 17 * len(sets[a] | sets[b])
    }
    assert (
        candidates == set()
        if connected
        else links <= candidates and len(candidates) < 1.2 * len(links)
    )
