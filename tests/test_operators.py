"""Compare the generic operators with brute-force results, covering both the default and hot-key plans."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from rollbook.operators.graphs import connected_components, trace_roots
from rollbook.operators.ranking import (
    summarise_with_medians,
    with_rank,
    with_row_number,
)
from rollbook.operators.skew import (
    BROADCAST_LIMIT_CONF,
    GROUP_LIMIT_CONF,
    broadcast_if_small,
    salted_join,
    tiled_join,
    with_group_totals,
)
from rollbook.session import settings
from rollbook.workspace import materialize
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
)


@pytest.fixture(params=[10_000, 20], ids=["plain", "hot"])
def group_limit(request, spark):
    with settings(
        spark,
        {
            GROUP_LIMIT_CONF: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield


def make_skewed_rows():
    rng = random.Random(1)
    groups = ["big"] * 6 + [None] * 2 + list("abcdefg")
    return [
        (i, rng.choice(groups), rng.choice([None, *map(float, range(25))]))
        for i in range(400)
    ]


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


@pytest.fixture(scope="module")
def lopsided(spark):
    return spark.createDataFrame(
        make_skewed_rows(), "id bigint, team string, value double"
    )


def test_row_numbers_match_brute_force(lopsided, group_limit):
    expected = [
        (*row, row_number)
        for members in group_rows(make_skewed_rows()).values()
        for row_number, row in enumerate(
            sorted(members, key=lambda row: (row[2] is not None, row[2], row[0])), 1
        )
    ]
    assert_same_rows(
        collect_sorted_rows(with_row_number(lopsided, ["team"], ["value", "id"])),
        expected,
    )


def test_medians_match_brute_force(spark, lopsided, group_limit):
    input_df = lopsided.where("team IS NOT NULL").union(
        spark.sql("SELECT 999L, 'unmeasured', NULL")
    )
    expected = [
        (
            team,
            len(members),
            statistics.median(row[2] for row in members if row[2] is not None),
        )
        for team, members in group_rows(make_skewed_rows()).items()
        if team
    ]
    result_df = summarise_with_medians(
        input_df, ["team"], ["value"], "id", n="count(*)"
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [*expected, ("unmeasured", 1, None)]
    )


def test_group_totals_keep_null_keys(lopsided, group_limit):
    expected = [
        (*row, len(members), members[0][0])
        for members in group_rows(make_skewed_rows()).values()
        for row in members
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_group_totals(lopsided, ["team"], ["id"], n="count(*)", least="min(id)")
        ),
        expected,
    )


def test_tied_rows_share_a_rank_and_leave_gaps(lopsided):
    expected = [
        (row[0], 1 + sum(other[2] > row[2] for other in members), len(members))
        for members in group_rows(
            row for row in make_skewed_rows() if None not in row
        ).values()
        for row in members
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_rank(lopsided.dropna(), ["team"], "value"), "id", "place", "entrants"
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, lopsided, how):
    right_df = spark.sql(
        "VALUES ('big', 1), ('big', 2), ('a', 3), ('absent', 4), (NULL, 5) AS other (team, tag)"
    )
    with settings(
        spark, {GROUP_LIMIT_CONF: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = salted_join(lopsided, right_df, ["team"], ["id"], how)
        rows = collect_sorted_rows(joined_df.selectExpr("*", "spark_partition_id()"))
    assert_same_rows(
        [row[:-1] for row in rows],
        collect_sorted_rows(lopsided.join(right_df, "team", how)),
    )
    rows_per_partition = Counter(row[-1] for row in rows if row[0] == "big")
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize("few_on_the_left", [True, False])
def test_tiled_join_matches_plain_join_and_splits_hot_key_on_either_side(
    spark, lopsided, few_on_the_left
):
    left_df = lopsided.where("id < 12") if few_on_the_left else lopsided
    right_df = lopsided.toDF("other_id", "team", "other_value")
    with settings(spark, {GROUP_LIMIT_CONF: 600}):
        rows = collect_sorted_rows(
            tiled_join(left_df, right_df, ["team"]).selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert_same_rows(
        [row[:-1] for row in rows], collect_sorted_rows(left_df.join(right_df, "team"))
    )
    rows_per_partition = Counter(row[-1] for row in rows if row[0] == "big")
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_broadcasts_only_tables_of_known_small_size(spark, lopsided):
    materialized_df = materialize(lopsided)
    assert broadcast_if_small(materialized_df) is not materialized_df
    assert broadcast_if_small(lopsided) is lopsided
    with settings(spark, {BROADCAST_LIMIT_CONF: 100}):
        assert broadcast_if_small(materialized_df) is materialized_df


def test_trace_roots_handles_long_chains_cycles_and_missing_parents(spark):
    parents = {1: None} | {node: node - 1 for node in range(2, 131)}
    parents |= {node: node - 1 for node in range(201, 227)}
    parents |= {301: 303, 302: 301, 303: 302, 304: 303, 305: 304, 400: 400, 2**40: None}

    def walk_to_root(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        if node is None:
            return "rooted", visited[-1], len(visited)
        return "cyclic" if node in visited else "orphaned", None, None

    edges_df = spark.createDataFrame(
        list(parents.items()), "node bigint, parent bigint"
    )
    assert collect_sorted_rows(trace_roots(edges_df)) == sorted(
        (node, *walk_to_root(node)) for node in parents
    )


@pytest.mark.parametrize("length", [4, 5, 6])
@pytest.mark.parametrize("top, state", [("NULL", "rooted"), ("-1", "orphaned")])
def test_trace_roots_reports_no_false_cycle_at_iteration_boundary(
    spark, length, top, state
):
    edges_df = spark.range(length).selectExpr(
        "id AS node", f"if(id = 0, {top}, id - 1) AS parent"
    )
    assert collect_sorted_rows(trace_roots(edges_df), "state") == [(state,)] * length


@pytest.mark.parametrize("chunk_size", [100, 10_000])
def test_connected_components_of_path_star_and_random_edges_across_chunk_sizes(
    spark, chunk_size
):
    rng = random.Random(2)
    path = rng.sample(range(1000, 9000), 400)
    edges = [*zip(path, path[1:]), *((-7, leaf) for leaf in range(200))]
    edges += [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)
    ] + [(2**40, 2**41)] * 2
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        labels = collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "src bigint, dst bigint"), chunk_size
            )
        )
    components = {
        frozenset(node for node, _ in members)
        for members in group_rows(labels).values()
    }
    assert components == find_connected_components(
        (src, dst) for src, dst in edges if src != dst
    )
    assert len(labels) == len(dict(labels))
