"""Find groups and pairs of documents whose shingle sets have a Jaccard similarity at or above a threshold."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from rollbook.llm.corpus import repartition_small_input, document_key
from rollbook.llm.jaccard.buckets import (
    find_isolated_nodes,
    build_prefix_buckets,
    get_sample_fraction,
)
from rollbook.llm.jaccard.search import find_components, find_edges
from rollbook.llm.jaccard.shingles import sampled_shingle_set, full_shingle_set
from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small, lookup_join
from rollbook.session import settings
from rollbook.workspace import materialize, scratch_scope

# Every step materialises its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_similar_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tree_size: int = 1024
) -> DataFrame:
    """Group near-duplicates, returning (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    A document's shingles are its distinct n-grams of `words` words, after splitting on ASCII whitespace
    and lowercasing A to Z. A shorter text is one shingle. A null, empty or blank text has no shingles
    and matches nothing. Two documents match if their Jaccard similarity is at least `threshold`,
    compared using integer arithmetic. `component_id` is the smallest doc_id in the connected component,
    and that document is marked `kept`.

    Rows with the same id and text are one document and get the same result. Different texts with the
    same id are evaluated separately. Null ids sort last, so `component_id` is null only if the component
    has no other id. The result is exact, barring 64-bit hash collisions. No task holds more than about
    two trees of `tree_size` signatures from one bucket.
    """
    return _assign_groups(docs, words, threshold, tree_size).selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "document = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tree_size: int = 1024
) -> DataFrame:
    """Return one row, with all its columns, for each document that `find_similar_groups` marks as kept.

    Texts are shuffled only if there are duplicate rows or the list of documents to drop is too large to broadcast.
    """
    groups = _assign_groups(docs, words, threshold, tree_size)
    doc_stats = summarise(
        groups, ["document"], rows="count(*)", kept="bool_or(document = leader)"
    )
    duplicates = materialize(doc_stats.where("rows > 1 OR NOT kept"))
    keyed_rows = docs.select(struct("*").alias("row"), document_key())
    if not duplicates.where("rows > 1").isEmpty():
        keyed_rows = keyed_rows.dropDuplicates(["document"])
    return keyed_rows.join(
        broadcast_if_small(duplicates.where("NOT kept")), "document", "left_anti"
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tree_size: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Return every match underlying `find_similar_groups`, as pairs of equivalence classes and their members.

    A class contains the documents with identical shingle sets and is identified by its smallest doc_id.
    A document with no words forms its own class. Pairs are (class_id, other_id, similarity), each listed
    once with the lower class first. Members are (doc_id, n_shingles, class_id, n_links) for each input
    row, where `n_links` counts the other rows it matches, including identical sets and duplicate rows.

    Identical sets are never expanded into pairs. However, n distinct texts that all match each other
    produce n (n - 1) / 2 pairs, distributed across tasks, so prefer `find_similar_groups` if groups are enough.
    """
    threshold_ratio = _validate_and_convert_threshold(words, threshold)
    spark = docs.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(
        spark
    ) as materialize_result:
        members, classes, sets = _prepare_shingle_sets(
            docs, words, threshold_ratio, materialize_result
        )
        edges = find_edges(
            sets,
            build_prefix_buckets(sets, threshold_ratio),
            threshold_ratio,
            tree_size,
        )
        for endpoint, alias in (("src", "a"), ("dst", "b")):
            class_lookup = classes.selectExpr(
                f"node AS {endpoint}", f"struct(first, digest, rows) AS {alias}"
            )
            edges = lookup_join(
                materialize(edges), class_lookup, [endpoint], ["src", "dst"]
            )
        edges = materialize_result(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
        )

        cross_class_counts = edges.selectExpr(
            "stack(2, a.digest, a.first, b.rows, b.digest, b.first, a.rows)"
        )
        partial_counts = classes.selectExpr(
            "digest", "first", "rows - 1 AS rows"
        ).union(cross_class_counts)
        match_counts = materialize_result(
            summarise(partial_counts, ["digest", "first"], n_links="sum(rows)")
        )
    pairs = edges.selectExpr(
        "a.first.doc_id AS class_id", "b.first.doc_id AS other_id", "similarity"
    )
    return pairs, lookup_join(
        members, match_counts, ["digest"], ["document"], "left"
    ).selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "coalesce(first, document).doc_id AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _assign_groups(
    docs: DataFrame, words: int, threshold: float, tree_size: int
) -> DataFrame:
    """Return (document, size, leader) for each row, where `leader` is its group's representative document."""
    threshold_ratio = _validate_and_convert_threshold(words, threshold)
    spark = docs.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(
        spark
    ) as materialize_result:
        members, classes, sets = _prepare_shingle_sets(
            docs, words, threshold_ratio, materialize_result
        )
        components = find_components(
            sets,
            build_prefix_buckets(sets, threshold_ratio),
            threshold_ratio,
            tree_size,
        )

        labelled_classes = classes.join(
            broadcast_if_small(components), "node", "left"
        ).selectExpr(
            "digest", "first", "if(loner, node, coalesce(component, node)) AS component"
        )
        representatives = materialize(
            summarise(labelled_classes, ["component"], leader="min(first)")
        )
        group_lookup = materialize_result(
            lookup_join(
                labelled_classes, representatives, ["component"], ["digest"]
            ).select("digest", "leader")
        )
    assignments = lookup_join(members, group_lookup, ["digest"], ["document"], "left")
    return assignments.selectExpr(
        "document", "size", "coalesce(leader, document) AS leader"
    )


def _validate_and_convert_threshold(words: int, threshold: float) -> Fraction:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_shingle_sets(
    docs: DataFrame,
    words: int,
    threshold: Fraction,
    materialize_result: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialise the per-row digests, the output of `_deduplicate_sets` and the shingles of non-isolated sets.

    The per-row digests are written using `materialize_result`.
    """
    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        document_key(), "text"
    )
    with scratch_scope(docs.sparkSession) as materialize_for_search:
        sampled_sets = texts.select(
            "document",
            sampled_shingle_set("text", words, get_sample_fraction(threshold)).alias(
                "set"
            ),
        )
        samples = materialize(
            sampled_sets.selectExpr("document", "set.*", "xxhash64(set.digest) AS node")
        )
        members = materialize_result(samples.select("document", "size", "digest"))
        classes = materialize_for_search(_deduplicate_sets(samples, threshold))

    candidate_docs = classes.where("NOT loner").selectExpr(
        "first AS document", "node", "size"
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_docs), "document"
    ).dropDuplicates(["node"])
    shingled = candidate_texts.withColumn("set", full_shingle_set("text", words))
    return members, classes, materialize(shingled.select("node", "size", "set.*"))


def _deduplicate_sets(samples: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct set that has duplicates or may have a match, with its `first` document.

    This ensures that identical sets are searched only once.
    """
    distinct_sets = summarise(
        samples.where("size > 0"),
        ["digest", "node", "size"],
        first="min(document)",
        rows="count(*)",
    )
    flagged_sets = distinct_sets.join(
        find_isolated_nodes(samples, threshold).withColumn("loner", lit(True)),
        "node",
        "left",
    )
    return flagged_sets.fillna(False, "loner").where("rows > 1 OR NOT loner")
