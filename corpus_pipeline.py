"""Build packed training sequences from raw documents: filter, deduplicate, pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage but
the last preserves its input columns. Null and empty texts fail the quality rules, and the near-duplicate
stage keeps one of any rows with the same id and text. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct, when

from rollbook.llm import jobs, line_dedup, quality
from rollbook.llm.corpus import read_table
from rollbook.llm.jaccard.join import drop_near_duplicates
from rollbook.llm.toxicity import classifier
from rollbook.workspace import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the standard quality policy."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `docs` and the labels in `sf_dir`, then drop the documents it flags."""
    return classifier.drop_toxic(
        docs, classifier.train(docs, jobs.read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and recompute `n_chars`. Drop documents that become blank as a result."""
    deduped = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    remaining = deduped.where(
        (deduped.n_removed_lines == 0) | deduped.text.rlike(r"\S")
    )
    row = deduped.original.withField("text", deduped.text)
    if "n_chars" in docs.columns:
        n_chars = when(deduped.n_removed_lines > 0, length("text")).otherwise(
            deduped.original.n_chars
        )
        row = row.withField("n_chars", n_chars)
    return remaining.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their pieces to 1,024-token sequences."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
