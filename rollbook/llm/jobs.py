"""Jobs that run each corpus operator on a full table from a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, regexp_extract, sha2

from rollbook.llm import (
    embedding_dedup,
    licenses,
    line_dedup,
    quality,
    token_counts,
    url_filter,
)
from rollbook.llm.bpe import codec
from rollbook.llm.bpe.merging import TOKEN_ID_DTYPE
from rollbook.llm.bpe.vocabulary import read_vocabulary
from rollbook.llm.corpus import read_table, get_tokenizer_path
from rollbook.llm.jaccard.join import find_similar_groups, find_similar_pairs
from rollbook.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from rollbook.llm.toxicity import classifier
from rollbook.llm.url_filter import UrlRule
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.skew import lookup_join
from rollbook.workspace import materialize

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. About 20% are marked `held_out`, with their labels reserved for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = classifier.score(
        docs, classifier.train(docs, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~_is_holdout())


def _is_holdout() -> Column:
    return expr("crc32(string(doc_id)) % 5 = 0")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, returning each document's remaining text and removed spans."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    format_spans_sql = "array_join(transform(removed_spans, span -> concat(span.start, '-', span.stop)), ',')"
    return deduplicated.withColumn("removed_spans", expr(format_spans_sql))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and standard policies."""
    ledger_df = quality.apply_policy(
        materialize(quality.ledger(read_table(spark, data_dir, "documents")))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    ledger_df = ledger_df.withColumn("base_failed", ~quality.BASE_POLICY.keeps())
    return ledger_df.select(*leading_cols, *ledger_df.drop(*leading_cols).columns)


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and quality rule, count the documents that fail the rule and those that fail only that rule."""
    ledger_df = materialize(quality.ledger(read_table(spark, data_dir, "documents")))
    return union_all(
        [
            quality.compute_ablations(ledger_df, policy).select(
                lit(policy.version).alias("policy_version"), "*"
            )
            for policy in (
                quality.BASE_POLICY,
                quality.STANDARD_POLICY,
                quality.STRICT_POLICY,
            )
        ]
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, returning a digest of each result."""
    vocabulary = read_vocabulary(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = codec.encode(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return codec.decode(encoded, vocabulary).select(
        "doc_id",
        expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        sha2(codec.pack_token_ids("offsets"), 256).alias("offsets_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to host reputation.

    Pages are joined to labels on the document id at the end of their path. A page is bad if its
    document is labelled toxic or low quality. Unmatched pages do not contribute to host reputation,
    but are still classified.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = summarise(
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        bad="max(greatest(toxic = 1, quality = 0))",
    )
    doc_id = (
        regexp_extract("path", r"/([0-9]+)(?:\.html?|/)?\z", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    pages_with_doc_id = url_filter.with_url_parts(pages).select(
        "page_id", "url", doc_id
    )
    labelled_pages = lookup_join(
        pages_with_doc_id, materialize(labels), ["doc_id"], ["page_id"]
    )
    return url_filter.classify_urls(
        pages, url_filter.fit_reputation(labelled_pages), URL_RULES
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those that exceed the model's context length."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of every document chunk when packed into 1,024-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack documents, replacing each chunk's token ids with a checksum that a loader can verify against."""
    return pack_sequences(
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed sequences of up to 1,024 token ids, with the document id and offset of every chunk."""
    return assemble_sequences(
        pack_sequences(
            _tokenize_documents(
                read_table(spark, data_dir, "documents"), tokenizer_dir
            ),
            SEQUENCE_TOKENS,
        )
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = read_vocabulary(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return tokenize_and_split(docs, vocabulary, EOS_TOKEN_ID, SEQUENCE_TOKENS)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document pairs underlying `jaccard_groups`, with their similarities.

    Exact duplicates are represented by their first document.
    """
    pairs, _ = find_similar_pairs(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )
    return pairs


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with exact matches of `BASE_PHRASES` counted separately."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "array_join(transform(matches, m -> concat(m.label, '@', m.start, '-', m.stop)), ',') AS spans",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings connected by a cosine similarity of at least 0.98, and keep one per group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
