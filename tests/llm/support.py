"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi né ru sa ti vo wü ze".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random synthetic words, so repeated word sequences are rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_documents(long_doc_words: int = 200_000) -> list[tuple]:
    """Build rows with null ids and texts, blank and Unicode texts, duplicate rows and ids, and a text longer than a chunk."""
    rng = random.Random(0)
    duplicate_row = (7, random_text(rng, 30))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, "one"),
        (5, "Ünïcödé\u00a0ＡＢ 字字 😀\x00 \u2028 İ it's\r\nCRLF \x1c"),
        (6, random_text(rng, long_doc_words)),
        duplicate_row,
        duplicate_row,
        (8, random_text(rng, 20)),
        (8, random_text(rng, 25)),
        (None, random_text(rng, 15)),
        (None, None),
        (-(2**63), random_text(rng, 12)),
        (2**63 - 1, random_text(rng, 12)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with a placeholder column for each name in `conflicting_columns`."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return df.selectExpr(
        "*", *(f"'filler' AS `{name}`" for name in conflicting_columns)
    )
