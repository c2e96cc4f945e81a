"""Corpus table schemas, input helpers and the document key."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.operators.skew import estimate_input_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_ROW_GROUP_BYTES = 128 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Give the folder of the vocabulary files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def document_key() -> Column:
    """Return a non-null `document` key column that identifies documents and sorts by id, nulls last.

    Rows with the same id and text are one document. Rows with the same id but different texts are
    separate documents, ordered by text hash.
    """
    return expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS document"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, which would leave most cores idle. Other input is not shuffled.

    Also sets a small Arrow batch size for the rest of the session, unless one is already configured.
    With Spark's default size, each core holds several copies of a large batch, off-heap and in Python.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) <= _ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
