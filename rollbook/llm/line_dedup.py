"""Corpus-wide deduplication of repeated line spans, using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    btrim,
    col,
    expr,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.corpus import repartition_small_input, document_key
from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.workspace import materialize

_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove all but the first occurrence of any `window_size` consecutive lines from (doc_id, text) rows.

    Lines are split on LF and trimmed before comparison. Blank lines are skipped, and are removed
    only when they fall inside a removed window. The first occurrence is chosen by doc_id (ascending,
    nulls last), then by position in the text. Windows are computed on the original texts, so a line
    shared by a first occurrence and a duplicate is removed.

    Returns every input row with all its columns and the deduplicated `text`, plus `n_lines`,
    `n_removed_lines` and `removed_spans`, the merged (start, stop) ranges of zero-based line numbers.
    These overwrite existing columns of the same names. Rows with the same id and text are treated
    as one document and get the same result. Null texts, empty texts and texts shorter than one
    window are unchanged; a null text has 0 lines.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line")
    spans = materialize(find_repeated_spans(docs, window_size))
    docs_with_spans = docs.select(struct("*").alias("row"), document_key()).join(
        broadcast_if_small(spans), "document", "left"
    )
    docs_with_lines = docs_with_spans.selectExpr(
        "row", r"split(row.text, '\n') AS lines", "coalesce(spans, array()) AS spans"
    )
    # Select lines by index, because `slice` would copy the whole array for each gap between two spans.
    gap_lines_sql = "transform(array_repeat(0, coalesce(span.start, size(lines)) - kept_from), (_, at) -> lines[kept_from + at])"
    retained_lines_sql = f"flatten(zip_with(concat(array(0), spans.stop), spans, (kept_from, span) -> {gap_lines_sql}))"
    output_exprs = {
        "text": rf"if(size(spans) = 0, row.text, array_join({retained_lines_sql}, '\n'))",
        "n_lines": "bigint(coalesce(array_size(lines), 0))",
        "n_removed_lines": "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)",
        "removed_spans": "spans",
    }
    input_cols = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    return docs_with_lines.select(
        *(
            input_cols
            | {name: expr(sql).alias(name) for name, sql in output_exprs.items()}
        ).values()
    )


def find_repeated_spans(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return (document, spans) for each document that has duplicate lines to remove.

    Finds only the first occurrence of each window and treats a document's other windows as duplicates.
    This takes one aggregation with a map-side combine and no join back on the window digest, so a
    window that appears in most documents does not cause skew.
    """
    hashed_docs = repartition_small_input(docs.select("doc_id", "text")).select(
        document_key(), _hashed_lines().alias("lines")
    )
    hashed_docs = materialize(hashed_docs).where(f"size(lines) >= {window_size}")
    window_starts_sql = f"sequence(0, size(lines) - {window_size})"
    # Pack each span's start and length into one bigint, because `array_except` is quadratic on arrays of structs.
    packed_span_sql = f"shiftleft(bigint(lines[at].line), 32) + lines[at + {window_size - 1}].line - lines[at].line + 1"
    hash_args = (
        ", ".join(f"lines[at + {offset}].{field}" for offset in range(window_size))
        for field in ("high", "low")
    )
    digest_sql = "struct(xxhash64({}) AS high, xxhash64({}) AS low)".format(*hash_args)
    explode_windows_sql = f"inline(transform({window_starts_sql}, at -> struct({digest_sql} AS digest, {packed_span_sql} AS span)))"
    windows = hashed_docs.selectExpr("document", explode_windows_sql)

    first_occurrences = summarise(
        windows, ["digest"], first="min(struct(document, span))"
    ).select("first.*")
    retained_spans = summarise(
        first_occurrences, ["document"], stays="collect_list(span)"
    )
    all_spans = hashed_docs.selectExpr(
        "document", f"transform({window_starts_sql}, at -> {packed_span_sql}) AS every"
    ).dropDuplicates(["document"])
    span_start_sql = "int(shiftright(span, 32))"
    unpack_span_sql = f"span -> named_struct('start', {span_start_sql}, 'stop', {span_start_sql} + int(span & {2**32 - 1}))"
    duplicate_spans = all_spans.join(retained_spans, "document", "left").selectExpr(
        "document",
        f"transform(array_except(every, coalesce(stays, array())), {unpack_span_sql}) AS later",
    )
    return duplicate_spans.where("size(later) > 0").select(
        "document", _merged("later").alias("spans")
    )


def _hashed_lines() -> Column:
    """Return the line number and a 128-bit hash of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_fields = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(line != "", struct(line_number.alias("line"), *hash_fields))

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    return array_compact(transform(trimmed_lines, hash_line))


def _merged(spans_col: str) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    opening_spans_sql = f"filter({spans_col}, (span, at) -> span.start > coalesce(get({spans_col}, at - 1).stop, -1))"
    closing_spans_sql = f"filter({spans_col}, (span, at) -> coalesce(span.stop < get({spans_col}, at + 1).start, true))"
    return expr(
        f"zip_with({opening_spans_sql}, {closing_spans_sql}, (a, b) -> named_struct('start', a.start, 'stop', b.stop))"
    )
