"""Split documents into chunks, pack the chunks into sequences, and assemble the sequences."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rollbook.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from rollbook.llm.bpe.codec import Encoder, prepare_encoder_input
from rollbook.llm.bpe.vocabulary import Vocabulary
from rollbook.llm.packing.search import best_fit_decreasing, improve_packing
from rollbook.operators.frames import repartition_by_keys, summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.workspace import materialize


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise (doc_id, text) rows, append `end_id` to each document, and split those longer than `capacity`.

    Returns doc_id, piece (zero-based chunk index), start (token offset in the document), length and
    ids (little-endian 32-bit integers). Only a document's first chunk can be shorter than `capacity`.
    A null or empty text produces one chunk containing only `end_id`. Duplicate rows are processed
    separately, and a null doc_id is passed through.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, bounds in Encoder(vocabulary).encode_batches(batches):
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            stop = (
                doc_lengths[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            packed_ids = binary_array(
                np.insert(token_ids, bounds[1:], end_id),
                token_ids.itemsize * lengths_to_offsets(stop - start),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return prepare_encoder_input(docs).mapInArrow(split_batches, schema)


def pack_sequences(
    chunks: DataFrame, capacity: int, shard_size: int = 100_000
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within that sequence.

    The number of sequences is minimised heuristically. Existing `sequence_id` and `offset` columns
    are replaced, and all others are preserved. A row whose length is null, below 1 or above
    `capacity` cannot be packed and gets nulls. Duplicate rows are packed separately.

    A full-length chunk forms its own sequence and is never shuffled. The lengths of the other chunks
    are hash-partitioned by row id into shards of about `shard_size` rows, so every task sees a
    similar length distribution regardless of input order or skew.
    """
    indexed_chunks = materialize(
        chunks.selectExpr("struct(*) AS row", "monotonically_increasing_id() AS number")
    )
    needs_packing = coalesce(col("row.length").between(1, capacity - 1), lit(False))
    lengths = indexed_chunks.where(needs_packing).selectExpr(
        "number", "bigint(row.length) AS length"
    )
    num_shards = max(1, math.ceil(lengths.count() / shard_size))
    sharded_lengths = repartition_by_keys(
        lengths.selectExpr("*", f"pmod(xxhash64(number), {num_shards}) AS shard"),
        "shard",
    )
    assignments = sharded_lengths.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity),
        "number bigint, sequence_id bigint, offset bigint",
    )

    packed_chunks = indexed_chunks.where(needs_packing).join(
        broadcast_if_small(materialize(assignments)), "number"
    )
    full_or_invalid_chunks = indexed_chunks.where(~needs_packing).selectExpr(
        "*",
        f"if(row.length = {capacity}, number, NULL) AS sequence_id",
        f"if(row.length = {capacity}, 0L, NULL) AS offset",
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in chunks.drop("sequence_id", "offset").columns
    )
    return packed_chunks.unionByName(full_or_invalid_chunks).select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its sequence_id, concatenated token ids, and each chunk's doc_id and offset."""
    assigned_chunks = packed_chunks.where("sequence_id IS NOT NULL")
    chunks_by_sequence = summarise(
        assigned_chunks,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return chunks_by_sequence.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (head, tail) -> concat(head, tail)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard and assign each row a sequence and offset. A sequence's id is the `number` of its first row."""
    sorted_shard = shard.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = improve_packing(
        best_fit_decreasing(sorted_shard["length"].to_numpy().tolist(), capacity),
        capacity,
    )
    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    item_counts = np.fromiter(map(len, bins), np.int64)
    row_ids = np.empty_like(sizes)
    row_ids[np.argsort(sizes, kind="stable")] = sorted_shard["number"].to_numpy()
    bin_starts = np.repeat(lengths_to_offsets(item_counts)[:-1], item_counts)
    token_offsets = lengths_to_offsets(sizes)[:-1]
    return pa.table(
        {
            "number": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": token_offsets - token_offsets[bin_starts],
        }
    )
