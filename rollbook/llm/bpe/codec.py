"""Encode text to token ids and decode ids to bytes on Spark. The vocabulary is serialized with each task."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    get_data_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
    iter_text_chunks,
)
from rollbook.llm.bpe.merging import TOKEN_ID_DTYPE, BpeMerger
from rollbook.llm.bpe.splitting import PreTokenizer
from rollbook.llm.bpe.vocabulary import Vocabulary
from rollbook.llm.corpus import repartition_small_input


def encode(
    docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True, packed: bool = False
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, ids, offsets), without truncation.

    `offsets` holds each token's starting byte offset in the UTF-8 text, so any token range can be
    mapped back to its source span. Null or empty text produces empty lists. Invalid UTF-8 bytes
    are replaced with U+FFFD.

    If `packed` is set, ids use the `pack_token_ids` format, which Spark transfers as one value instead of per element.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for doc_ids, ids, bounds in encoder.encode_batches(batches):
            columns = {
                "doc_id": doc_ids,
                "ids": (
                    _serialize_ids(ids, bounds) if packed else list_array(ids, bounds)
                ),
            }
            if offsets:
                starts = decoder.byte_offsets(ids)
                relative_offsets = starts[:-1] - np.repeat(
                    starts[bounds[:-1]], np.diff(bounds)
                )
                columns["offsets"] = list_array(
                    relative_offsets.astype(np.int32), bounds
                )
            yield pa.record_batch(columns)

    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, ids {ids_type}" + (
        ", offsets array<int>" if offsets else ""
    )
    return prepare_encoder_input(docs).mapInArrow(encode_batches, schema)


def prepare_encoder_input(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) in the format that `Encoder.encode_batches` expects."""
    return repartition_small_input(
        docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column. It is binary because a token sequence can end mid-character.

    The ids may be an array or packed binary, as in a training sequence. Null input decodes to empty
    bytes, and null, truncated or out-of-vocabulary ids are skipped.
    """
    decoder = Decoder(vocabulary)

    @arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        id_lists = ids if pa.types.is_nested(ids.type) else _deserialize_ids(ids)
        ranges = split_by_weight(_lengths(id_lists), CHUNK_BYTES // 4)
        return pa.concat_arrays(
            [decoder.decode(id_lists[start:stop]) for start, stop in ranges]
        ).cast(pa.binary())

    return encoded.withColumn("decoded", decode_batch("ids"))


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian 32-bit integers, the format training loaders read. Null becomes empty bytes."""

    @arrow_udf("binary")
    def pack_batch(id_lists: pa.Array) -> pa.Array:
        return _serialize_ids(
            id_lists.flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(_lengths(id_lists)),
        )

    return pack_batch(ids)


def _serialize_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return binary_array(
        ids.astype(TOKEN_ID_DTYPE, copy=False), TOKEN_ID_DTYPE.itemsize * bounds
    ).cast(pa.binary())


def _deserialize_ids(packed: pa.Array) -> pa.Array:
    data, offsets = get_data_and_offsets(packed.fill_null(b"").cast(pa.large_binary()))
    counts, remainders = np.divmod(np.diff(offsets), TOKEN_ID_DTYPE.itemsize)
    if remainders.any():
        data = np.delete(data, concat_ranges(offsets[1:] - remainders, remainders))
    return list_array(data.view(TOKEN_ID_DTYPE), lengths_to_offsets(counts))


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


class Encoder:
    """Encodes text chunks within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(vocabulary)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (doc_ids, flat token ids, per-text token offsets) for each chunk of (doc_id, text) rows."""
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                yield batch["doc_id"].slice(row_offset, len(texts)), *self.encode(texts)
                row_offset += len(texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's flat token ids and per-text token offsets. Each distinct piece is looked up once."""
        data, offsets = get_data_and_offsets(texts)
        starts = self._piece_starts(data, offsets)
        pieces = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        ids, lengths = self._merger.ids_of(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        indices = pieces.indices.to_numpy()
        bounds = lengths_to_offsets(lengths[indices])[np.searchsorted(starts, offsets)]
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
            bounds,
        )

    def _piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece start offsets. A special token is one piece, and the text on each side is split separately."""
        text_spans = zip(offsets, offsets[1:]) if self._specials else ()
        matches = (
            match
            for start, end in text_spans
            for match in self._specials.finditer(data, start, end)
        )
        special_bounds = [bound for match in matches for bound in match.span()]
        if not special_bounds:
            return self._splitter.piece_starts(data, offsets)
        starts = self._splitter.piece_starts(data, np.union1d(offsets, special_bounds))
        in_special_token = np.searchsorted(special_bounds, starts, "right") % 2 == 1
        return np.union1d(starts[~in_special_token], special_bounds[::2])


class Decoder:
    """Decodes token id lists within a single task by gathering from a flat array of all token bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._unknown = len(vocabulary.tokens)
        self._lengths = np.array([*map(len, vocabulary.tokens), 0])
        self._starts = lengths_to_offsets(self._lengths)

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the final end offset."""
        return lengths_to_offsets(self._lengths[ids])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        offsets = self.byte_offsets(ids)
        data = self._bytes[concat_ranges(self._starts[ids], np.diff(offsets))]
        return binary_array(data, offsets[lengths_to_offsets(_lengths(id_lists))])
