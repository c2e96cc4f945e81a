import random
import struct
import zlib
from collections import defaultdict

import pytest
import tokenizers
from hypothesis import given, settings, strategies

from rollbook.llm import jobs
from rollbook.llm.bpe.vocabulary import read_vocabulary
from rollbook.llm.corpus import read_table, get_tokenizer_path
from rollbook.llm.packing.search import best_fit_decreasing, improve_packing
from rollbook.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from tests.llm.support import documents, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows


def expected_pieces(rows, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, stop - start, struct.pack(
                f"<{stop - start}I", *ids[start:stop]
            )


def check_sequence_lengths(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "sizes, capacity, greedy, best",
    [
        ([4, 4, 3, 3, 3, 3], 10, 3, 2),
        ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100, 11, 9),
    ],
)
def test_local_search_uses_fewer_bins_than_best_fit(sizes, capacity, greedy, best):
    bins = best_fit_decreasing(sizes, capacity)
    assert len(bins) == greedy
    assert len(improve_packing(bins, capacity)) == best


@given(strategies.lists(strategies.integers(1, 30), max_size=60))
@settings(deadline=None, database=None)
def test_local_search_preserves_items_and_respects_capacity(sizes):
    bins = improve_packing([[size] for size in sizes], 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(0 < sum(bin_items) <= 30 for bin_items in bins)
    assert sum(sum(bin_items) <= 15 for bin_items in bins) <= 1


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    rows = make_edge_case_documents(20_000) + [
        (20, " the" * 63),
        (21, " the" * 64),
        (22, " the" * 127),
    ]
    vocabulary = read_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    packed = pack_sequences(
        tokenize_and_split(
            documents(spark, rows, "length", "piece"), vocabulary, end_id=2, capacity=64
        ),
        64,
    )
    expected = list(expected_pieces(rows, 64))
    assert_same_rows(
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids"),
        expected,
    )

    sequences = assemble_sequences(packed).collect()
    assert len(sequences) == len(check_sequence_lengths(packed, 64))
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in sequences
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_sharded_packing_of_sorted_input_is_near_optimal(spark):
    rng = random.Random(6)
    lengths = sorted(rng.randint(1, 100) for _ in range(6000))
    packed = pack_sequences(
        spark.createDataFrame([(length,) for length in lengths], "length int"),
        100,
        shard_size=1500,
    )
    sequence_lengths = check_sequence_lengths(packed, 100)
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= 1.03 * sum(lengths) / 100
    )


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    pieces = spark.createDataFrame([(None,), (0,), (10,), (11,)], "length int")
    packed = pack_sequences(
        pieces.selectExpr("*", "'r' AS row", "'n' AS number", "-1 AS offset"), 10
    )
    assert collect_sorted_rows(packed, "length", "offset") == [
        (0, None),
        (10, 0),
        (11, None),
        (None, None),
    ]
    assert collect_sorted_rows(packed, "row", "number") == [("r", "n")] * 4
    assert pack_sequences(pieces.limit(0), 10).collect() == []


def test_job_packs_sample_data_near_lower_bound(spark, small_data):
    packed = jobs.packed_pieces(spark, small_data)
    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 1024)
    ]
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = check_sequence_lengths(packed, 1024)
    assert len(sequence_lengths) <= 1.03 * sum(sequence_lengths) / 1024
