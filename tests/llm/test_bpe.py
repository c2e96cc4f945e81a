import hashlib
import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings, strategies

from rollbook.llm import jobs
from rollbook.llm.arrays import list_array, iter_text_chunks
from rollbook.llm.bpe.codec import Encoder, decode, encode, pack_token_ids
from rollbook.llm.bpe.vocabulary import read_vocabulary
from rollbook.llm.corpus import read_table, get_tokenizer_path
from tests.llm.support import documents, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "ranks",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.whole_pieces,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_texts(encoder, texts):
    id_arrays = (
        list_array(*encoder.encode(chunk))
        for chunk in iter_text_chunks(pa.array(texts, pa.string()))
    )
    return pa.concat_arrays(id_arrays).to_pylist()


def make_edge_case_texts():
    rng = random.Random(4)
    fragments = [
        *"'''   \n\t\u00a0\x1c\x85stremvldS1²é.字😀",
        "<|endoftext|>",
        "ab" * 40,
        " " * 70,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    return [*texts, "".join(rng.choices("aeinst", k=20_000)), "a" * 5001, "=" * 3000]


def test_contractions_whitespace_and_long_pieces_match_tiktoken(encoder, library):
    texts = make_edge_case_texts()
    assert encode_texts(encoder, texts) == library.encode_ordinary_batch(texts)


def test_code_point_classification_matches_tiktoken_across_planes(encoder, library):
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0, 0x32400, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert encode_texts(encoder, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@given(strategies.lists(strategies.text(), max_size=4))
@settings(deadline=None, database=None)
def test_arbitrary_texts_match_tiktoken(encoder, library, texts):
    assert encode_texts(encoder, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_json_vocabulary_matches_huggingface_tokenizers():
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = make_edge_case_texts()
    expected = tokenizers.Tokenizer.from_file(path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(Encoder(read_vocabulary(path)), texts) == [
        encoding.ids for encoding in expected
    ]
    with pytest.raises(ValueError, match="plain byte-level"):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_with_offsets(spark, vocabulary, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        offsets = [0, *accumulate(len(vocabulary.tokens[token_id]) for token_id in ids)]
        return doc_id, ids, offsets[:-1], (text or "").encode()

    rows = make_edge_case_documents()
    docs = documents(spark, rows, "ids", "offsets", "decoded")
    assert_same_rows(
        collect_sorted_rows(decode(encode(docs, vocabulary), vocabulary)),
        [build_expected_row(*row) for row in rows],
    )
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_packed_and_unpacked_ids_match_and_decode_identically(spark, vocabulary):
    docs = documents(spark, make_edge_case_documents(), "ids", "decoded")
    unpacked_df, packed_df = (
        decode(encode(docs, vocabulary, packed=is_packed), vocabulary)
        for is_packed in (False, True)
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        unpacked_df.withColumn("ids", pack_token_ids("ids"))
    )


def test_decode_skips_null_truncated_and_unknown_packed_ids(spark, vocabulary, library):
    packed_hello = struct.pack("<I", *library.encode_ordinary(" hello"))
    rows = [
        (1, None),
        (2, packed_hello + packed_hello[:3]),
        (3, b"\xff" * 4 + packed_hello),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id int, ids binary").coalesce(1), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (1, b""),
        (2, b" hello"),
        (3, b" hello"),
    ]


def test_unknown_ids_are_skipped_and_invalid_utf8_is_replaced(
    spark, vocabulary, library
):
    (hello_id,) = library.encode_ordinary(" hello")
    ids_df = spark.createDataFrame(
        [(1, None), (2, [hello_id, None, -5, 10**6, hello_id])],
        "doc_id int, ids array<int>",
    )
    assert collect_sorted_rows(decode(ids_df, vocabulary), "doc_id", "decoded") == [
        (1, b""),
        (2, b" hello hello"),
    ]
    # The invalid UTF-8 byte is synthetic test data.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_sorted_rows(
        decode(encode(invalid_utf8_df, vocabulary), vocabulary), "decoded"
    ) == [("a\ufffd".encode(),)]


def test_round_trip_job_digests_match_tiktoken(spark, small_data, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        offsets = [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1]
        return (
            doc_id,
            len(ids),
            *digests,
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *offsets)).hexdigest(),
        )

    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, small_data)) == [
        build_expected_row(*row) for row in rows
    ]
