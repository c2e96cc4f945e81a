import random

import pytest
import sentencepiece
import tokenizers

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table, get_tokenizer_path
from rollbook.llm.token_counts import count_tokens
from tests.llm.support import documents, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows


def make_reference_token_counter(path):
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_segmented_and_batched_counts_match_full_text_counts(spark, name):
    rng = random.Random(5)
    fragments = [
        *"    \n\t\r.'_▁1字。😀É",
        "the",
        "ing",
        "'s",
        "<s>",
        "<|endoftext|>",
        "e\u0301",
    ]
    rows = make_edge_case_documents(2000) + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for i in range(200)
    ]
    rows.append((99, "unbroken" * 500))
    path = get_tokenizer_path(name)
    reference_counter = make_reference_token_counter(path)
    result = count_tokens(
        documents(spark, rows, "n_tokens", "n_bytes"),
        path,
        batch_bytes=500,
        segment_chars=12,
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_handles_long_document_and_empty_input(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    _, text = max(make_edge_case_documents(), key=lambda row: len(row[1] or ""))
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, text)]), path), "n_tokens"
    ) == [(make_reference_token_counter(path)(text),)]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_job_flags_documents_exceeding_context_length(spark, small_data):
    reference_counter = make_reference_token_counter(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_counter(text),
            reference_counter(text) > 4096,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(jobs.token_lengths(spark, small_data)) == expected
