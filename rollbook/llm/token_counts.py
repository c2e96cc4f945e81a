"""Token counting with a `sentencepiece` or `tokenizers` vocabulary. Python workers return only the counts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8

from rollbook.llm.arrays import split_by_weight, make_text_udf
from rollbook.llm.corpus import repartition_small_input

TokenLengthsFn = Callable[[list[str]], list[int]]

# Matches a letter or digit followed by whitespace or by a CJK full stop or comma (those scripts use no spaces).
_WORD_END_PATTERN = re.compile(r"[^\W_](?=[ \t\n。、，])")
_CONTEXT_CHARS = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    batch_bytes: int = 2**18,
    segment_chars: int = 2**13,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each (doc_id, text) row. Both counts are 0 for null or empty text.

    `tokenizer_path` points to a sentencepiece `.model` or a tokenizers `.json` file. Texts are encoded
    without special tokens, truncation or padding. Invalid UTF-8 bytes are tokenized as U+FFFD.

    Texts are encoded in batches of about `batch_bytes`, regardless of row count. Texts longer than
    `segment_chars` are first split at token boundaries, so splitting does not change the counts.
    A span with no safe split point is encoded as a single segment.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    make_counter = (
        _make_tokenizers_counter
        if tokenizer_path.endswith(".json")
        else _make_sentencepiece_counter
    )

    def init_batch_counter() -> Callable[[pa.Array], pa.Array]:
        token_lengths = make_counter(model.value)
        return lambda texts: _count_batch_tokens(
            texts, token_lengths, batch_bytes, segment_chars
        )

    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        make_text_udf(init_batch_counter, "bigint")(make_valid_utf8("text")).alias(
            "n_tokens"
        ),
    )


def _make_sentencepiece_counter(model: bytes) -> TokenLengthsFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _make_tokenizers_counter(model: bytes) -> TokenLengthsFn:
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(ids) for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _count_batch_tokens(
    texts: pa.Array, token_lengths: TokenLengthsFn, batch_bytes: int, segment_chars: int
) -> pa.Array:
    segments = [
        (row_idx, segment, overlap)
        for row_idx, text in enumerate(texts.to_pylist())
        for segment, overlap in _iter_segments(text, token_lengths, segment_chars)
    ]
    totals = [0] * len(texts)
    for start, stop in split_by_weight(
        np.array([len(segment.encode()) for _, segment, _ in segments]), batch_bytes
    ):
        batch = segments[start:stop]
        for (row_idx, _, overlap), n_tokens in zip(
            batch, token_lengths([segment for _, segment, _ in batch])
        ):
            totals[row_idx] += n_tokens - overlap
    return pa.array(totals, pa.int64())


def _iter_segments(
    text: str, token_lengths: TokenLengthsFn, segment_chars: int
) -> Iterator[tuple[str, int]]:
    """Yield (segment, overlap) pairs, where overlap is the number of tokens shared with the previous segment.

    Each segment starts with the last character of the previous one. That character absorbs any prefix
    the tokenizer adds at the start of a text, and the caller subtracts its tokens. A word boundary is
    used only if splitting there leaves the token count of the surrounding context unchanged.
    """
    start, overlap, search_from = 0, 0, segment_chars
    while word_end := _WORD_END_PATTERN.search(text, search_from):
        last, end = word_end.span()
        before = text[max(start, end - _CONTEXT_CHARS) : end]
        after = text[end : end + _CONTEXT_CHARS]
        n_unsplit, n_left, n_right, n_shared = token_lengths(
            [before + after, before, text[last] + after, text[last]]
        )
        search_from = end
        if n_unsplit == n_left + n_right - n_shared:
            yield text[start:end], overlap
            start = last
            overlap = n_shared
            search_from = end + segment_chars
    yield text[start:], overlap
