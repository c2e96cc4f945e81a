"""Word shingle sets for each text, stored as sorted 64-bit hashes, with a digest and a bitmap signature per set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from rollbook.llm.arrays import (
    TokenizedWords,
    get_data_and_offsets,
    list_array,
    ngram_hashes,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
)

SIGNATURE_BITS = 2048


def sampled_shingle_set(
    text_col: str, shingle_size: int, sample_fraction: float
) -> Column:
    """Return a struct with the shingle set's `size`, its 128-bit `digest` and a `sample` of its hashes.

    The sample contains the hashes that fall in the lowest `sample_fraction` of the hash space.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def process_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_size)
        return struct_array(
            size=np.array([len(shingles) for shingles in shingle_sets], np.int64),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            sample=_to_list_array(
                [shingles[shingles <= max_hash] for shingles in shingle_sets]
            ),
        )

    return make_text_udf(
        lambda: process_batch, "size bigint, digest binary, sample array<bigint>"
    )(text_col)


def full_shingle_set(text_col: str, shingle_size: int) -> Column:
    """Return a struct with all `shingles` and their `signature`, a bitmap in which each shingle sets one bit."""

    def process_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_size)
        return struct_array(
            shingles=_to_list_array(shingle_sets),
            signature=pa.array(map(signature, shingle_sets), pa.binary()),
        )

    return make_text_udf(
        lambda: process_batch, "shingles array<bigint>, signature binary"
    )(text_col)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text, after ASCII lowercasing.

    A text with fewer than `shingle_size` words produces one shingle. A text with no words produces none.
    """
    words = TokenizedWords.split(*get_data_and_offsets(pc.ascii_lower(texts)))
    word_hashes = words.hashes()
    shingles = ngram_hashes(word_hashes, shingle_size)

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_size:
            return ngram_hashes(word_hashes[start:stop], stop - start)
        sorted_shingles = np.sort(shingles[start : stop - shingle_size + 1])
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    bounds = words.bounds.tolist()
    return [
        get_distinct_shingles(start, stop) for start, stop in zip(bounds, bounds[1:])
    ]


def signature(shingles: np.ndarray) -> bytes:
    """Return the bitmap signature of a shingle set."""
    bits = np.zeros(SIGNATURE_BITS, bool)
    bits[shingles % np.uint64(SIGNATURE_BITS)] = True
    return np.packbits(bits).tobytes()


def _to_list_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *shingle_sets]).view(np.int64)
    return list_array(
        values, lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    )
