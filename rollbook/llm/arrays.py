"""NumPy utilities for Arrow text batches: chunking, word tokenization, and word and n-gram hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF over text. Each task calls `make_transform` once and applies the result to every chunk."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(chunk) for chunk in iter_text_chunks(texts)]
            )
        # Python workers are reused across tasks and would otherwise hold their peak memory during later shuffles.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and process each text twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about `chunk_bytes` each, to bound memory use. Nulls become empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    for start, stop in split_by_weight(
        np.diff(get_data_and_offsets(texts)[1]), chunk_bytes
    ):
        yield texts[start:stop]


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[tuple[int, int]]:
    """Split a sequence into (start, stop) ranges, each weighing at most `target_weight` excluding its last item."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // target_weight
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(weights)]
    return list(zip(bounds, bounds[1:]))


def get_data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a large-string or large-binary array, and its value offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow large-binary array from `data` and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def between(values: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes or code points within an inclusive character range."""
    return (values >= ord(low)) & (values <= ord(high))


def not_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (values != ord(" ")) & ~between(values, "\t", "\r")


def alphanumeric(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are a-z, 0-9 or non-ASCII. Expects lowercased text."""
    return between(values, "a", "z") | between(values, "0", "9") | (values > 127)


@dataclass(frozen=True)
class TokenizedWords:
    """Word spans in a chunk. Word w is `data[starts[w]:ends[w]]`; text t has words `bounds[t]` to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_char: Callable = not_space
    ) -> TokenizedWords:
        """Split each text into words, defined as maximal runs of values that satisfy `is_word_char`."""
        word_mask = np.zeros(len(data) + 2, bool)
        word_mask[1:-1] = is_word_char(data)
        is_boundary = word_mask[1:] != word_mask[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[word_mask[boundaries + 1]]
        ends = boundaries[word_mask[boundaries]]
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        blocks = self._octets()
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                + (
                    blocks[self.starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
                )
            )
            pending = pending[bytes_left > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def stems(self, prefix_sizes: tuple[int, ...]) -> list[np.ndarray]:
        """Hash each word's prefix at each given size (up to 8 bytes). Words shorter than the prefix hash to 0."""
        prefixes = self._octets()[self.starts]
        lengths = self.ends - self.starts
        return [
            mix64((prefixes & _LOW_BYTE_MASKS[size]) * (lengths >= size))
            for size in prefix_sizes
        ]

    def _octets(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash for each full sliding window of `n` words."""
    count = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:count]
    for offset in range(1, n):
        combined = mix64(
            combined * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
        )
    return combined
