"""BPE merging: within each piece, merge the lowest-ranked pair first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import binary_array, get_data_and_offsets, lengths_to_offsets
from rollbook.llm.bpe.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<i4")

_NO_MERGE = 2**31 - 1
_LONG_PIECE_BYTES = 64
_MAX_CACHED_PIECES = 300_000


class BpeMerger:
    """Encodes pre-tokenised pieces as token ids, keeping the results in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, ranks, merged = vocabulary.merges.astype(np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        # Looking up a missing pair returns index -1, which selects the trailing _NO_MERGE sentinel.
        self._ranks = np.append(ranks, _NO_MERGE)
        self._merged = merged
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int64)
        fixed_ids = vocabulary.whole_pieces | vocabulary.specials
        self._fixed = {
            piece: token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for piece, token_id in fixed_ids.items()
        }
        self._cache = dict(self._fixed)

    def ids_of(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-piece token counts for distinct, non-empty pieces."""
        if len(self._cache) > len(self._fixed) + _MAX_CACHED_PIECES:
            self._cache = dict(self._fixed)
        cached = pa.array(list(map(self._cache.get, pieces)), pa.large_binary())
        cache_misses = [pieces[index] for index in np.flatnonzero(cached.is_null())]
        merged = self._merge_short(
            [piece for piece in cache_misses if len(piece) <= _LONG_PIECE_BYTES]
        )
        self._cache.update(merged)
        encoded = pa.array(
            [merged.get(piece) or self._merge_long(piece) for piece in cache_misses],
            pa.large_binary(),
        )
        data, offsets = get_data_and_offsets(
            pc.replace_with_mask(cached, cached.is_null(), encoded)
        )
        return data.view(TOKEN_ID_DTYPE), np.diff(offsets) // TOKEN_ID_DTYPE.itemsize

    def _merge_short(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encode pieces as a vectorised batch. Each iteration applies one merge to every unfinished piece."""
        results = {}
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.fromiter(map(len, pieces), np.int64)
        pending = np.array(pieces, object)
        while len(pending):
            offsets = lengths_to_offsets(lengths)
            merge_indices = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            merge_indices[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self._ranks[merge_indices] << 32 | np.arange(len(ids)), offsets[:-1]
            )
            done = best >> 32 == _NO_MERGE
            drop_mask = np.repeat(done, lengths)
            packed = binary_array(
                ids[drop_mask].astype(TOKEN_ID_DTYPE),
                lengths_to_offsets(lengths[done]) * TOKEN_ID_DTYPE.itemsize,
            )
            results.update(zip(pending[done], packed.to_numpy(zero_copy_only=False)))

            positions = best[~done] & 0xFFFFFFFF
            ids[positions] = self._merged[merge_indices[positions]]
            drop_mask[positions + 1] = True
            ids = ids[~drop_mask]
            lengths = lengths[~done] - 1
            pending = pending[~done]
        return results

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode a single piece in O(n log n) time using a heap and a linked list."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        merge_table, heap = self._merge_table, []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := ids[pos] << 32 | ids[next_pos[pos]]) in merge_table
            ):
                heapq.heappush(heap, (merge_table[pair][0], pos, pair))

        for pos in range(len(piece) - 1):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ids[pos] << 32 | ids[right_pos] == pair:
                ids[pos], ids[right_pos] = merge_table[pair][1], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array(
            [token_id for token_id in ids if token_id >= 0], TOKEN_ID_DTYPE
        ).tobytes()

    @cached_property
    def _merge_table(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )
