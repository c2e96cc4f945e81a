"""Load byte-level BPE vocabularies from a tiktoken rank file or a `tokenizers` JSON file."""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    `tokens` holds the token bytes, indexed by id. `merges` holds rows of (left id, right id, rank, merged id).
    A piece in `whole_pieces` maps directly to one token, without merging. A special token in
    `specials` is encoded as one token wherever it appears in a text.
    """

    tokens: list[bytes]
    merges: np.ndarray
    whole_pieces: dict[bytes, int]
    specials: dict[bytes, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `.tiktoken` or `.json` vocabulary. The file only needs to exist on the machine that submits the job."""
    content = Path(path).read_bytes()
    return (
        _parse_json_vocabulary(json.loads(content))
        if path.endswith(".json")
        else _parse_tiktoken_vocabulary(content)
    )


def _parse_tiktoken_vocabulary(content: bytes) -> Vocabulary:
    """Parse a tiktoken rank file. Two tokens can merge if they concatenate to a third, whose id is the merge rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (token_to_id[token[:split]], token_to_id[token[split:]], rank, rank)
        for token, rank in token_to_id.items()
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    ]
    return Vocabulary(
        _order_tokens_by_id(token_to_id),
        np.array(merges, np.int32).reshape(-1, 4),
        token_to_id,
        {},
    )


def _parse_json_vocabulary(config: dict) -> Vocabulary:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or config["normalizer"] or not is_plain_byte_level:
        raise ValueError(
            "Only plain byte-level BPE, without a normaliser or a prefix space, is supported"
        )
    byte_decoder = _build_byte_level_mapping()
    vocab = model["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    token_to_id = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocab[left], vocab[right], rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    ]
    whole_pieces = token_to_id if model.get("ignore_merges") else {}
    return Vocabulary(
        _order_tokens_by_id(token_to_id | special_tokens),
        np.array(merges, np.int32).reshape(-1, 4),
        whole_pieces,
        special_tokens,
    )


def _build_byte_level_mapping() -> dict[int, int]:
    """Map the placeholder code points in JSON vocabularies back to bytes.

    Visible Latin-1 bytes are stored unchanged. All other bytes are stored as code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


def _order_tokens_by_id(token_to_id: dict[bytes, int]) -> list[bytes]:
    if any(bytes([byte]) not in token_to_id for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    tokens = [b""] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        tokens[token_id] = token
    return tokens
