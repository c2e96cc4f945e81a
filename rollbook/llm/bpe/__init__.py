"""Byte-level BPE: regex-free pre-tokenization, pair merging and decoding."""
