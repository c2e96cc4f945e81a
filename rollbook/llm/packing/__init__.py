"""Packing of tokenised documents into fixed-length training sequences."""
