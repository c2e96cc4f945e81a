"""Exact Jaccard similarity self-join on word shingles, using signature trees to generate candidates."""
