"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators read only the columns they specify, so extra input columns never collide with internal ones.
Unless documented otherwise, an operator returns one row per input row (including duplicates),
treats null text as empty, passes null ids through, and returns empty output for empty input.
"""

from rollbook.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
