"""Trimming and case normalization for names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    substr,
    substring,
    transform,
    upper,
    when,
)

from rollbook.functions import ColumnOrName

WHITESPACE = " \t\n\r\f\v"

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def capitalised(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest: 'U/S NORTH' becomes 'U/s north'."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def title_cased(text: ColumnOrName) -> Column:
    """Every run of letters and digits capitalised: 'U/S NORTH (old)' gives 'U/S North (Old)'."""
    tokens = regexp_extract_all(text, lit(f"{_WORD_PATTERN}|{_SEPARATOR_PATTERN}"), 0)
    recased = transform(
        tokens,
        lambda token: when(
            rlike(token, lit(_WORD_PATTERN)), capitalised(token)
        ).otherwise(token),
    )
    return array_join(recased, "")


def displayed(text: ColumnOrName, default: str = "-") -> Column:
    """Capitalize text for display, replacing null with `default`. Empty strings are preserved."""
    return coalesce(capitalised(text), lit(default))
