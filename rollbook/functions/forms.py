"""Column expressions for cleaning and validating visit form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    translate,
)

from rollbook.functions import ColumnOrName
from rollbook.functions.text import null_if_empty, trimmed

# Validation patterns for email addresses, photo file names and counts.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}\z"
PHOTO_NAME_PATTERN = r"(?i)\.(?:png|jpg|jpeg|gif|tiff|bmp)\z"
DIGITS_PATTERN = r"\A[0-9]*\z"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the text contains a match for the regex. Null input returns false."""
    return coalesce(rlike(text, lit(pattern)), lit(False))


def cleaned(text: ColumnOrName) -> Column:
    """Strip leading and trailing tabs and line breaks. Empty input returns null."""
    return btrim(null_if_empty(text), lit("\t\r\n"))


def to_single_line(text: ColumnOrName, max_length: int) -> Column:
    """Truncate to `max_length` characters and replace line feeds with spaces, as the form's comment box does."""
    return translate(substring(text, 1, max_length), "\n", " ")


def visit_text(text: ColumnOrName) -> Column:
    """Normalize a raw visit date string by trimming it and replacing slashes with dashes."""
    return translate(trimmed(text), "/", "-")


def visit_date(text: ColumnOrName) -> Column:
    """Parse a day-month-year string as a date, or null if invalid. Two-digit years below 50 are 20xx, others 19xx."""
    date_str = regexp_extract(
        visit_text(text), r"\A[0-9]{1,2}-[0-9]{1,2}-(?:[0-9]{2}){1,2}\z", 0
    )
    date_str = regexp_replace(date_str, r"-([0-4][0-9])\z", "-20$1")
    date_str = regexp_replace(date_str, r"-([5-9][0-9])\z", "-19$1")
    padded = regexp_replace(date_str, r"\b([0-9])\b", "0$1")
    return parse_date(regexp_replace(padded, "(.+)-(.+)-(.+)", "$3-$2-$1"))


def parse_date(text: ColumnOrName, separator: str = "-") -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid. Year 0000 is invalid."""
    date_str = regexp_extract(
        text, rf"\A(?!0000)[0-9]{{4}}{separator}[0-9]{{2}}{separator}[0-9]{{2}}", 0
    )
    return translate(date_str, separator, "-").try_cast("date")
