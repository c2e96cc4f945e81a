"""Rounding in integer arithmetic, so that no result depends on floating-point error or row order.

All arguments are integer-typed SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for a non-negative quotient rounded half up to an integer, or null when the divisor is 0."""
    return f"((2L * ({dividend}) + ({divisor})) div nullif(2L * ({divisor}), 0))"


def percent(part: str, whole: str) -> Column:
    """Return 100 * part / whole rounded half up to two decimals (23 of 160 is 14.38), or null when `whole` is 0."""
    return expr(f"{rounded_quotient(f'10000L * ({part})', whole)} / 100")
