"""Per-programme linear regression of final score on baseline score, and each school's residual."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small


def fit(pairs: DataFrame) -> DataFrame:
    """Fit least-squares `slope` and `intercept` per programme in one aggregation, omitting any with a constant baseline."""
    coefficients = summarise(
        pairs,
        ["pid"],
        slope="regr_slope(after, before)",
        intercept="regr_intercept(after, before)",
        r_squared="regr_r2(after, before)",
        pairs="count(*)",
        varied="min(before) < max(before)",
    )
    return coefficients.where("varied").drop("varied")


def compute_school_residuals(pairs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return each school's mean final score, the mean predicted by its programme's regression, and the residual."""
    school_means = summarise(
        pairs,
        ["pid", "sid"],
        students="count(*)",
        baseline="avg(before)",
        actual="avg(after)",
    )
    return (
        school_means.join(broadcast_if_small(coefficients), "pid")
        .selectExpr("*", "intercept + slope * baseline AS expected")
        .select("pid", "sid", "students", "slope", "intercept", "actual", "expected")
        .selectExpr("*", "actual - expected AS value_added")
    )
