"""K-means groups of schools that are alike in size, gender mix and language mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from rollbook.operators.frames import summarise
from rollbook.plans.enrolment.summaries import (
    GENDER_AGGREGATES,
    with_normalised_language,
)

FEATURES = ("log_size", "girls_share", "language_share")

_SEED = 7
_SCHOOLS_PER_TASK = 100_000


def features(enrolment: DataFrame) -> DataFrame:
    """The three features of each school that has a boy or a girl in one year's enrolment summary."""
    per_language = summarise(
        with_normalised_language(enrolment),
        ["sid", "language"],
        speakers="sum(num)",
        **GENDER_AGGREGATES,
    )
    per_school = summarise(
        per_language,
        ["sid"],
        log_size="log10(sum(boys + girls))",
        girls_share="try_divide(sum(girls), sum(boys + girls))",
        language_share="max(speakers) / sum(speakers)",
    )
    return per_school.where("girls_share IS NOT NULL")


def assign_peer_groups(schools: DataFrame, groups: int) -> DataFrame:
    """Add `peer_group` to stored `features`. Groups are numbered from the smallest schools up.

    The starting centres depend on how the rows are laid out, so the layout is derived from the data
    alone. The same schools then give the same groups on a cluster of any size.
    """
    count = schools.count()
    if count == 0:
        return schools.selectExpr("*", "0 AS peer_group")
    points = schools.withColumn("features", array_to_vector(array(*FEATURES)))
    laid_out = points.repartition(
        2 + count // _SCHOOLS_PER_TASK, "sid"
    ).sortWithinPartitions("sid")
    # The default block solver fails when there are fewer distinct points than groups.
    model = KMeans(k=groups, seed=_SEED, maxIter=50, tol=1e-3, solver="row").fit(
        laid_out
    )
    means = [tuple(mean) for mean in model.clusterCenters()]
    numbers = ", ".join(str(sorted(means).index(mean)) for mean in means)
    return model.transform(points).selectExpr(
        *schools.columns, f"array({numbers})[prediction] AS peer_group"
    )


def compute_centroids(members: DataFrame) -> DataFrame:
    """Each group's number of schools and mean features."""
    return summarise(
        members,
        ["peer_group"],
        schools="count(*)",
        **{name: f"avg({name})" for name in FEATURES},
    )
