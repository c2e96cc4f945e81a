"""Modelling jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.assessment.results import score_pairs
from rollbook.plans.enrolment.summaries import summary
from rollbook.plans.models import leavers, peers, value_added
from rollbook.schema import REPORTING_YEAR
from rollbook.sources.store import write_documents, write_table
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, resolve_output_folder


def school_value_added(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each school's final scores with those predicted from its baseline, to control for prior attainment.

    Writes each programme's regression coefficients to `value_added_coefficients`.
    """
    pairs = materialize(score_pairs(Tables(spark, data_dir)))
    coefficients = write_table(
        value_added.fit(pairs),
        resolve_output_folder(spark, out_dir),
        "value_added_coefficients",
    )
    return value_added.compute_school_residuals(pairs, coefficients)


def leaver_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Predict each student's probability of leaving after `year`, using a model trained on the previous year.

    Saves `leaver_model` and scores with the saved copy. Later enrolments are used only for the `departed`
    label, against which the predictions are evaluated in `leaver_metrics`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    examples = materialize(
        leavers.build_labelled_examples(Tables(spark, data_dir), year)
    )
    leavers.fit(examples.where(f"ayid = {year - 1}")).write().overwrite().save(
        f"{out_dir}/leaver_model"
    )
    predictions = leavers.score(
        PipelineModel.load(f"{out_dir}/leaver_model"), examples.where(f"ayid = {year}")
    )
    write_documents(leavers.evaluate(predictions), out_dir, "leaver_metrics")
    return predictions


def school_peer_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORTING_YEAR,
    groups: int = 6,
    summary_dir: str | None = None,
) -> DataFrame:
    """Cluster schools by size, share of girls and main-language share, for fairer comparisons than by location.

    Writes each group's size and centroid to `peer_group_centres`.
    """
    enrolment = summary(Tables(spark, data_dir, summary_dir), year)
    assignments = peers.assign_peer_groups(
        materialize(peers.features(enrolment)), groups
    )
    write_table(
        peers.compute_centroids(assignments),
        resolve_output_folder(spark, out_dir),
        "peer_group_centres",
    )
    return assignments
