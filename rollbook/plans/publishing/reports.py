"""Denormalised documents for the assessment reports."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    struct,
    to_json,
    when,
)

from rollbook.functions.numbers import rounded_quotient
from rollbook.functions.text import capitalised
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.skew import repartition_by_row_count
from rollbook.plans.assessment import programmes
from rollbook.plans.assessment.reports import (
    GENDER,
    build_peer_comparisons,
    with_assessment,
    with_language,
)
from rollbook.plans.assessment.results import filter_to_assessments
from rollbook.plans.assessment.summaries import get_student_counts
from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    explode_scopes,
    level_sql,
    build_school_paths,
    get_school_scopes,
    join_school_paths,
)
from rollbook.sources.store import replace_partition, write_documents
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, materialize_all

_REPORTS = "assessment_reports"
_FOLDER = "programme_id"
_DOCUMENT_KEYS = (*SCOPE_KEY, "pid")
_CHART_KEYS = ("pid", "section", "cohort", "item", "assid")

# Memory per row relative to a plain row: school counts are exploded to four scopes, and a chart holds arrays of bands.
_TALLY_WEIGHT, _CHART_WEIGHT = 16, 8
# Uncompressed reports for this many schools take about 200 MB.
MAX_SCHOOLS_UNCOMPRESSED = 5000

# Chart fields for each section, in addition to cohort and bands.
_ASSESSMENT_FIELDS = "chart.assid, chart.assessment, chart.start_date"
_SECTION_FIELDS = {
    "baseline": "chart.boys, chart.girls",
    "gender": "chart.item AS gender",
    "language": "chart.item AS language",
    "progress": _ASSESSMENT_FIELDS,
    "comparison": f"{_ASSESSMENT_FIELDS}, chart.item AS level, chart.name",
}
# Expressions that identify a chart within its section and cohort in the flattened output.
_SECTION_ITEMS = {
    "baseline": "'all'",
    "gender": "chart.gender",
    "language": "chart.language",
    "progress": "string(chart.assid)",
    "comparison": "concat(chart.assid, '/', chart.level)",
}


def publish_reports(
    tables: Tables,
    out_dir: str,
    programme: int | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Recompute and overwrite all reports, or only the partition for `programme`; return all stored documents.

    Documents consist mostly of repeated field names, so files are gzipped above `MAX_SCHOOLS_UNCOMPRESSED`
    schools, unless `compression` specifies another codec or 'none'.
    """
    compression = compression or (
        "gzip" if tables.schools.count() > MAX_SCHOOLS_UNCOMPRESSED else "none"
    )
    if programme is None:
        reports = documents(tables).withColumn(_FOLDER, col("pid"))
        return write_documents(
            reports, out_dir, _REPORTS, _FOLDER, compression=compression
        )
    programme_tables = filter_to_assessments(
        tables, tables.assessments.where(col("pid") == programme)
    )
    reports = documents(programme_tables).withColumn(_FOLDER, col("pid"))
    return replace_partition(
        reports, out_dir, _REPORTS, _FOLDER, programme, "json", compression=compression
    )


def documents(tables: Tables) -> DataFrame:
    """Build one nested row per scope and programme that has at least one band.

    Each section is an array of charts, ordered by assessment date and then cohort. There is one chart
    per cohort and gender, language or assessment, so a document does not grow with the size of its scope.
    """
    school_paths = build_school_paths(tables)
    scope_charts = materialize(_build_charts(get_student_counts(tables), school_paths))
    progress = scope_charts.where("section = 'progress'")
    comparisons = build_peer_comparisons(progress, school_paths).withColumnRenamed(
        "level", "compared_level"
    )
    comparisons = comparisons.selectExpr(
        "* EXCEPT (scope_id, section, item)",
        f"{level_sql(4)} AS level",
        "sid AS scope_id",
        "'comparison' AS section",
        "compared_level AS item",
    )
    repartitioned = _group_charts_by_scope(
        union_all([scope_charts, comparisons.select(*scope_charts.columns, "name")]),
        sized_by=scope_charts,
    )
    charts = with_assessment(repartitioned, tables.assessments, "left").withColumn(
        "bands",
        expr(
            "zip_with(bands, hundredths, (band, share) -> struct(band AS band, share / 100 AS pct))"
        ),
    )
    chart_fields = "start_date IS NULL, start_date, cohort, assid, section, item, assessment, name, boys, girls, bands"
    chart_arrays = summarise(
        charts,
        ["scope_id", "level", "pid"],
        charts=f"sort_array(collect_list(struct({chart_fields})))",
    )
    section_exprs = (
        f"transform(filter(charts, chart -> chart.section = '{section}'),"
        f" chart -> struct(chart.cohort, {fields}, chart.bands)) AS {section}"
        for section, fields in _SECTION_FIELDS.items()
    )
    headcount_exprs = (
        f"aggregate(charts, 0L, (total, chart) -> total + if(chart.section = 'baseline', chart.{name}, 0)) AS {name}"
        for name in ("boys", "girls")
    )
    scope_names = (
        get_school_scopes(tables)
        .select(*SCOPE_KEY, "name")
        .distinct()
        .withColumn("name", capitalised("name"))
    )
    return (
        chart_arrays.where("array_contains(charts.section, 'progress')")
        .join(scope_names, list(SCOPE_KEY))
        .join(
            programmes.get_programme_headers(tables.programmes).withColumnRenamed(
                "name", "programme"
            ),
            "pid",
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "name",
            "programme",
            "year",
            "partner",
            *headcount_exprs,
            *section_exprs,
        )
    )


def _group_charts_by_scope(charts: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Repartition the charts by scope, shuffling them as compact JSON because it is smaller than a wide row."""
    value_columns = [name for name in charts.columns if name not in SCOPE_KEY]
    details = struct(
        *(
            col(name).alias(letter)
            for name, letter in zip(value_columns, ascii_lowercase)
        )
    )
    serialised = charts.select(*SCOPE_KEY, to_json(details).alias("details"))
    parsed_details = from_json("details", charts.select(details).schema[0].dataType)
    repartitioned = repartition_by_row_count(
        serialised, *SCOPE_KEY, sized_by=sized_by, weight=_CHART_WEIGHT
    )
    return repartitioned.select(*SCOPE_KEY, inline(array(parsed_details))).toDF(
        *SCOPE_KEY, *value_columns
    )


def _build_charts(student_counts: DataFrame, school_paths: DataFrame) -> DataFrame:
    """Return one row per scope and chart, with the names of its `bands` and their shares in `hundredths` of a percent.

    Counts are pre-aggregated across classes and, for non-baseline assessments, across sex and language.
    No chart spans more than one district, programme or cohort, so a single shuffle of the school totals
    serves all four scopes and all sections.
    """
    group_columns = ["pid", "assid", "baseline", "cohort", "sex", "language", "band"]
    chart_inputs = with_language(student_counts).withColumns(
        {name: when(col("baseline"), col(name)) for name in ("sex", "language")}
    )
    per_school = summarise(
        chart_inputs,
        ["sid", *group_columns],
        num="sum(num)",
        participants="sum(participants)",
    )
    school_totals, ancestors = materialize_all(
        per_school.sortWithinPartitions("sid", *group_columns),
        school_paths.select("sid", "l1_id", "l2_id", "l3_id", "btype"),
    )
    schools = join_school_paths(school_totals, ancestors)
    scope_rows = explode_scopes(
        repartition_by_row_count(
            schools,
            "l1_id",
            "pid",
            "cohort",
            sized_by=school_totals,
            weight=_TALLY_WEIGHT,
        )
    )

    sections_expr = f"""stack(4, 'progress', '', assid,
                            'baseline', '', NULL,
                            'gender', {GENDER}, NULL,
                            'language', language, NULL) AS (section, item, assid)"""
    section_rows = scope_rows.selectExpr("* EXCEPT (assid)", sections_expr)
    band_counts = summarise(
        section_rows.where("item IS NOT NULL AND (baseline OR section = 'progress')"),
        [*SCOPE_KEY, *_CHART_KEYS, "l1_id", "band"],
        students="sum(num)",
        participants="sum(participants)",
        boys="sum(if(sex = 'male', participants, 0))",
        girls="sum(if(sex = 'female', participants, 0))",
    )
    charts = summarise(
        band_counts,
        ["scope_id", "level", *_CHART_KEYS, "l1_id"],
        boys="sum(if(section = 'baseline', boys, NULL))",
        girls="sum(if(section = 'baseline', girls, NULL))",
        total="sum(participants)",
        counts="sort_array(collect_list(struct(band, students)) FILTER (WHERE band IS NOT NULL))",
    )
    share_expr = rounded_quotient("10000 * entry.students", "total")
    # Keep baseline charts even without bands, since they hold the cohort's counts of boys and girls.
    return charts.where("size(counts) > 0 OR section = 'baseline'").selectExpr(
        "* EXCEPT (l1_id, total, counts)",
        "counts.band AS bands",
        f"transform(counts, entry -> {share_expr}) AS hundredths",
    )


def flatten_percentages(reports: DataFrame) -> DataFrame:
    """Flatten the reports to one row per percentage, each with its document's header columns."""
    sections_expr = ", ".join(
        f"transform({section}, chart -> struct('{section}' AS section, chart.cohort, {item} AS item, chart.bands))"
        for section, item in _SECTION_ITEMS.items()
    )
    header_columns = ("name", "programme", "boys", "girls")
    charts = reports.selectExpr(
        *_DOCUMENT_KEYS, *header_columns, f"inline(concat({sections_expr}))"
    )
    return charts.selectExpr(
        *_DOCUMENT_KEYS, "section", "cohort", "item", "inline(bands)", *header_columns
    )
