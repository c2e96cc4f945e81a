"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from rollbook.operators.skew import BROADCAST_LIMIT_CONF, GROUP_LIMIT_CONF
from rollbook.plans.assessment.results import participants, compute_results
from rollbook.plans.stories import photos, visits
from rollbook.registry import discover_batch_jobs
from rollbook.session import settings
from rollbook.sources.tables import Tables


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(df_or_job_name):
        df = (
            discover_batch_jobs()[df_or_job_name](spark, small_data)
            if isinstance(df_or_job_name, str)
            else df_or_job_name
        )
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "scope_enrolment",
        "band_progress",
        "learning_gain",
        "facility_rollup",
        "schools_within_radius",
    ],
)
def test_reports_need_no_broadcast_cross_join_or_python_udf(spark, plan_of, name):
    with settings(spark, {BROADCAST_LIMIT_CONF: 0}):
        assert not re.search(
            "Broadcast|Cartesian|NestedLoop|Python|SinglePartition", plan_of(name)
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("language_counts")
    assert "EqualTo(status,1), EqualTo(ayid,102)" in plan
    assert "ReadSchema: struct<stuid:bigint,mt:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["story_totals", "story_field_checks", "facility_consensus", "duplicate_stories"],
)
def test_unused_photo_bytes_are_pruned_from_scan(plan_of, name):
    assert not re.search("ReadSchema:.*content", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["verified_album", "reused_photos", "photo_metadata", "photo_location_check"],
)
def test_photo_bytes_are_decoded_at_most_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        r"\) Exchange\nInput.*(content|files?)#", plan.replace("hash_file", "")
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) <= 1


def test_report_catalog_reads_only_file_paths(plan_of):
    assert re.findall("ReadSchema: (.*)", plan_of("report_catalog")) == [
        "struct<file_path:string>"
    ]


def test_evaluations_are_shuffled_once_for_aggregation_and_student_join(
    spark, small_data, plan_of
):
    tables = Tables(spark, small_data)
    assert (
        len(
            re.findall(
                r"\) Exchange",
                plan_of(compute_results(tables).join(tables.students, "stuid")),
            )
        )
        == 2
    )


def test_evaluations_are_not_sorted_to_find_the_best_grade(spark, small_data, plan_of):
    assert "Sort" not in plan_of(compute_results(Tables(spark, small_data)))


@pytest.mark.parametrize("other_grades", [0, 150])
def test_best_grade_is_independent_of_grade_cardinality(spark, made_up, other_grades):
    grades_by_student = {
        1: ["B", " A+", "a"],
        2: ["é", "z", " "],
        3: [None, ""],
        4: ["distinction", "distinct", "😀"],
    }
    grades_by_student |= {100 + i: [str(i)] for i in range(other_grades)}
    evaluations = [
        {"stuid": stuid, "qid": qid, "grade": grade}
        for stuid in grades_by_student
        for qid, grade in enumerate(grades_by_student[stuid])
    ]
    data_dir = made_up(
        questions=[{"qid": qid, "assid": 1} for qid in range(3)],
        evaluations=evaluations,
    )
    best_grades_df = (
        compute_results(Tables(spark, data_dir))
        .where("stuid < 100")
        .select("stuid", "grade")
    )
    assert dict(best_grades_df.collect()) == {1: "A+", 2: "z", 3: None, 4: "distinct"}


def test_without_broadcasts_enrolments_are_shuffled_by_class_and_by_student_only(
    spark, small_data, plan_of
):
    tables = Tables(spark, small_data)
    unknown_size_df = tables.classes.rdd.toDF(tables.classes.schema)
    shuffle_keys = re.findall(
        r"hashpartitioning\(([^)]*), \d+\)",
        plan_of(participants(tables.replacing(classes=unknown_size_df))),
    )
    assert (
        sorted(re.sub(r"#\d+L?", "", key) for key in shuffle_keys)
        == ["bid"] * 2 + ["clid"] * 2 + ["stuid"] * 3
    )


def test_baseline_question_filter_is_pushed_down_to_evaluations_scan(plan_of):
    assert re.search(
        r"evaluations.parquet\]\nPushedFilters: \[In\(qid", plan_of("baseline_cohort")
    )


@pytest.mark.parametrize(
    "report", [photos.approved, photos.register, visits.repeated_posts]
)
def test_stories_are_read_once_even_with_hot_key_detection(spark, small_data, report):
    stories_df = Tables(spark, small_data).stories
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with settings(spark, {GROUP_LIMIT_CONF: 1}):
        report(stories_df.mapInArrow(count_rows, stories_df.schema)).collect()
    assert rows_read.value == stories_df.count()


def test_photo_contents_are_fetched_without_rehashing(spark, small_data, plan_of):
    stories_df = Tables(spark, small_data).stories
    plan = plan_of(
        photos.get_distinct_photo_contents(stories_df, photos.register(stories_df))
    )
    assert "md5" not in plan and len(re.findall(r"\) Exchange", plan)) == 1
