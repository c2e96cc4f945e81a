"""Visit form questions and their answers, which each story encodes as `field|answer,field|answer`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.sources.tables import Tables

# The answers that confirm a facility, in lower case, and the two possible verdicts.
POSITIVE_ANSWERS = ("yes", "available and functional", "available but not functional")
CONFIRMED, UNCONFIRMED = "Yes", "No or Not known"

CONSENSUS_AGGREGATES = {
    "answers": "count(*)",
    "verdict": f"if(bool_and(lower(answer) IN {POSITIVE_ANSWERS}), '{CONFIRMED}', '{UNCONFIRMED}')",
}


def field_name_sql(pair_expr: str) -> str:
    """Return SQL that extracts the field name from a `field|answer` pair, or null if there is no `|` delimiter."""
    return f"if(contains({pair_expr}, '|'), substring_index({pair_expr}, '|', 1), NULL)"


def deduplicate_stories(stories: DataFrame, *columns: str) -> DataFrame:
    """Select `story_id` and `columns`, dropping duplicates caused by redelivery.

    Redelivered rows are exact duplicates, so it is safe to project first, which avoids shuffling photos.
    """
    return stories.selectExpr("story_id", *columns).distinct()


def build_question_catalog(story_questions: DataFrame) -> DataFrame:
    """Return the latest question (sqid, qtext) for each form `field`."""
    questions = story_questions.where(
        "NOT display AND qfield IS NOT NULL"
    ).withColumnRenamed("qfield", "field")
    return summarise(
        questions, ["field"], sqid="max(sqid)", qtext="max_by(qtext, sqid)"
    )


def build_form_layout(story_questions: DataFrame) -> DataFrame:
    """Return one row per choice of each item shown on the school or preschool form; items without choices get `pos` 0."""
    items = story_questions.where("display AND hiertype IN (1, 2)")
    has_own_field = "qtype = 'checkbox' AND index IS NOT NULL"
    return items.selectExpr(
        "*", "posexplode_outer(choices) AS (index, choice)"
    ).selectExpr(
        "sqid",
        "coalesce(index + 1, 0) AS pos",
        "hiertype",
        "qtext",
        "qtype",
        f"if({has_own_field}, get(choice, 0), qfield) AS field",
        f"get(choice, if({has_own_field}, 1, 0)) AS label",
    )


def explode_answers(forms: DataFrame, questions: DataFrame) -> DataFrame:
    """Explode each form's `chkboxes` into one row per field found in the `questions` catalog, keeping its last `answer`.

    Fields are deduplicated within the row, so this needs no shuffle and also works on a streaming DataFrame.
    """
    passthrough_columns = [name for name in forms.columns if name != "chkboxes"]
    reversed_pairs = forms.selectExpr(
        *passthrough_columns, "reverse(split(chkboxes, ',')) AS pieces"
    )
    with_field_names = reversed_pairs.selectExpr(
        "*", f"transform(pieces, piece -> {field_name_sql('piece')}) AS fields"
    )
    exploded_fields = with_field_names.selectExpr(
        "*", "explode_outer(array_distinct(fields)) AS field"
    )
    matched_fields = exploded_fields.join(broadcast_if_small(questions), "field")
    answer_expr = "split_part(element_at(pieces, int(array_position(fields, field))), '|', 2) AS answer"
    return matched_fields.selectExpr(
        *passthrough_columns, "field", "sqid", "qtext", answer_expr
    )


def get_story_answers(tables: Tables) -> DataFrame:
    """Return the answers from all stories, including invalid stories."""
    return explode_answers(
        deduplicate_stories(tables.stories, "sid", "chkboxes"),
        build_question_catalog(tables.story_questions),
    )


def compute_consensus(answers: DataFrame) -> DataFrame:
    """Return the answer count and verdict per school and question text; the verdict is 'Yes' only if all answers are positive."""
    return summarise(
        answers.where("sid IS NOT NULL"), ["sid", "qtext"], **CONSENSUS_AGGREGATES
    )
