"""School visit history, duplicate detection and visit priorities, derived from stories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from rollbook.functions.forms import visit_date, visit_text
from rollbook.functions.text import null_if_empty, trimmed
from rollbook.operators.frames import summarise
from rollbook.operators.ranking import with_row_number
from rollbook.operators.skew import with_group_totals
from rollbook.plans.stories.answers import deduplicate_stories
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize


def items(stories: DataFrame) -> DataFrame:
    """Apply `extract_visit_items` to raw forms, treating empty dates and comments as null."""
    return extract_visit_items(
        stories.withColumns(
            {name: null_if_empty(name) for name in ("dateofvisit", "comments")}
        )
    )


def extract_visit_items(stories: DataFrame) -> DataFrame:
    """Return each school's distinct visit dates and all its comments, numbered in story order within each `kind`.

    `dated` is the number of stories that report the item's date, or 0 for a comment.
    """
    cleaned_stories = stories.where("sid IS NOT NULL").withColumns(
        {"day": visit_text("dateofvisit"), "comment": trimmed("comments")}
    )
    # Identical dates are deduplicated; comments are also keyed by story id, so identical comments stay separate.
    unpivoted_items = deduplicate_stories(
        cleaned_stories, "sid", "day", "comment"
    ).selectExpr(
        "sid",
        "story_id",
        "stack(2, 'date', day, 0L, 'comment', comment, story_id) AS (kind, value, own)",
    )
    grouped_items = summarise(
        unpivoted_items.where("value IS NOT NULL"),
        ["sid", "kind", "value", "own"],
        first="min(story_id)",
        dated="count_if(kind = 'date')",
    )
    return with_row_number(
        materialize(grouped_items), ["sid", "kind"], ["first"]
    ).select("sid", "kind", "pos", "value", "dated")


def digest(stories: DataFrame) -> DataFrame:
    """Return `items` with a `visits` column that counts each school's dated visits."""
    return with_group_totals(
        items(stories), ["sid"], ["kind", "pos"], visits="sum(dated)"
    ).drop("dated")


def repeated_posts(stories: DataFrame) -> DataFrame:
    """Find duplicate stories: those with the same school, e-mail address and visit date as an earlier one."""
    keyed_stories = stories.withColumns(
        {"visitor": lower(trimmed("email")), "day": visit_text("dateofvisit")}
    )
    posts = deduplicate_stories(
        keyed_stories.where("sid IS NOT NULL AND visitor != '' AND day != ''"),
        "sid",
        "visitor",
        "day",
        "received_at",
    )
    posts_with_original = with_group_totals(
        posts,
        ["sid", "visitor", "day"],
        ["story_id"],
        original="min(struct(received_at, story_id))",
        posts="count(*)",
    )
    return posts_with_original.where("story_id != original.story_id").selectExpr(
        "story_id", "original.story_id AS original_id", "sid", "posts"
    )


def rank_overdue_schools(tables: Tables, gender_counts: DataFrame) -> DataFrame:
    """Rank open schools within each boundary by `last_visit`: never visited first, then least recently visited.

    Ties are broken by student count, largest first. Visits dated after their story was received are ignored.
    """
    received_date_sql = "date_from_unix_date(int(unix_seconds(received_at) div 86400))"
    dated_stories = tables.stories.withColumn("visited", visit_date("dateofvisit"))
    last_visits = summarise(
        dated_stories,
        ["sid"],
        last_visit=f"max(if(visited <= {received_date_sql}, visited, NULL))",
    )
    schools = (
        tables.schools.where("status != 0")
        .join(last_visits, "sid", "left")
        .join(gender_counts, "sid", "left")
        .selectExpr("sid", "bid", "last_visit", "coalesce(boys + girls, 0) AS students")
    )
    schools_with_sort_key = materialize(schools).selectExpr(
        "*", "-students AS smallness"
    )
    return with_row_number(
        schools_with_sort_key, ["bid"], ["last_visit", "smallness", "sid"]
    ).drop("smallness")
