"""JSON news feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, transform

from rollbook.functions.forms import parse_date

SNIPPET_LENGTH = 100

# Each nesting level is read as a string and parsed separately, so a malformed entry or field nulls only its own value.
FEED_SCHEMA = "entry array<string>"
ENTRY_SCHEMA = "title string, content string, published string, link string"
TEXT_SCHEMA = "`$t` string"
LINK_SCHEMA = "rel string, href string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HTML_TAG_PATTERN = r"<\S[^>]*>"


def digest(site_files: DataFrame, max_entries: int) -> DataFrame:
    """Return the date, title, link and HTML-stripped snippet for the first `max_entries` entries of each well-formed feed."""
    # `from_json` ignores anything after the first value, so wrap the body in an array to detect trailing content.
    valid_feeds = site_files.where(
        "startswith(file_path, 'feeds/') AND json_array_length(concat('[', body, ', 0]')) = 2"
    )
    raw_entries = valid_feeds.withColumn(
        "feed", from_json("body", FEED_SCHEMA, _STRICT_JSON_OPTIONS)
    ).selectExpr(
        "file_path",
        f"posexplode(slice(feed.entry, 1, {int(max_entries)})) AS (index, raw)",
    )
    entry = from_json("raw", ENTRY_SCHEMA)
    fields = {
        name: from_json(entry[name], TEXT_SCHEMA)["$t"]
        for name in ("title", "content", "published")
    }
    links = transform(
        from_json(entry["link"], "array<string>"),
        lambda link: from_json(link, LINK_SCHEMA),
    )
    parsed_entries = raw_entries.withColumns(fields | {"links": links}).withColumn(
        "published", parse_date("published")
    )
    return parsed_entries.selectExpr(
        "file_path",
        "index + 1 AS pos",
        "published",
        "title",
        "get(filter(links, link -> link.rel = 'alternate'), 0).href AS link",
        f"left(regexp_replace(content, r'{_HTML_TAG_PATTERN}', ''), {SNIPPET_LENGTH}) AS snippet",
    )
