"""Uploaded photos: content hashing, albums, reuse detection and Exif metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.exif import (
    ASCII,
    RATIONAL,
    SIGNED_RATIONAL,
    UNDEFINED,
    extract_exif_tags,
)
from rollbook.functions.exif_names import TAG_NAMES, VALUE_NAMES
from rollbook.functions.forms import parse_date, visit_date
from rollbook.functions.points import haversine_km, with_point
from rollbook.operators.frames import summarise
from rollbook.operators.ranking import with_row_number
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.stories.answers import deduplicate_stories
from rollbook.workspace import materialize

PHOTO_SLOTS = 5
ALBUM_URL = "/uploaded_images/school_pics_hash/"

# These two expressions read only the file names, never the binary content.
PHOTO_NAMES_SQL = f"filter(slice(files.name, 1, {PHOTO_SLOTS}), name -> name != '')"
PHOTO_COUNT_SQL = f"coalesce(array_size({PHOTO_NAMES_SQL}), 0)"

_CAMERA_TAGS = {
    "Make": ("Image", 0x010F),
    "Model": ("Image", 0x0110),
    "Orientation": ("Image", 0x0112),
    "DateTimeOriginal": ("Exif", 0x9003),
    "GPSLatitudeRef": ("GPS", 1),
    "GPSLatitude": ("GPS", 2),
    "GPSLongitudeRef": ("GPS", 3),
    "GPSLongitude": ("GPS", 4),
}
_STANDARD_TAGS = {
    (directory, tag): name
    for directory, names in TAG_NAMES.items()
    for tag, name in names.items()
}


def _explode_uploads(stories: DataFrame) -> DataFrame:
    slots = stories.selectExpr(
        "*", f"posexplode(slice(files, 1, {PHOTO_SLOTS})) AS (index, file)"
    )
    return slots.where("file.name != ''").selectExpr(
        *(name for name in stories.columns if name != "files"),
        "index + 1 AS slot",
        "file.name AS original_file",
        "coalesce(file.content, X'') AS content",
        "file.verified",
    )


def uploads(stories: DataFrame) -> DataFrame:
    """Return one row per filled photo slot of each story row, without deduplicating redelivered stories.

    `hash_file`, the stored file name, is derived only from the content. `verified` is the moderation decision.
    """
    return _explode_uploads(stories).selectExpr(
        "*", "concat(md5(content), '.jpg') AS hash_file"
    )


def register(stories: DataFrame) -> DataFrame:
    """Materialize one row per upload, pending moderation. This is the only step that hashes the photos."""
    return materialize(
        deduplicate_stories(
            uploads(stories),
            "slot",
            "sid",
            "original_file",
            "hash_file",
            "'N' AS verified",
        )
    )


def get_distinct_photo_contents(
    stories: DataFrame, registered_photos: DataFrame
) -> DataFrame:
    """Return one (hash_file, content) row per distinct photo in `registered_photos`.

    One upload per hash is selected using metadata alone, and only that upload's content is fetched.
    """
    canonical_uploads = summarise(
        registered_photos, ["hash_file"], owner="min(struct(story_id, slot))"
    ).select("hash_file", "owner.*")
    slots = _explode_uploads(stories.select("story_id", "files"))
    photo_contents = slots.join(
        broadcast_if_small(materialize(canonical_uploads)), ["story_id", "slot"]
    )
    return photo_contents.dropDuplicates(["story_id", "slot"]).select(
        "hash_file", "content"
    )


def decisions(stories: DataFrame) -> DataFrame:
    """Return the uploads' moderation decisions as (story_id, slot, verified), without reading photo content."""
    exploded_decisions = stories.selectExpr(
        "story_id", "posexplode(files.verified) AS (index, verified)"
    )
    return exploded_decisions.selectExpr("story_id", "index + 1 AS slot", "verified")


def approved(stories: DataFrame) -> DataFrame:
    """Build school albums from the submitted forms, using the moderation decisions recorded on them."""
    return build_albums(uploads(stories))


def build_albums(photos: DataFrame) -> DataFrame:
    """Return each school's approved photos with their `url`, numbered in story and slot order."""
    approved_photos = photos.where("verified = 'Y' AND sid IS NOT NULL")
    photo_urls = approved_photos.selectExpr(
        "story_id", "slot", "sid", f"concat('{ALBUM_URL}', hash_file) AS url"
    ).distinct()
    return with_row_number(photo_urls, ["sid"], ["story_id", "slot"])


def find_reused_photos(stories: DataFrame) -> DataFrame:
    """Find non-empty photos submitted with more than one story, along with the earliest story for each."""
    photos = (
        uploads(stories).selectExpr("*", "length(content) AS size").where("size > 0")
    )
    # A bitmask of slots counts each upload once, even if its story was redelivered.
    group_keys = ["hash_file", "sid", "story_id", "received_at", "size"]
    return summarise(
        summarise(photos, group_keys, slots="bit_or(shiftleft(1, slot))"),
        ["hash_file"],
        uploads="sum(bit_count(slots))",
        stories="count(*)",
        schools="count(DISTINCT sid)",
        bytes="bigint(max(size))",
        first_story_id="min(struct(received_at, story_id)).story_id",
    ).where("stories > 1")


def with_camera_details(photos: DataFrame) -> DataFrame:
    """Replace `content` with make, model, orientation, taken, lon and lat columns, each null if unreadable."""

    def tag_sql(name: str) -> str:
        directory, tag_id = _CAMERA_TAGS[name]
        return f"get(filter(tags, t -> t.directory = '{directory}' AND t.tag = {tag_id}), 0) AS {name}"

    def decimal_degrees_sql(tag_name: str, negative_ref: str) -> str:
        numbers_sql = f"{tag_name}.numbers"
        dms_terms = (
            f"try_divide(get({numbers_sql}, {2 * i}), get({numbers_sql}, {2 * i + 1})) / {60**i}"
            for i in range(3)
        )
        return f"if({tag_name}Ref.text = '{negative_ref}', -1, 1) * ({' + '.join(dms_terms)})"

    passthrough_columns = [name for name in photos.columns if name != "content"]
    photos_with_tags = photos.withColumn(
        "tags", extract_exif_tags("content", _CAMERA_TAGS.values())
    )
    return photos_with_tags.selectExpr(
        *passthrough_columns, *map(tag_sql, _CAMERA_TAGS)
    ).selectExpr(
        *passthrough_columns,
        "Make.text AS make",
        "Model.text AS model",
        "try_cast(get(Orientation.numbers, 0) AS int) AS orientation",
        "DateTimeOriginal.text AS taken",
        f"{decimal_degrees_sql('GPSLongitude', 'W')} AS lon",
        f"{decimal_degrees_sql('GPSLatitude', 'S')} AS lat",
    )


def extract_camera_details(stories: DataFrame) -> DataFrame:
    """Return the camera metadata of each upload, omitting uploads that have none."""
    details = with_camera_details(
        uploads(stories).select("story_id", "slot", "content")
    )
    return details.dropna("all", subset=details.columns[2:]).distinct()


def all_tags(files: DataFrame, *keys: str) -> DataFrame:
    """Return one row per tag of every image in each file's `content`, with its printable `value` and decoded `meaning`.

    `keys` are the columns that identify a file. Non-standard tags are included with a null `name`.
    """
    name_entries = ", ".join(
        f"'{directory} {tag}', '{name}'"
        for (directory, tag), name in _STANDARD_TAGS.items()
    )
    meaning_entries = ", ".join(
        f"'{name} {code}', '{meaning}'"
        for name, codes in VALUE_NAMES.items()
        for code, meaning in codes.items()
    )
    joined_numbers_sql = "array_join(numbers, ', ')"
    value_sql = rf"""CASE WHEN field_type = {ASCII} OR text RLIKE r'\A\p{{Print}}*\z' THEN text
                      WHEN text RLIKE r'\AASCII\x00{{3}}' THEN replace(substring(text, 9), chr(0), '')
                      WHEN field_type = {UNDEFINED} THEN concat('0x', hex(encode(text, 'ISO-8859-1')))
                      WHEN field_type IN ({RATIONAL}, {SIGNED_RATIONAL})
                           THEN regexp_replace({joined_numbers_sql}, r'(-?\d+), (-?\d+)', '$1/$2')
                      ELSE {joined_numbers_sql} END AS value"""
    files_with_tags = files.select(*keys, extract_exif_tags("content").alias("tags"))
    # Deduplicate before exploding the tags, to shuffle one row per photo instead of one per tag.
    tags = files_with_tags.distinct().selectExpr(*keys, "inline(tags)")
    named_tags = tags.selectExpr(
        *keys,
        "image",
        "directory",
        "tag",
        f"map({name_entries})[concat(directory, ' ', tag)] AS name",
        value_sql,
    )
    return named_tags.selectExpr(
        "*", f"map({meaning_entries})[concat(name, ' ', value)] AS meaning"
    )


def check_photo_locations(
    stories: DataFrame, schools: DataFrame, max_distance_km: float
) -> DataFrame:
    """Return each photo's distance from the school, the days between visit and capture, and a `verdict`."""
    photos = uploads(stories.withColumn("visited", visit_date("dateofvisit")))
    details = with_camera_details(
        photos.select("story_id", "slot", "sid", "visited", "content")
    ).distinct()
    school_locations = with_point(schools.select("sid", "coord")).toDF(
        "sid", "school_lon", "school_lat"
    )
    photo_distances = details.join(school_locations, "sid", "left").withColumns(
        {
            "km": haversine_km("lon", "lat", "school_lon", "school_lat"),
            "day": parse_date("taken", ":"),
        }
    )
    verdict_sql = f"""CASE WHEN km > {max_distance_km} THEN 'far'
                       WHEN days != 0 THEN 'other_day'
                       WHEN km IS NULL OR days IS NULL THEN 'unknown'
                       ELSE 'consistent' END AS verdict"""
    offsets = photo_distances.selectExpr(
        "story_id", "slot", "sid", "km", "datediff(day, visited) AS days"
    )
    return offsets.selectExpr("*", verdict_sql)
