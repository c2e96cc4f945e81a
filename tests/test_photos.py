"""Tests for the photo jobs, using image files built from raw bytes. Cameras and locations are synthetic."""

import hashlib
import random
import struct

import pytest

from rollbook.definitions import load_definition
from rollbook.plans.stories import jobs, photos
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

TAKEN_AT = "2023:02:01 10:30:00"
CAMERA_DETAILS = ("Lumé Optics", "Z1", 6, TAKEN_AT, -70.5, 28.26)


def make_tiff(
    byte_order="<", latitude=(28, 1, 15, 1, 360, 10), taken=TAKEN_AT
) -> tuple[bytes, list[int]]:
    """Return a TIFF header encoding CAMERA_DETAILS and the minimum file length needed to read each value."""
    exif_offset = 74
    gps_offset = 104
    heap_offset = 158
    heap = bytearray()

    def pack_entry(tag, field_type, count, value):
        if len(value) > 4:
            heap.extend(value)
            value = struct.pack(byte_order + "I", heap_offset + len(heap) - len(value))
        return struct.pack(byte_order + "HHI4s", tag, field_type, count, value)

    def pack_text_entry(tag, value):
        return pack_entry(tag, 2, len(value) + 1, value.encode("latin-1") + b"\0")

    def pack_ifd(*entries):
        return (
            struct.pack(byte_order + "H", len(entries)) + b"".join(entries) + bytes(4)
        )

    header = (b"II*\0" if byte_order == "<" else b"MM\0*") + struct.pack(
        byte_order + "I", 8
    )
    header += pack_ifd(
        pack_text_entry(0x010F, "Lumé Optics\0junk"),
        pack_text_entry(0x0110, "Z1"),
        pack_entry(0x0112, 3, 1, struct.pack(byte_order + "H", 6)),
        pack_entry(0x8769, 4, 1, struct.pack(byte_order + "I", exif_offset)),
        pack_entry(0x8825, 4, 1, struct.pack(byte_order + "I", gps_offset)),
    )
    make_end = heap_offset + len(heap)
    header += pack_ifd(
        pack_entry(0x9000, 7, 4, b"0230"), pack_text_entry(0x9003, taken)
    )
    taken_end = heap_offset + len(heap)
    header += pack_ifd(
        pack_text_entry(1, "N"),
        pack_entry(2, 5, 3, struct.pack(byte_order + "6I", *latitude)),
        pack_text_entry(3, "W"),
        pack_entry(4, 5, 3, struct.pack(byte_order + "6I", 70, 1, 30, 1, 0, 1)),
    )
    assert len(header) == heap_offset
    return header + heap, [make_end, 34, 46, taken_end, taken_end + 48, taken_end + 24]


def make_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def make_jpeg(header: bytes, *leading_segments: bytes) -> bytes:
    return (
        b"\xff\xd8"
        + b"".join(leading_segments)
        + make_jpeg_segment(0xE1, b"Exif\0\0" + header)
        + b"\xff\xd9"
    )


def make_stories_with_uploads(contents, **fields):
    return [
        {
            "story_id": index,
            "files": [{"name": "upload.bin", "content": content}],
            **fields,
        }
        for index, content in enumerate(contents)
    ]


def test_reads_metadata_from_tiff_and_jpeg_in_both_byte_orders(spark, made_up):
    jfif = (
        make_jpeg_segment(0xE0, b"JFIF\0" + bytes(9)),
        make_jpeg_segment(0xE0, b"JFXX\0\x10"),
    )
    headers = [make_tiff("<")[0], make_tiff(">")[0]]
    readable = [
        *headers,
        *(make_jpeg(header) for header in headers),
        *(make_jpeg(header, *jfif) for header in headers),
    ]
    unreadable = [b"", None, b"\x89PNG\r\n\x1a\n" + headers[0]]
    unreadable += [b"\xff\xd8" + jfif[0], b"\xff\xd8\xff\xe0", b"II*\0" + b"\xff" * 40]
    stories = make_stories_with_uploads(readable + unreadable)
    metadata_df = jobs.photo_metadata(spark, made_up(stories=stories + stories[:1]))
    assert_same_rows(
        collect_sorted_rows(metadata_df),
        [(index, 1, *CAMERA_DETAILS) for index in range(len(readable))],
    )


def test_truncated_file_yields_exactly_its_complete_values(spark, made_up):
    tiff, min_lengths = make_tiff(">")
    lengths = range(len(tiff) + 1)
    expected = [
        (
            length,
            1,
            *(
                value if length >= min_length else None
                for value, min_length in zip(CAMERA_DETAILS, min_lengths)
            ),
        )
        for length in lengths
        if length >= min(min_lengths)
    ]
    data_dir = made_up(
        stories=make_stories_with_uploads(tiff[:length] for length in lengths)
    )
    assert_same_rows(
        collect_sorted_rows(jobs.photo_metadata(spark, data_dir)), expected
    )


def test_zero_denominator_nulls_only_the_affected_coordinate(spark, made_up):
    data_dir = made_up(
        stories=make_stories_with_uploads([make_tiff(latitude=(28, 1, 15, 1, 0, 0))[0]])
    )
    assert collect_sorted_rows(jobs.photo_metadata(spark, data_dir), "lon", "lat") == [
        (-70.5, None)
    ]


def test_reads_metadata_from_photo_directory(spark, tmp_path):
    (tmp_path / "a.jpg").write_bytes(make_jpeg(make_tiff()[0]))
    files_df = spark.read.load(str(tmp_path), "binaryFile").select("content")
    assert_same_rows(
        collect_sorted_rows(photos.with_camera_details(files_df)), [CAMERA_DETAILS]
    )


def test_tag_dump_round_trips_tags(spark, made_up):
    data_dir = made_up(
        stories=make_stories_with_uploads([make_jpeg(make_tiff()[0])]) * 2
    )
    assert collect_sorted_rows(
        jobs.photo_tag_dump(spark, data_dir),
        "directory",
        "tag",
        "name",
        "value",
        "meaning",
    ) == [
        ("Exif", 0x9000, "ExifVersion", "0230", None),
        ("Exif", 0x9003, "DateTimeOriginal", TAKEN_AT, None),
        ("GPS", 1, "GPSLatitudeRef", "N", None),
        ("GPS", 2, "GPSLatitude", "28/1, 15/1, 360/10", None),
        ("GPS", 3, "GPSLongitudeRef", "W", None),
        ("GPS", 4, "GPSLongitude", "70/1, 30/1, 0/1", None),
        ("Image", 0x010F, "Make", "Lumé Optics", None),
        ("Image", 0x0110, "Model", "Z1", None),
        ("Image", 0x0112, "Orientation", "6", "right-top"),
        ("Image", 0x8769, "ExifIFDPointer", "74", None),
        ("Image", 0x8825, "GPSInfoIFDPointer", "104", None),
    ]


def make_multi_ifd_tiff(*ifds, last_link=0) -> bytes:
    """Build a TIFF with chained IFDs, each given as a list of (tag, field type, 4-byte value) entries."""
    tiff = b"II*\0\x08\0\0\0"
    for ifd_number, entries in enumerate(ifds, 1):
        tiff += struct.pack("<H", len(entries))
        tiff += b"".join(
            struct.pack("<HHI4s", tag, field_type, 1, value)
            for tag, field_type, value in entries
        )
        tiff += struct.pack(
            "<I", last_link if ifd_number == len(ifds) else len(tiff) + 4
        )
    return tiff


def test_tag_dump_follows_full_ifd_chain_and_stops_on_cycle(spark, made_up):
    tiff = make_multi_ifd_tiff(
        *([(0x0100, 1, bytes([width]))] for width in (200, 16, 8)), last_link=26
    )
    tags_df = jobs.photo_tag_dump(
        spark, made_up(stories=make_stories_with_uploads([tiff]))
    )
    assert collect_sorted_rows(tags_df, "image", "directory", "value") == [
        (0, "Image", "200"),
        (1, "Image", "16"),
        (2, "Image", "8"),
    ]


def test_tag_dump_lists_rare_private_and_float_tags_after_leading_segments(
    spark, made_up
):
    rare_tags = {
        0xFE: "NewSubfileType",
        0x100: "ImageWidth",
        0x103: "Compression",
        0x107: "Thresholding",
    }
    rare_tags |= {
        0x13D: "Predictor",
        0x142: "TileWidth",
        0x153: "SampleFormat",
        0x156: "TransferRange",
        0x200: "JPEGProc",
    }
    private_entries = [(0xFDE8, 11, struct.pack("<f", 1.5)), (0xFDE9, 13, b"\x07")]
    header = make_multi_ifd_tiff(
        [*((tag, 3, b"\x05") for tag in rare_tags), *private_entries]
    )
    leading_segments = (
        make_jpeg_segment(0xED, b"Photoshop 3.0\0"),
        b"\xff",
        make_jpeg_segment(0xE1, b"other metadata\0"),
    )
    tags_df = jobs.photo_tag_dump(
        spark,
        made_up(
            stories=make_stories_with_uploads([make_jpeg(header, *leading_segments)])
        ),
    )
    assert collect_sorted_rows(tags_df, "tag", "name", "value", "meaning") == [
        *(
            (tag, name, "5", "LZW" if name == "Compression" else None)
            for tag, name in rare_tags.items()
        ),
        (0xFDE8, None, "1.5", None),
        (0xFDE9, None, "7", None),
    ]


def test_randomly_corrupted_files_never_raise(spark, made_up):
    rng = random.Random(6)
    jpeg = make_jpeg(make_tiff()[0])
    corrupted_files = [
        bytes(rng.choice([byte] * 40 + [0, 7, 9, 255]) for byte in jpeg)
        for _ in range(3000)
    ]
    data_dir = made_up(
        stories=make_stories_with_uploads(corrupted_files, sid=1),
        schools=[{"sid": 1, "coord": "POINT(0 0)"}],
    )
    assert len(collect_sorted_rows(jobs.photo_location_check(spark, data_dir))) == len(
        corrupted_files
    )
    assert collect_sorted_rows(jobs.photo_tag_dump(spark, data_dir))


def test_location_check_classifies_photos_by_distance_and_date(spark, made_up):
    photo = make_tiff()[0]
    cases = {
        "consistent": (1, "1/2/23", photo),
        "far": (2, "3/2/23", photo),
        "other_day": (3, "3/2/23", photo),
        "unknown": (1, "1/2/23", make_tiff(taken="0000:00:00 00:00:00")[0]),
    }
    stories = [
        {
            "story_id": index,
            "sid": sid,
            "dateofvisit": visit_date,
            "files": [{"name": "a.jpg", "content": content}],
        }
        for index, (sid, visit_date, content) in enumerate(cases.values())
    ]
    schools = [
        {"sid": 1, "coord": "POINT(-70.5 28.26)"},
        {"sid": 2, "coord": "POINT(-70.5 29.26)"},
        {"sid": 3},
    ]
    checks_df = jobs.photo_location_check(
        spark, made_up(stories=stories, schools=schools)
    )
    assert_same_rows(
        collect_sorted_rows(checks_df, "verdict", "km", "days"),
        [
            ("consistent", 0.0, 0),
            ("far", 111.19492664, -2),
            ("other_day", None, -2),
            ("unknown", 0.0, None),
        ],
    )


def test_every_upload_is_checked_once(spark, medium_data):
    uploads = [
        row[:3]
        for row in run_sql(load_definition("photo_register"), medium_data).fetchall()
    ]
    assert_same_rows(
        collect_sorted_rows(
            jobs.photo_location_check(spark, medium_data), "story_id", "slot", "sid"
        ),
        uploads,
    )


@pytest.mark.parametrize("content", [b"same", None])
def test_duplicate_content_is_registered_per_upload_but_stored_once(
    spark, made_up, out_dir, content
):
    upload = {"name": "a.png", "content": content}
    data_dir = made_up(
        stories=[
            {
                "story_id": 1,
                "files": [
                    upload,
                    {"name": ""},
                    None,
                    {},
                    upload,
                    {"name": "sixth.png"},
                ],
            }
        ]
    )
    hash_file = hashlib.md5(content or b"").hexdigest() + ".jpg"
    assert collect_sorted_rows(
        jobs.photo_register(spark, data_dir, out_dir), "slot", "hash_file"
    ) == [(1, hash_file), (5, hash_file)]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/photo_store")) == [
        (hash_file, content or b"")
    ]


def test_camera_tag_dump_parses_original_files_like_uploads(spark, made_up):
    original = make_jpeg(
        make_tiff(">")[0], make_jpeg_segment(0xED, b"an earlier segment")
    )
    contents = [original, None, b"", b"GIF89a", original[:30]]
    data_dir = made_up(
        camera_files=[
            {"story_id": index, "content": content}
            for index, content in enumerate(contents)
        ]
    )
    tags_df = jobs.camera_tag_dump(spark, data_dir)
    assert collect_sorted_rows(tags_df.groupBy("story_id", "directory").count()) == [
        (0, "Exif", 2),
        (0, "GPS", 4),
        (0, "Image", 5),
    ]
    assert collect_sorted_rows(
        tags_df.where("name IN ('GPSLatitude', 'Make')"), "name", "value"
    ) == [
        ("GPSLatitude", "28/1, 15/1, 360/10"),
        ("Make", "Lumé Optics"),
    ]
