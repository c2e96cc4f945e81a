"""Parse TIFF and JPEG tags using the image file directory (IFD) layout of the TIFF 6.0 and Exif standards."""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.functions import ColumnOrName
from rollbook.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

ASCII = 2
RATIONAL = 5
UNDEFINED = 7
SIGNED_RATIONAL = 10

# The `struct` format for one value of each field type, and the tags that point to a sub-IFD.
_FIELD_TYPE_FORMATS = dict(
    enumerate(["B", "s", "H", "I", "II", "b", "s", "h", "i", "ii", "f", "d", "I"], 1)
)
_SUB_IFD_POINTERS = {
    ("Image", 0x8769): "Exif",
    ("Image", 0x8825): "GPS",
    ("Exif", 0xA005): "Interoperability",
}
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
# JPEG markers: APP0 (JFIF), APP1 (Exif), and end of image and start of scan, after which there are no tags.
_APP0 = 0xE0
_APP1 = 0xE1
_LAST_MARKERS = (0xD9, 0xDA)

_TAG_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "image": pa.int32(),
            "directory": pa.string(),
            "tag": pa.int32(),
            "field_type": pa.int32(),
            "text": pa.string(),
            "numbers": pa.list_(pa.int64()),
        }
    )
)


def extract_exif_tags(
    content: ColumnOrName, tag_filter: Collection[tuple[str, int]] | None = None
) -> Column:
    """Extract each file's tags as an array of (image, directory, tag, field_type, text, numbers).

    `image` is the zero-based index in the IFD chain; index 1 is usually the thumbnail. If `tag_filter`
    lists (directory, tag) pairs, only the last occurrence of each in the first image is returned, and a
    JPEG's Exif segment must be in the standard position. A rational is stored as two consecutive numbers.
    Truncated tags are skipped, and unsupported file formats return an empty array.
    """
    tag_filter = None if tag_filter is None else frozenset(tag_filter)

    def parse_tags(file: bytes) -> list[tuple]:
        if tag_filter is None:
            return list(_iter_tags(_extract_tiff(file, anywhere=True)))
        first_image_tags = takewhile(
            lambda tag: tag[0] == 0,
            _iter_tags(_extract_tiff(file, anywhere=False), tag_filter),
        )
        return list({tag[1:3]: tag for tag in first_image_tags}.values())

    def parse_batch(files: pa.Array) -> pa.Array:
        return pa.array(
            [parse_tags(file.as_py() or b"") for file in files], _TAG_LIST_TYPE
        )

    # Mark the UDF nondeterministic so the optimizer does not re-parse a file for each filter on the result.
    return arrow_udf(parse_batch, from_arrow_type(_TAG_LIST_TYPE)).asNondeterministic()(
        content
    )


def _extract_tiff(content: bytes, anywhere: bool) -> bytes:
    """Return the bytes after a JPEG's Exif header, or non-JPEG content unchanged.

    Only JFIF segments may precede the Exif segment, unless `anywhere` is set.
    """
    if not content.startswith(b"\xff\xd8"):
        return content
    pos = 2
    while (
        len(marker := content[pos : pos + 2]) == 2
        and marker[0] == 0xFF
        and marker[1] not in _LAST_MARKERS
    ):
        if marker[1] == _APP1 and content.startswith(b"Exif", pos + 4):
            return content[pos + 10 :]
        if marker[1] != _APP0 and not anywhere:
            break
        pos += (
            1
            if marker[1] == 0xFF
            else 2 + int.from_bytes(content[pos + 2 : pos + 4], "big")
        )
    return b""


def _iter_tags(tiff: bytes, tag_filter: frozenset | None = None) -> Iterator[tuple]:
    """Yield tags from the IFD chain and its sub-IFDs. Each IFD is visited once, which guards against cycles."""
    byte_order = _BYTE_ORDERS.get(tiff[:4])
    image_index = 0
    ifd_offset = _read_int(tiff, byte_order + "I", 4) if byte_order else 0
    visited = {0}
    while ifd_offset not in visited:
        ifd_offsets = {"Image": ifd_offset}
        for directory in ("Image", *_SUB_IFD_POINTERS.values()):
            if ifd_offsets.get(directory, 0) in visited:
                continue
            visited.add(ifd_offsets[directory])
            for tag, field_type, value in _iter_ifd_entries(
                tiff, byte_order, ifd_offsets[directory]
            ):
                key = directory, tag
                if tag_filter is None or key in tag_filter:
                    yield image_index, *key, field_type, *_decode_value(
                        bytes(value), byte_order, field_type
                    )
                if key in _SUB_IFD_POINTERS and (
                    offsets := _decode_value(bytes(value), byte_order, field_type)[1]
                ):
                    ifd_offsets[_SUB_IFD_POINTERS[key]] = offsets[0]
        entries_end = (
            ifd_offset + 2 + 12 * _read_int(tiff, byte_order + "H", ifd_offset)
        )
        image_index = image_index + 1
        ifd_offset = _read_int(tiff, byte_order + "I", entries_end)


def _read_int(tiff: bytes, fmt: str, offset: int) -> int:
    return (
        struct.unpack_from(fmt, tiff, offset)[0]
        if 0 < offset <= len(tiff) - struct.calcsize(fmt)
        else 0
    )


def _iter_ifd_entries(
    tiff: bytes, byte_order: str, ifd_offset: int
) -> Iterator[tuple[int, int, memoryview]]:
    """Yield (tag, field type, value bytes) for each entry of an IFD, skipping truncated entries."""
    for entry_offset in range(ifd_offset + 2, len(tiff) - 11, 12)[
        : _read_int(tiff, byte_order + "H", ifd_offset)
    ]:
        tag, field_type, count, offset = struct.unpack_from(
            byte_order + "HHII", tiff, entry_offset
        )
        if field_type in _FIELD_TYPE_FORMATS:
            size = count * struct.calcsize(byte_order + _FIELD_TYPE_FORMATS[field_type])
            value_start = offset if size > 4 else entry_offset + 8
            if value_start + size <= len(tiff):
                yield tag, field_type, memoryview(tiff)[
                    value_start : value_start + size
                ]


def _decode_value(
    value: bytes, byte_order: str, field_type: int
) -> tuple[str | None, list[int] | None]:
    if field_type in (ASCII, UNDEFINED):
        return (value.partition(b"\0")[0] if field_type == ASCII else value).decode(
            "latin-1"
        ), None
    numbers = [
        number
        for item in struct.iter_unpack(
            byte_order + _FIELD_TYPE_FORMATS[field_type], value
        )
        for number in item
    ]
    return (
        (", ".join(map(repr, numbers)), None)
        if _FIELD_TYPE_FORMATS[field_type] in "fd"
        else (None, numbers)
    )
