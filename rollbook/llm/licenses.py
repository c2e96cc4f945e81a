"""Fuzzy matching of short license notices in text.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one seed unchanged. An Aho-Corasick automaton finds all seeds in a single pass,
and the `regex` library's fuzzy matching then checks only a small window around each hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.arrays import (
    TokenizedWords,
    alphanumeric,
    get_data_and_offsets,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
)
from rollbook.llm.corpus import repartition_small_input


@dataclass(frozen=True)
class LicenseNotice:
    """A lowercase phrase, its license label, and the maximum edit distance allowed for a match."""

    phrase: str
    label: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.max_edits} edits do not suit the phrase {self.phrase!r}"
            )


# Common wordings of public licenses. Phrases that are one edit away from another license require an exact match.
LICENSE_NOTICES = (
    LicenseNotice("all rights reserved", "reserved", 2),
    LicenseNotice("alle rechte vorbehalten", "reserved", 2),
    LicenseNotice("todos los derechos reservados", "reserved", 3),
    LicenseNotice("tous droits réservés", "reserved", 2),
    LicenseNotice("apache license", "apache", 1),
    LicenseNotice("cc by", "cc-by"),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("cc0 1 0", "cc0"),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("attribution noncommercial", "cc-by-nc", 2),
    LicenseNotice("attribution noderivatives", "cc-by-nd", 2),
    LicenseNotice("attribution sharealike", "cc-by-sa", 2),
    LicenseNotice("general public license", "gpl", 2),
    LicenseNotice("affero general public license", "agpl", 2),
    LicenseNotice("lesser general public license", "lgpl", 2),
    LicenseNotice("free documentation license", "gfdl", 2),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("mit license", "mit"),
    LicenseNotice("under the mit license", "mit", 1),
    LicenseNotice("permission is hereby granted free of charge", "mit", 4),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("bsd license", "bsd"),
    LicenseNotice("into the public domain", "public-domain", 1),
)

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        ("edits", pa.int32()),
        ("similarity", pa.float64()),
        ("word", pa.int64()),
        ("start", pa.int64()),
        ("stop", pa.int64()),
    ]
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan the full text of each (doc_id, text) row and return doc_id, n_words, matches, labels and score.

    Texts are normalised to lowercase words separated by single spaces, where a word is a run of
    ASCII letters, digits and non-ASCII characters. Each match has a label, phrase, minimum edit
    distance, similarity, zero-based index of its first `word`, and the code point offsets `start`
    and `stop` of its words in the original text. When matches of the same notice share a word, the
    one with fewer edits is kept, with ties going to the earlier match.
    `labels` is distinct and sorted, and `score` is the highest similarity. A text with no matches,
    including a null or empty one, gets empty lists and a score of 0.
    """
    schema = (
        f"n_words bigint, matches array<{from_arrow_type(_MATCH_TYPE).simpleString()}>"
    )
    scan_udf = make_text_udf(lambda: _LicenseScanner(notices).scan, schema)
    scanned = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", scan_udf(make_valid_utf8("text")).alias("found")
    )
    return scanned.selectExpr(
        "doc_id",
        "found.*",
        "array_sort(array_distinct(found.matches.label)) AS labels",
        "coalesce(array_max(found.matches.similarity), 0D) AS score",
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            # Pad the phrase with spaces so that a match inside a longer word costs an edit.
            padded, num_seeds = f" {notice.phrase} ", notice.max_edits + 1
            escaped = regex.escape(padded)
            self._patterns.append(
                [
                    regex.compile(f"(?:{escaped}){{e<={edits}}}")
                    for edits in range(num_seeds)
                ]
            )
            seed_bounds = [len(padded) * i // num_seeds for i in range(num_seeds + 1)]
            for start, stop in zip(seed_bounds, seed_bounds[1:]):
                seeds[padded[start:stop]].append((notice_idx, stop))
        self._automaton = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._automaton.add_word(seed, postings)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        data, _ = get_data_and_offsets(pc.ascii_lower(texts))
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        is_word_char = alphanumeric(code_points)
        words = TokenizedWords.split(code_points, offsets, lambda _: is_word_char)
        cleaned = np.where(is_word_char, code_points, np.uint32(ord(" ")))
        keep_mask = is_word_char | np.roll(is_word_char, 1)

        matches = []
        for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            normalized = str(
                cleaned[start:stop][keep_mask[start:stop]], "utf-32-le"
            ).strip(" ")
            word_slice = slice(*words.bounds[row : row + 2])
            hits = (
                sorted(set(self._verified(f" {normalized} ")))
                if normalized and self._notices
                else []
            )
            matches.append(
                self._located(
                    hits,
                    words.starts[word_slice] - start,
                    words.ends[word_slice] - start,
                )
                if hits
                else []
            )
        return struct_array(
            n_words=words.counts, matches=pa.array(matches, pa.list_(_MATCH_TYPE))
        )

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, start, stop, notice index) for the match with the fewest edits around each seed hit."""
        candidates = {
            (notice_idx, seed_end + 1 - stop)
            for seed_end, postings in self._automaton.iter(normalized)
            for notice_idx, stop in postings
        }
        for notice_idx, start in candidates:
            stop = start + len(self._notices[notice_idx].phrase) + 2
            for edits, pattern in enumerate(self._patterns[notice_idx]):
                if hit := pattern.search(
                    normalized, max(start - edits, 0), stop + edits
                ):
                    yield edits, *hit.span(), notice_idx
                    break

    def _located(
        self,
        hits: list[tuple[int, int, int, int]],
        word_starts: np.ndarray,
        word_ends: np.ndarray,
    ) -> list[dict]:
        """Map hits in the normalised text, sorted best first, to the original text, dropping overlaps per notice."""
        space_offsets = lengths_to_offsets(word_ends - word_starts + 1)
        matches, matched_words = [], set()
        for edits, start, stop, notice_idx in hits:
            first_word = min(
                int(np.searchsorted(space_offsets, start + 1, "right")) - 1,
                len(word_starts) - 1,
            )
            last_word = max(
                int(np.searchsorted(space_offsets, stop - 2)) - 1, first_word
            )
            hit_words = {
                (notice_idx, word_idx) for word_idx in range(first_word, last_word + 1)
            }
            if matched_words.isdisjoint(hit_words):
                matched_words |= hit_words
                notice = self._notices[notice_idx]
                similarity = 1 - edits / len(notice.phrase)
                values = (
                    notice.label,
                    notice.phrase,
                    edits,
                    similarity,
                    first_word,
                    word_starts[first_word],
                    word_ends[last_word],
                )
                matches.append(dict(zip(_MATCH_TYPE.names, values)))
        return sorted(matches, key=lambda match: (match["word"], match["phrase"]))
