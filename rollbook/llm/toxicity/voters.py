"""Lexicon and regex labelling functions (voters). Each votes toxic or clean on a text, or abstains, and may be noisy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.toxicity.lexicons import Lexicon, Terms

CLEAN, ABSTAIN, TOXIC = -1, 0, 1

# Patterns for abuse that single-word lexicons cannot detect.
PATTERNS = {
    "threat": r"(?i)\b(?:kill|hurt|beat|shoot|strangle) (?:you|yourself|your family)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|nobody likes you|hate you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"(?:\b[A-Z]{3,}[ !]+){3}[A-Z]{3,}!",
}
SECOND_PERSON = Lexicon.of_words("second_person", "you your yourself u ur")

_DENSE, _SPARSE = 0.008, 0.003
_SECOND_PERSON_WINDOW = 4


@dataclass(frozen=True)
class LexiconHits:
    """The terms in a chunk and the per-text hit counts for each lexicon, plus the `any_word` and `any_term` unions."""

    terms: Terms
    hits: dict[str, np.ndarray]
    variety: np.ndarray
    addressed: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lexicons: Sequence[Lexicon]) -> LexiconHits:
        """Match `texts` against `lexicons`.

        `variety` counts distinct matched words. `addressed` counts hits shortly after a second-person pronoun.
        """
        terms = Terms.of(texts)
        text_indices = terms.words.owners
        empty = np.zeros(0, np.int64)
        hit_indices = {lexicon.name: lexicon.hits(terms) for lexicon in lexicons}
        word_hits = (
            hit_indices[lexicon.name] for lexicon in lexicons if lexicon.kind == 0
        )
        hit_indices["any_word"] = np.unique(np.concatenate([empty, *word_hits]))
        hit_indices["any_term"] = all_hits = np.unique(
            np.concatenate(list(hit_indices.values()))
        )

        distinct_hits = all_hits[
            np.unique(
                terms.hashes[0][all_hits] + text_indices[all_hits], return_index=True
            )[1]
        ]
        pronoun_indices = np.append(
            -_SECOND_PERSON_WINDOW - 1, SECOND_PERSON.hits(terms)
        )
        prev_pronoun = pronoun_indices[np.searchsorted(pronoun_indices, all_hits) - 1]
        addressed = all_hits[
            (all_hits - prev_pronoun <= _SECOND_PERSON_WINDOW)
            & (prev_pronoun >= terms.words.bounds[text_indices[all_hits]])
        ]

        def count_per_text(word_indices: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices[word_indices], minlength=len(texts))

        hits = {
            name: count_per_text(word_indices)
            for name, word_indices in hit_indices.items()
        }
        return cls(
            terms, hits, count_per_text(distinct_hits), count_per_text(addressed)
        )

    def density(self, name: str) -> np.ndarray:
        """Return the fraction of each text's words that match the named lexicon."""
        return self.hits[name] / np.maximum(self.terms.words.counts, 1)


def compute_votes(texts: pa.Array, lexicon_hits: LexiconHits) -> dict[str, np.ndarray]:
    """Return the votes for each text in a chunk, keyed by voter name."""

    def vote(
        toxic: np.ndarray | bool = False, clean: np.ndarray | bool = False
    ) -> np.ndarray:
        return np.where(toxic, TOXIC, np.where(clean, CLEAN, ABSTAIN)).astype(np.int8)

    hits = lexicon_hits.hits
    votes = {
        name: vote(toxic=counts > 1, clean=counts == 0) for name, counts in hits.items()
    }
    for name in ("any_word", "any_term"):
        density = lexicon_hits.density(name)
        votes[f"{name}_density"] = vote(
            toxic=(density >= _DENSE) & (hits[name] > 1), clean=density < _SPARSE
        )
    votes["variety"] = vote(toxic=lexicon_hits.variety > 2)
    votes["addressed"] = vote(toxic=lexicon_hits.addressed > 0)
    for name, pattern in PATTERNS.items():
        votes[name] = vote(toxic=np.asarray(pc.match_substring_regex(texts, pattern)))
    return votes
