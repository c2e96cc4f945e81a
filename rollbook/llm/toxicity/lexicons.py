"""Lexicons used by the voters: hand-written seed lists and lists mined from labelled examples."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    TokenizedWords,
    alphanumeric,
    get_data_and_offsets,
    iter_text_chunks,
)
from rollbook.operators.frames import summarise
from rollbook.workspace import materialize

# Common abusive English words, by category.
SEED_WORDS = {
    "insults": "clown cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless despicable disgusting dumb idiotic pathetic repulsive stupid ugly vile worthless",
    "dehumanising": "filth garbage maggot parasite scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fucker fucking motherfucker shit slut whore",
}

# Term kind 0 is the whole word. The other kinds are word prefixes of these byte lengths.
STEM_BYTES = (4, 5, 6, 7, 8)
TERM_KINDS = ("words", *(f"stems_{size}" for size in STEM_BYTES))

_MAX_OCCURRENCES_PER_TEXT = 3
_MIN_ODDS_RATIO = 20
_CANDIDATES_PER_TEXT = 3
_FILTER_SIZE = 2**18


@dataclass(frozen=True)
class Terms:
    """The lowercased words in a chunk of texts, with one hash per word for each term kind."""

    words: TokenizedWords
    hashes: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Tokenize and hash `texts`. A word is a run of letters, digits and non-ASCII characters."""
        words = TokenizedWords.split(
            *get_data_and_offsets(pc.utf8_lower(texts)), alphanumeric
        )
        return cls(
            words,
            [
                hashes.view(np.int64)
                for hashes in (words.hashes(), *words.stems(STEM_BYTES))
            ],
        )


@dataclass(frozen=True)
class Lexicon:
    """A named set of term hashes of a single kind."""

    name: str
    kind: int
    terms: np.ndarray

    @classmethod
    def of_words(cls, name: str, words: str) -> Lexicon:
        """Build a whole-word lexicon from a string of words."""
        return cls(
            name,
            0,
            np.unique(Terms.of(next(iter_text_chunks(pa.array([words])))).hashes[0]),
        )

    def hits(self, terms: Terms) -> np.ndarray:
        """Return the indices of matching words. A prefilter on the low hash bits rejects most non-matches."""
        hashes = terms.hashes[self.kind]
        prefilter = np.zeros(_FILTER_SIZE, bool)
        prefilter[self.terms & (_FILTER_SIZE - 1)] = True
        candidates = np.flatnonzero(prefilter.take(hashes & (_FILTER_SIZE - 1)))
        return candidates[np.isin(hashes[candidates], self.terms)]


def build_seed_lexicons(seed_words: Mapping[str, str] = SEED_WORDS) -> list[Lexicon]:
    """Build one lexicon per named word list."""
    return [Lexicon.of_words(name, words) for name, words in seed_words.items()]


def mine_lexicons(examples: DataFrame, max_terms: int = 20_000) -> list[Lexicon]:
    """Mine one lexicon per term kind from distinct (text, toxic) examples in any language.

    A term qualifies if it is much more likely in toxic texts and the difference is significant after
    correcting for the number of terms tested. Each toxic text then contributes its highest-ranked few
    terms from the top `max_terms`. This excludes benign words that only appear toxic because they
    occur in near-duplicates of one toxic text.
    """
    partial_counts = examples.mapInArrow(
        _count_terms, "kind int, term bigint, texts bigint, toxic bigint, clean bigint"
    )
    sum_exprs = {name: f"sum({name})" for name in ("texts", "toxic", "clean")}
    counts = materialize(summarise(partial_counts, ["kind", "term"], **sum_exprs))
    n_terms, toxic_total, clean_total = counts.selectExpr(
        "count(*)", "sum(toxic)", "sum(clean)"
    ).first()
    if not toxic_total or not clean_total:
        return []

    base_rate = toxic_total / (toxic_total + clean_total)
    log_likelihood_ratio = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + if(clean > 0, clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"""
    significant = (
        counts.where(
            f"texts > 1 AND toxic * {1 - base_rate}D >= {_MIN_ODDS_RATIO} * clean * {base_rate}D"
        )
        .selectExpr("kind", "term", f"{log_likelihood_ratio} AS strength")
        .where(f"strength > {math.log(n_terms)}D")
    )
    top_terms = (
        significant.orderBy(significant.strength.desc(), "kind", "term")
        .limit(max_terms)
        .toArrow()
        .to_pandas()
    )
    ranked = [
        top_terms.term[top_terms.kind == kind].to_numpy()
        for kind in range(len(TERM_KINDS))
    ]
    candidates = examples.where("toxic").mapInArrow(
        lambda batches: _select_candidate_terms(batches, ranked),
        "kind int, term bigint",
    )
    selected = candidates.distinct().toArrow().to_pandas()
    return [
        Lexicon(
            f"mined_{name}",
            kind,
            np.sort(selected.term[selected.kind == kind].to_numpy()),
        )
        for kind, name in enumerate(TERM_KINDS)
    ]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch term counts: toxic document frequency and occurrences in each class, capped per text."""
    for batch in batches:
        for is_toxic in (False, True):
            tables_by_kind = [[] for _ in TERM_KINDS]
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                terms = Terms.of(texts)
                for tables, hashes in zip(tables_by_kind, terms.hashes):
                    tables.append(_compute_term_frequencies(hashes, terms.words.owners))
            for kind, tables in enumerate(tables_by_kind):
                by_term = pa.concat_tables(tables).group_by("term", use_threads=False)
                totals = by_term.aggregate([("texts", "sum"), ("uses", "sum")])
                zeros = np.zeros(len(totals), np.int64)
                columns = {
                    "kind": np.full(len(totals), kind, np.int32),
                    "term": totals["term"],
                    "texts": totals["texts_sum"] if is_toxic else zeros,
                    "toxic": totals["uses_sum"] if is_toxic else zeros,
                    "clean": zeros if is_toxic else totals["uses_sum"],
                }
                yield from pa.table(columns).to_batches()


def _compute_term_frequencies(hashes: np.ndarray, text_indices: np.ndarray) -> pa.Table:
    term_ids, unique_terms = pd.factorize(hashes[hashes != 0])
    pairs, counts = np.unique(
        term_ids << 32 | text_indices[hashes != 0], return_counts=True
    )
    capped_counts = np.bincount(
        pairs >> 32, np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)
    ).astype(np.int64)
    return pa.table(
        {"term": unique_terms, "texts": np.bincount(pairs >> 32), "uses": capped_counts}
    )


def _select_candidate_terms(
    batches: Iterable[pa.RecordBatch], ranked: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    indexes = [pd.Index(terms) for terms in ranked]
    for batch in batches:
        for terms in map(Terms.of, iter_text_chunks(batch["text"])):
            for kind, index in enumerate(indexes):
                ranks = index.get_indexer(terms.hashes[kind])
                matches = np.unique(
                    terms.words.owners[ranks >= 0] << 32 | ranks[ranks >= 0]
                )
                rank_in_text = np.arange(len(matches)) - np.searchsorted(
                    matches, matches >> 32 << 32
                )
                candidates = ranked[kind][
                    np.unique(matches[rank_in_text < _CANDIDATES_PER_TEXT] & 0xFFFFFFFF)
                ]
                yield pa.record_batch(
                    {
                        "kind": np.full(len(candidates), kind, np.int32),
                        "term": candidates,
                    }
                )
