"""Train a linear classifier on the label model's soft labels and use it to score texts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, make_valid_utf8, xxhash64

from rollbook.llm.arrays import (
    list_array,
    iter_text_chunks,
    struct_array,
    make_text_udf,
)
from rollbook.llm.corpus import repartition_small_input
from rollbook.llm.toxicity.label_model import LabelModel, fit_label_model
from rollbook.llm.toxicity.lexicons import (
    SEED_WORDS,
    Lexicon,
    mine_lexicons,
    build_seed_lexicons,
)
from rollbook.llm.toxicity.voters import TOXIC, LexiconHits, compute_votes
from rollbook.operators.frames import summarise
from rollbook.workspace import materialize, scratch_scope

_WORD_BUCKETS = 256
_FULL_DENSITY = 0.02
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the lexicons, the label model fitted to their votes, and the classifier coefficients."""

    lexicons: Sequence[Lexicon]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in a chunk. Texts with no words score 0."""
        lexicon_hits = LexiconHits.of(texts, self.lexicons)
        logits = (
            _build_features(lexicon_hits, _build_vote_matrix(texts, lexicon_hits))
            @ self.weights
            + self.intercept
        )
        return pa.array(
            np.round(
                (lexicon_hits.terms.words.counts > 0)
                / (1 + np.exp(-np.clip(logits, -30, 30))),
                9,
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, str] = SEED_WORDS,
    max_labelled: int = 50_000,
    max_training: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on a (doc_id, text) corpus and (doc_id, toxic) `labels`, which may be empty.

    Texts are deduplicated at every stage so that heavily duplicated ones do not dominate training.
    Lexicons are mined from at most `max_labelled` labelled texts. The label model is fitted to the
    votes on every text. The classifier is trained on the soft labels of about `max_training` texts,
    using lexicon hits and hashed words as features. Both samples are selected by text hash.

    Null labels, null ids and ids with conflicting labels are ignored. Each text takes the majority
    label of its labelled ids and is left unlabelled on a tie.
    """
    with scratch_scope(docs.sparkSession):
        sanitized = docs.selectExpr(
            "doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
        )
        hashed = sanitized.withColumn("text_hash", xxhash64("text"))
        text_labels = broadcast(
            materialize(
                _aggregate_labels_by_text(hashed, labels)
                .orderBy("text_hash")
                .limit(max_labelled)
            )
        )
        texts = hashed.drop("doc_id")

        examples = materialize(
            texts.join(text_labels, "text_hash").select("text", "toxic").distinct()
        )
        lexicons = [
            *build_seed_lexicons(seed_words),
            *mine_lexicons(repartition_small_input(examples)),
        ]
        label_model, n_texts = _train_label_model(
            repartition_small_input(texts).join(text_labels, "text_hash", "left"),
            lexicons,
        )
        sample = (
            texts.where(f"pmod(text_hash, {max(n_texts, 1)}) < {max_training}")
            .select("text")
            .distinct()
        )
        return ToxicityModel(
            lexicons, label_model, *_fit_classifier(sample, lexicons, label_model)
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each (doc_id, text) row. Scores are in [0, 1] and depend only on the full text.

    Null or empty text scores 0.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return texts.select("doc_id", _toxicity_score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns."""
    return repartition_small_input(docs).where(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    return make_text_udf(lambda: model.scores, "double")(make_valid_utf8("text"))


def _aggregate_labels_by_text(hashed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one (text_hash, toxic) row per labelled text by majority vote. Shuffles ids and hashes, not text."""
    with_ids = labels.where("doc_id IS NOT NULL")
    consistent = summarise(
        with_ids, ["doc_id"], toxic="max(toxic = 1)", least="min(toxic = 1)"
    ).where("toxic = least")
    labelled = (
        hashed.select("doc_id", "text_hash").distinct().join(consistent, "doc_id")
    )
    margins = summarise(labelled, ["text_hash"], margin="sum(if(toxic, 1, -1))")
    return margins.where("margin != 0").selectExpr("text_hash", "margin > 0 AS toxic")


def _train_label_model(
    texts: DataFrame, lexicons: Sequence[Lexicon]
) -> tuple[LabelModel, int]:
    """Return the fitted label model and the distinct text count. Collects only aggregated vote patterns."""

    def encode_votes(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in _build_vote_matrix(chunk, LexiconHits.of(chunk, lexicons))
            ],
            pa.binary(),
        )

    text_votes = texts.select(
        "text_hash",
        make_text_udf(lambda: encode_votes, "binary")("text").alias("votes"),
        "toxic",
    )
    patterns = text_votes.distinct().groupBy("votes", "toxic").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    dummy_chunk = next(iter_text_chunks(pa.array([""])))
    voters = list(compute_votes(dummy_chunk, LexiconHits.of(dummy_chunk, lexicons)))
    votes = np.frombuffer(b"".join(patterns["votes"].to_pylist()), np.int8).reshape(
        -1, len(voters)
    )
    counts = patterns["count"].to_numpy()
    return fit_label_model(
        voters, votes, counts, patterns["toxic"].cast(pa.float64()).to_numpy()
    ), int(counts.sum())


def _fit_classifier(
    sample: DataFrame, lexicons: Sequence[Lexicon], label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels. Each text appears once per class, weighted by its posterior."""

    def featurize(chunk: pa.Array) -> pa.Array:
        lexicon_hits = LexiconHits.of(chunk, lexicons)
        votes = _build_vote_matrix(chunk, lexicon_hits)
        features = _build_features(lexicon_hits, votes)
        feature_rows = list_array(
            features.ravel(), np.arange(len(chunk) + 1) * features.shape[1]
        )
        return struct_array(
            features=feature_rows, posterior=label_model.posterior(votes)
        )

    example_col = make_text_udf(
        lambda: featurize, "features array<float>, posterior double"
    )("text").alias("example")
    examples = materialize(sample.select(example_col).select("example.*"))
    if examples.isEmpty():
        n_features = len(
            featurize(next(iter_text_chunks(pa.array([""]))))[0]["features"]
        )
        return np.zeros(n_features), float(
            np.log(label_model.prior / (1 - label_model.prior))
        )
    weighted = examples.select(
        array_to_vector("features").alias("features"),
        expr("stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, standardization=False, maxIter=40
    ).fit(weighted)
    return model.coefficients.toArray(), model.intercept


def _build_vote_matrix(texts: pa.Array, lexicon_hits: LexiconHits) -> np.ndarray:
    return np.column_stack(list(compute_votes(texts, lexicon_hits).values()))


def _build_features(lexicon_hits: LexiconHits, votes: np.ndarray) -> np.ndarray:
    """Build per-text features: toxic vote indicators, lexicon densities and square-rooted hashed word frequencies."""
    words = lexicon_hits.terms.words
    buckets = words.owners * _WORD_BUCKETS + (
        lexicon_hits.terms.hashes[0] & (_WORD_BUCKETS - 1)
    )
    bucket_counts = np.bincount(buckets, minlength=len(votes) * _WORD_BUCKETS).reshape(
        len(votes), _WORD_BUCKETS
    )
    densities = [
        np.minimum(lexicon_hits.density(name) / _FULL_DENSITY, 1)
        for name in lexicon_hits.hits
    ]
    sqrt_frequencies = np.sqrt(bucket_counts / np.maximum(words.counts, 1)[:, None])
    return np.column_stack([votes == TOXIC, *densities, sqrt_frequencies]).astype(
        np.float32
    )
