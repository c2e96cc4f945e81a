"""A generative model of the votes that treats the true label as a latent variable.

Conditional on the label, each voter depends on at most one other, so the voters form a tree (Chow and
Liu, 1968). This avoids double-counting redundant voters, as an independence assumption would.
Expectation-maximisation learns the tree and the conditional probability tables from the counts of
distinct vote patterns. Ground-truth labels, when available, anchor the latent classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from rollbook.llm.toxicity.voters import CLEAN, TOXIC

_STEPS_PER_EDGE = 4
_SMOOTHING = 1.0
_PRIOR_TEXTS = 50
_EPSILON = 1e-12


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model.

    `joint[y, i, a, j, b]` is the expected count of texts with label y where voter i votes a - 1 and
    voter j votes b - 1.
    """

    voters: Sequence[str]
    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> float:
        """The estimated fraction of texts that are toxic."""
        clean, toxic = self._marginals()[:, 0].sum(axis=1)
        return float((toxic + 0.1 * _SMOOTHING) / (clean + toxic + _SMOOTHING))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each row of votes."""
        vote_indices = votes.astype(np.int64) + 1
        logits = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            if parent == voter:
                counts = self._marginals()[:, None, voter]
                parent_votes = 0
            else:
                counts = self.joint[:, parent, :, voter]
                parent_votes = vote_indices[:, parent]
            # Smooth both classes towards the pooled distribution so that rare vote combinations favour neither.
            pooled = _normalize_counts(counts.sum(axis=0) + _EPSILON)
            log_p_clean, log_p_toxic = np.log(
                _normalize_counts(counts + _SMOOTHING * pooled)
            )
            logits += (log_p_toxic - log_p_clean)[parent_votes, vote_indices[:, voter]]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def report(self) -> pd.DataFrame:
        """Return each voter's coverage, estimated accuracy, parent voter and correlation with that parent."""
        clean, toxic = self._marginals()
        n_covered = (clean + toxic)[:, [CLEAN + 1, TOXIC + 1]].sum(axis=1)
        voter_ids = np.arange(len(self.voters))
        columns = {
            "coverage": n_covered / np.maximum((clean + toxic).sum(axis=1), _EPSILON),
            "accuracy": (clean[:, CLEAN + 1] + toxic[:, TOXIC + 1])
            / np.where(n_covered > 0, n_covered, np.nan),
            "depends_on": np.where(
                self.parents == voter_ids, None, np.take(self.voters, self.parents)
            ),
            "correlation": np.where(
                self.parents == voter_ids,
                np.nan,
                self.correlations()[voter_ids, self.parents],
            ),
        }
        return pd.DataFrame(columns, index=list(self.voters))

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, controlling for the label."""
        deviations = (
            np.arange(3)
            - (_normalize_counts(self._marginals() + _EPSILON) @ np.arange(3))[
                ..., None
            ]
        )
        covariance = np.einsum("yiajb,yia,yjb->ij", self.joint, deviations, deviations)
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
        return covariance / np.outer(stddev, stddev)

    def _marginals(self) -> np.ndarray:
        return np.einsum("yiaia->yia", self.joint)


def fit_label_model(
    voters: Sequence[str], votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to distinct `votes` rows weighted by `counts`. `labels` holds each row's label, or NaN."""
    one_hot = np.eye(3)[votes.astype(np.int64) + 1].reshape(len(votes), 3 * len(voters))
    toxic_votes = (votes == TOXIC).sum(axis=1)
    clean_votes = (votes == CLEAN).sum(axis=1)
    # Most voters detect only one type of abuse, so toxic votes are initially weighted higher than clean votes.
    posterior = 1 / (1 + np.exp(np.clip(clean_votes - 3.0 * toxic_votes, -30, 30)))
    # Keep the initial estimate as a weak prior to break ties when dependencies and the label fit equally well.
    prior = (
        np.stack([1 - posterior, posterior])
        * counts
        * _PRIOR_TEXTS
        / max(counts.sum(), 1)
    )
    # Add dependencies one at a time. Starting with the full tree would explain away signal before the label captures it.
    for step in range(_STEPS_PER_EDGE * len(voters)):
        posterior = np.where(np.isnan(labels), posterior, labels)
        expected_counts = np.stack([1 - posterior, posterior]) * counts + prior
        joint = np.stack(
            [(one_hot.T * class_counts) @ one_hot for class_counts in expected_counts]
        )
        joint = joint.reshape(2, len(voters), 3, len(voters), 3)
        model = LabelModel(
            voters, joint, _build_dependency_tree(joint, links=step // _STEPS_PER_EDGE)
        )
        posterior = model.posterior(votes)
    return model


def _build_dependency_tree(joint: np.ndarray, links: int) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree over mutual information.

    Only the strongest `links` edges are kept. A root is its own parent.
    """
    marginals = np.einsum("yiaia->yia", joint) + _EPSILON
    independent = np.einsum("yia,yjb->yiajb", marginals, _normalize_counts(marginals))
    mutual_info = np.round(
        (joint * np.log((joint + _EPSILON) / independent)).sum(axis=(0, 2, 4)), 6
    )
    parents = np.zeros(len(mutual_info), np.int64)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    children = np.arange(1, len(parents))
    pruned = children[
        np.argsort(-mutual_info[children, parents[1:]], kind="stable")[links:]
    ]
    parents[pruned] = pruned
    return parents


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
