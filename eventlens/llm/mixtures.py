"""Sparse per-text language mixture models, vectorised over a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from eventlens.llm.batches import sizes_to_offsets

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Spans:
    """Language likelihoods for a batch of texts split into short, monolingual spans.

    ``likelihoods`` has shape ``(n_languages, n_spans)``. ``counts`` is the number of consecutive
    spans in each text, which must be at least 1.
    """

    likelihoods: np.ndarray
    counts: np.ndarray

    def of_texts(self, mask: np.ndarray) -> Self:
        return type(self)(
            self.likelihoods.compress(np.repeat(mask, self.counts), axis=1),
            self.counts[mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1], axis=-1)

    def joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, self.counts, axis=1)

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self.joint(weights).sum(axis=0)))


def fit_shares(spans: Spans, allowed: np.ndarray) -> np.ndarray:
    """Fit each text's mixture weights over its ``allowed`` languages by expectation-maximisation.

    ``allowed`` and the result have shape ``(n_languages, n_texts)``. Each text stops updating once its own
    weights converge, so its result does not depend on the rest of the batch.
    """
    weights = allowed / allowed.sum(axis=0)
    active = np.arange(weights.shape[1])
    for _ in range(_MAX_ITERATIONS):
        joint = spans.joint(weights[:, active])
        new_weights = spans.per_text(joint / joint.sum(axis=0)) / spans.counts
        unconverged = (
            np.abs(new_weights - weights[:, active]).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        weights[:, active] = new_weights
        if not unconverged.any():
            break
        if not unconverged.all():
            active = active[unconverged]
            spans = spans.of_texts(unconverged)
    return weights


def select_mixture(spans: Spans, penalty: float) -> np.ndarray:
    """Return each text's mixture weights, choosing its languages by forward selection on penalised likelihood.

    Selection starts with the best single language. The others are tried in descending order of their weight in
    a fit over all languages, and are added as long as each improves the log-likelihood by more than ``penalty``
    plus the Bayesian information criterion (BIC) penalty for one extra parameter.
    """
    monolingual_scores = spans.per_text(np.log(spans.likelihoods))
    selected = np.arange(len(monolingual_scores))[:, None] == monolingual_scores.argmax(
        axis=0
    )
    weights = selected.astype(float)
    best_scores = monolingual_scores.max(axis=0)
    unrestricted_weights = fit_shares(spans, np.ones_like(selected))
    active = np.arange(len(best_scores))
    for candidates in np.argsort(
        np.where(selected, 1, -unrestricted_weights), axis=0, kind="stable"
    )[:-1]:
        selected[candidates[active], active] = True
        trial_weights = fit_shares(spans, selected[:, active])
        trial_scores = spans.log_likelihood(trial_weights)
        improved = (
            trial_scores - best_scores[active] > penalty + np.log(spans.counts) / 2
        )
        if not improved.any():
            break
        active = active[improved]
        spans = spans.of_texts(improved)
        weights[:, active], best_scores[active] = (
            trial_weights[:, improved],
            trial_scores[improved],
        )
    return weights
