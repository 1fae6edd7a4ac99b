"""Fit a sparse mixture of languages to each text in a batch by expectation-maximisation (EM).

Each word is assumed to come from one language, drawn according to the text's mixture weights.
Languages are selected greedily, as in Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents" (2014): add the best candidate language, re-estimate the
weights, and keep the candidate if the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from taxaledger.llm.arrays import lengths_to_offsets, ranges, row_sums

# Initial mixture weight of a candidate language, and the convergence tolerance on the weights.
TRIAL_SHARE = 0.1
TOLERANCE = 1e-3
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class WordLikelihoods:
    """Counts and likelihoods (one row per language) of the distinct words in each text.

    Likelihoods must be positive but need not be normalised: only ratios within a column matter.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def take(
        self, text_indices: np.ndarray, languages: np.ndarray | None = None
    ) -> WordLikelihoods:
        """Select texts by index. Each column of `languages` lists the rows to keep for one text."""
        lengths = np.diff(self.offsets)[text_indices]
        word_indices = ranges(self.offsets[text_indices], lengths)
        if languages is None:
            likelihoods = self.likelihoods.take(word_indices, 1)
        else:
            likelihoods = self.likelihoods[
                np.repeat(languages, lengths, 1), word_indices
            ]
        return WordLikelihoods(
            likelihoods, self.counts[word_indices], lengths_to_offsets(lengths)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per text, weighted by word count."""
        return row_sums(values * self.counts, self.offsets, np.float64)

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Multiply each likelihood by its language's mixture weight in that text."""
        return self.likelihoods * np.repeat(
            weights.astype(np.float32), np.diff(self.offsets), 1
        )

    def memberships(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each language for each word."""
        weighted = self.weighted(weights)
        return weighted / weighted.sum(0)


def estimate_shares(batch: WordLikelihoods, weights: np.ndarray) -> np.ndarray:
    """Estimate mixture weights by EM, starting from `weights`. Convergence is checked per text."""
    weights, active = weights.copy(), np.arange(weights.shape[1])
    for _ in range(MAX_ITERATIONS):
        expected_counts = batch.totals(batch.memberships(weights[:, active]))
        new_weights = expected_counts / expected_counts.sum(0)
        unconverged = np.flatnonzero(
            np.abs(new_weights - weights[:, active]).max(0) > TOLERANCE
        )
        weights[:, active] = new_weights
        if not len(unconverged):
            break
        active = active[unconverged]
        batch = batch.take(unconverged)
    return weights


def infer_mixtures(
    batch: WordLikelihoods, log_priors: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weight of each language (row) in each text (column), or 0 if not selected.

    Every text must have at least one word. `penalties` is each text's log-likelihood cost per
    additional language.
    """
    monolingual_scores = batch.totals(np.log(batch.likelihoods)) + log_priors[:, None]
    active = np.arange(monolingual_scores.shape[1])
    selected = monolingual_scores.argmax(0)[None]
    weights = np.zeros_like(monolingual_scores)
    weights[selected, active] = 1
    while len(active) and len(selected) < len(monolingual_scores):
        mixture = batch.weighted(weights[:, active]).sum(0)
        candidate_gains = batch.totals(
            np.log1p(TRIAL_SHARE * (batch.likelihoods / mixture - 1))
        )
        np.put_along_axis(candidate_gains, selected, -np.inf, 0)
        initial_weights = np.insert(
            weights[selected, active] * (1 - TRIAL_SHARE), len(selected), TRIAL_SHARE, 0
        )
        selected = np.vstack([selected, candidate_gains.argmax(0)])

        trial = batch.take(np.arange(len(active)), selected)
        new_weights = estimate_shares(trial, initial_weights)
        gains = trial.totals(np.log(trial.weighted(new_weights).sum(0) / mixture))
        accepted = np.flatnonzero(gains > penalties[active])
        active = active[accepted]
        selected = selected[:, accepted]
        batch = batch.take(accepted)
        weights[selected, active] = new_weights[:, accepted]
    return weights
