"""Katz's variant of Good-Turing discounting and the resulting backoff weights."""

from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import sizes_to_segment_ids

MAX_DISCOUNTED_COUNT = 6


class ContextTotals(NamedTuple):
    """Per-context sums over the words observed after that context.

    `counts` is the total count, `freed` is the amount removed by discounting, and `lower_mass` is
    the probability mass that the next lower order assigns to the same words.
    """

    counts: np.ndarray
    freed: np.ndarray
    lower_mass: np.ndarray

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's denominator for discounted counts, and its backoff weight.

        The weight redistributes exactly the discounted probability mass to unseen words. A context
        with no discounted mass gets a pseudocount of 1, so that no word has zero probability.
        """
        pseudocounts = self.freed == 0
        denominators = self.counts + pseudocounts
        return denominators, (self.freed + pseudocounts) / denominators / (
            1 - self.lower_mass
        )

    def log_weights(
        self, discounted_counts: np.ndarray, context_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's log10 probability and each context's log10 backoff weight."""
        denominators, backoffs = self.weights()
        return np.log10(
            discounted_counts / denominators[sizes_to_segment_ids(context_sizes)]
        ), np.log10(backoffs)


def compute_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams that occur r times, indexed by r up to `MAX_DISCOUNTED_COUNT`."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT], minlength=MAX_DISCOUNTED_COUNT + 1
    )


def compute_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the amount to subtract from a count of r, indexed by r up to `MAX_DISCOUNTED_COUNT`.

    The discounts are proportional to the Good-Turing discounts and sum to the total count of the
    singleton n-grams. Counts of `MAX_DISCOUNTED_COUNT` or more are considered reliable and are not
    discounted. A count is also left unchanged if `counts_of_counts` is so sparse or irregular that
    discounting would increase it or remove it entirely.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT)
    with np.errstate(divide="ignore", invalid="ignore"):
        good_turing_ratio = (
            (counts + 1)
            * counts_of_counts[counts + 1]
            / (counts * counts_of_counts[counts])
        )
        cutoff_correction = (
            MAX_DISCOUNTED_COUNT
            * counts_of_counts[MAX_DISCOUNTED_COUNT]
            / counts_of_counts[1]
        )
        discount_ratio = (good_turing_ratio - cutoff_correction) / (
            1 - cutoff_correction
        )
    is_valid = (discount_ratio > 0) & (discount_ratio < 1) & (cutoff_correction < 1)
    return np.pad(np.where(is_valid, counts * (1 - discount_ratio), 0), 1)
