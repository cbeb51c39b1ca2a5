"""Interpolated Kneser-Ney smoothing over a bounded table of n-gram counts.

Symbols are integers in ``[0, n_symbols)``. An n-gram is encoded as a base-``n_symbols`` integer,
with its last symbol as the least significant digit. See Chen and Goodman, "An empirical study of
smoothing techniques for language modeling", 1998.
"""

import numpy as np

DISCOUNT = 0.75


class KneserNey:
    """An n-gram model whose lowest order backs off to the symbol distribution ``base_probs``."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, base_probs: np.ndarray
    ):
        self._base = base_probs
        self._levels = []
        n_symbols = len(base_probs)
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        for length in range(order, 0, -1):
            contexts, context_indices = np.unique(
                ngrams // n_symbols, return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs = (counts - DISCOUNT) / totals[context_indices]
            backoff_weights = DISCOUNT * np.bincount(context_indices) / totals
            self._levels.insert(
                0, (ngrams, discounted_probs, contexts, backoff_weights)
            )
            # Lower orders use continuation counts (distinct preceding symbols), not raw counts.
            ngrams, counts = np.unique(
                ngrams % n_symbols ** (length - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        n_symbols = len(self._base)
        probs = self._base[ngrams % n_symbols]
        for length, (
            known_ngrams,
            discounted_probs,
            contexts,
            backoff_weights,
        ) in enumerate(self._levels, 1):
            suffixes = ngrams % n_symbols**length
            backoff = _lookup(contexts, backoff_weights, suffixes // n_symbols, 1.0)
            probs = (
                _lookup(known_ngrams, discounted_probs, suffixes, 0.0) + backoff * probs
            )
        return probs


def continuation_shares(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    """Compute add-one smoothed continuation probabilities from the distinct trailing bigrams."""
    bigrams = np.unique(ngrams % n_symbols**2)
    return (np.bincount(bigrams % n_symbols, minlength=n_symbols) + 1) / (
        len(bigrams) + n_symbols
    )


def _lookup(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    indices = np.searchsorted(keys, queries)
    return np.where(
        np.append(keys, -1)[indices] == queries, np.append(values, 0)[indices], default
    )
