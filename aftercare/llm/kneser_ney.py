"""An interpolated Kneser-Ney character model (Chen and Goodman, 1998) backed by sorted arrays of n-gram hashes."""

from typing import NamedTuple

import numpy as np

from aftercare.llm.arrays import look_up, generate_seeds


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, given as a row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, seed in zip(ngrams.T, generate_seeds(ngrams.shape[1]), strict=True):
        hashes += column * seed
    return hashes


class _NgramLevel(NamedTuple):
    """Lookup tables for one order: discounted probabilities by n-gram hash and backoff weights by context hash."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray


def _build_level(ngrams: np.ndarray, counts: np.ndarray) -> _NgramLevel:
    n1, n2 = (counts == 1).sum(), (counts == 2).sum()
    discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
    contexts, context_ids, n_successors = np.unique(
        hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
    )
    totals = np.bincount(context_ids, counts)
    hashes = hash_ngrams(ngrams)
    sort_idx = np.argsort(hashes)
    probs = ((counts - discount) / totals[context_ids]).astype(np.float32)
    return _NgramLevel(
        hashes[sort_idx],
        probs[sort_idx],
        contexts,
        (discount * n_successors / totals).astype(np.float32),
    )


class CharacterModel:
    """A character n-gram language model with interpolated Kneser-Ney smoothing."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int):
        """Fit from distinct n-grams (rows of code points) and their counts. The row length sets the model order."""
        self._uniform = 1 / alphabet_size
        self._levels: list[_NgramLevel] = []
        while ngrams.shape[1]:
            self._levels.insert(0, _build_level(ngrams, counts))
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            _, first_idx, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probs = np.full(len(ngrams), self._uniform)
        for order, level in enumerate(self._levels, 1):
            probs *= look_up(
                level.contexts, level.leftovers, hash_ngrams(ngrams[:, -order:-1]), 1
            )
            probs += look_up(
                level.grams, level.shares, hash_ngrams(ngrams[:, -order:]), 0
            )
        return probs
