"""Statistical tests of whether strings are drawn uniformly at random from their encoding's alphabet."""

import math
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from aftercare.llm import arrays

_erfc = np.vectorize(math.erfc, otypes=[float])


def _upper_tail(z: np.ndarray) -> np.ndarray:
    return _erfc(z / math.sqrt(2)) / 2


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray | int) -> np.ndarray:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _upper_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


class Encoding:
    """An alphabet used to encode secret keys, defined by an ordered sequence of character classes."""

    def __init__(self, name: str, *classes: str):
        self.name = name
        self.alphabet = "".join(classes)
        self.characters = frozenset(self.alphabet)
        case_swaps = {
            ord(letter): letter.swapcase()
            for letter in ascii_letters
            if letter not in self.characters
        }
        self._respelling = {
            code: char if char in self.characters else None
            for code, char in case_swaps.items()
        }
        self._class_sizes = np.array([len(char_class) for char_class in classes])
        self._ranks = np.zeros(128, np.int64)
        self._ranks[list(self.alphabet.encode())] = np.arange(len(self.alphabet))

    def spell(self, letters: str) -> str:
        """Map ASCII letters to this alphabet, swapping case if needed and dropping those it cannot represent."""
        return letters.translate(self._respelling)

    def test(self, tokens: Sequence[str]) -> dict[str, np.ndarray]:
        """Return each test's p-value per token. Tokens must consist of two or more characters from this alphabet."""
        size = len(self.alphabet)
        lengths = np.array([len(token) for token in tokens], np.int64)
        offsets = arrays.lengths_to_offsets(lengths)
        ranks = self._ranks[np.frombuffer("".join(tokens).encode(), np.uint8)]
        counts = np.bincount(
            arrays.segment_ids(offsets) * size + ranks, minlength=len(tokens) * size
        ).reshape(-1, size)

        # Keys are short relative to the alphabet size, so match the statistic's exact variance and skewness.
        centered_chi2 = size / lengths * (counts**2).sum(axis=1) - lengths - (size - 1)
        variance = 2 * (size - 1) * (lengths - 1) / lengths
        scale = (2 * lengths + size - 6) / (2 * lengths)
        dof = variance / (2 * scale**2)

        observed = np.add.reduceat(
            counts, arrays.lengths_to_offsets(self._class_sizes)[:-1], axis=1
        )
        expected = lengths[:, None] * self._class_sizes / size

        standardized_ranks = (ranks - (size - 1) / 2) / math.sqrt((size**2 - 1) / 12)
        lag_products = standardized_ranks * np.roll(standardized_ranks, 1)
        lag_products[offsets[:-1]] = 0
        n_pairs = lengths - 1
        sign_changes = arrays.segment_sums(lag_products < 0, offsets)
        return {
            "characters": _chi_squared_tail(dof + centered_chi2 / scale, dof),
            "classes": _chi_squared_tail(
                ((observed - expected) ** 2 / expected).sum(axis=1),
                observed.shape[1] - 1,
            ),
            "runs": 2
            * _upper_tail(np.abs(2 * sign_changes - n_pairs) / np.sqrt(n_pairs)),
            "serial": 2
            * _upper_tail(
                np.abs(arrays.segment_sums(lag_products, offsets)) / np.sqrt(n_pairs)
            ),
        }

    def randomness(self, tokens: Sequence[str]) -> np.ndarray:
        """Combine the p-values with Fisher's method: roughly uniform for random tokens, near 0 for patterned ones."""
        p_values = list(self.test(tokens).values())
        half_chi2 = -np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
        return np.exp(-half_chi2) * sum(
            half_chi2**k / math.factorial(k) for k in range(len(p_values))
        )


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("hex", digits, "abcdef"),
    Encoding("upper_hex", digits, "ABCDEF"),
    Encoding("base32", ascii_uppercase, "234567"),
    Encoding("base36", digits, ascii_lowercase),
    Encoding("upper_base36", digits, ascii_uppercase),
    Encoding("base62", digits, ascii_uppercase, ascii_lowercase),
    Encoding("base64", ascii_uppercase, ascii_lowercase, digits + "+/"),
    Encoding("base64url", ascii_uppercase, ascii_lowercase, digits + "-_"),
)


def infer_encoding(token: str) -> int | None:
    """Return the index in :data:`ENCODINGS` of the smallest alphabet containing all the token's characters, or None."""
    token_chars = set(token)
    return next(
        (
            i
            for i, encoding in enumerate(ENCODINGS)
            if token_chars <= encoding.characters
        ),
        None,
    )
