"""Word splitting, normalization and shingling for batches of text."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftercare.llm.arrays import (
    from_lists,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return from_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


@cache
def _folded_characters(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def fold(texts: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space, and return code points and offsets.

    A word is a run of characters whose Unicode category starts with a letter in ``categories``.
    """
    joined = "".join(f"{text} " for text in texts.to_pylist())
    code_points = _folded_characters(categories).take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = segment_sums(
        keep_mask, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )
    return code_points[keep_mask], lengths_to_offsets(lengths)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of all ``width``-word shingles. A shorter text yields one shingle of all its words."""
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    return hash_spans(
        word_hashes,
        starts,
        starts + np.repeat(np.minimum(word_counts, width), shingle_counts),
    ), lengths_to_offsets(shingle_counts)
