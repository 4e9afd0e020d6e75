"""Secret detection using known credential patterns and statistical randomness tests.

Long tokens are tested for randomness in their inferred encoding. The test alone is weak for shorter
tokens, since identifiers made of words also pass. Each candidate is therefore paired with decoys of
the same length and encoding, generated from the words in its document. For each stratum (encoding
and length bucket), the Benjamini-Hochberg procedure uses the corpus-wide decoy scores to select the
lowest score threshold that keeps the false discovery rate within the target.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.llm.randomness import ENCODINGS, infer_encoding
from aftercare.llm.tasks import (
    Columns,
    map_text_batches,
    sanitize_text,
    with_text_columns,
)

# Secret kind -> (regex whose last group captures the secret, minimum length of that group).
KNOWN_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*KNOWN_PATTERNS, "random")

_WORD = re.compile(r"\b(?:[A-Z]?[a-z]+|[A-Z]+)\b", re.ASCII)
_WORDS_OR_NUMBER = re.compile(r"[A-Z]?[a-z/_-]+|[A-Z/_-]+|[0-9/_-]+")
_BINS_PER_DECADE = 10
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"

Stratum = tuple[int, int]


@dataclass(frozen=True)
class ScanSettings:
    """Settings for detecting random tokens.

    Attributes:
        min_length: Minimum length of a token to test.
        significance: Tokens with a combined p-value below this level are never classified as random.
        false_discovery_rate: Maximum expected fraction of findings that are ordinary identifiers.
        decoys: Maximum number of decoys per candidate.
    """

    min_length: int = 20
    significance: float = 1e-4
    false_discovery_rate: float = 0.05
    decoys: int = 16


class Span(NamedTuple):
    """A detected secret, located by code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


class _Token(NamedTuple):
    doc: int
    start: int
    text: str
    encoding: int

    @property
    def stratum(self) -> Stratum:
        """The encoding and log-scale length bucket (two buckets per doubling of length)."""
        return self.encoding, (len(self.text) ** 2).bit_length()


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each text's leftmost non-overlapping matches. Only matching texts are converted to Python strings."""
    for doc_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, texts[doc_idx].as_py(), re.ASCII):
            yield doc_idx, match


def _find_candidates(texts: pa.Array, settings: ScanSettings) -> list[_Token]:
    """Return long tokens that match a supported encoding, excluding plain words and numbers."""
    return [
        _Token(doc_idx, match.start(), match[0], encoding)
        for doc_idx, match in _iter_matches(
            texts, f"[A-Za-z0-9+/_-]{{{settings.min_length},}}"
        )
        if not _WORDS_OR_NUMBER.fullmatch(match[0])
        and (encoding := infer_encoding(match[0])) is not None
    ]


def _generate_decoys(
    texts: pa.Array, candidates: Sequence[_Token], settings: ScanSettings
) -> list[_Token]:
    """Generate identifier-like decoys in each candidate's alphabet from its document's concatenated words."""
    source_cache, decoys = {}, []
    for token in candidates:
        if (token.doc, token.encoding) not in source_cache:
            letters = "".join(map(str.title, _WORD.findall(texts[token.doc].as_py())))
            source_cache[token.doc, token.encoding] = ENCODINGS[token.encoding].spell(
                letters
            )
        source_text, length = source_cache[token.doc, token.encoding], len(token.text)
        num_chunks = len(source_text) // length
        starts = (
            (token.start + i) % num_chunks * length
            for i in range(min(settings.decoys, num_chunks))
        )
        decoys += [
            token._replace(text=source_text[start : start + length]) for start in starts
        ]
    return decoys


def _bin_p_values(p_values: np.ndarray | float) -> np.ndarray:
    """Map p-values to log-scale integer bins from 0 (most random) to 200."""
    return np.floor(-_BINS_PER_DECADE * np.log10(np.clip(p_values, 1e-20, 1))).astype(
        np.int64
    )


def _bin_tokens(tokens: Sequence[_Token]) -> np.ndarray:
    bins = np.zeros(len(tokens), np.int64)
    encodings = np.array([token.encoding for token in tokens], np.int64)
    for encoding in np.unique(encodings):
        indices = np.flatnonzero(encodings == encoding)
        for chunk in np.array_split(indices, len(indices) // 10_000 + 1):
            bins[chunk] = _bin_p_values(
                ENCODINGS[encoding].randomness([tokens[i].text for i in chunk])
            )
    return bins


def fit_cutoffs(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> dict[Stratum, int]:
    """Compute the highest p-value bin classified as random for each stratum, using the whole corpus."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        candidates = _find_candidates(batch["text"], settings)
        tokens = candidates + _generate_decoys(batch["text"], candidates, settings)
        is_decoy = np.arange(len(tokens)) >= len(candidates)
        return {
            "stratum": [token.stratum for token in tokens],
            "grade": _bin_tokens(tokens),
            "is_decoy": is_decoy,
        }

    scored_df = map_text_batches(
        docs.select(sanitize_text()),
        score_batch,
        "stratum array<int>, grade long, is_decoy boolean",
    )
    # Encodings, length buckets and p-value bins have low cardinality, so the histogram is small for any corpus.
    histogram_df = scored_df.groupBy("stratum", "grade").agg(
        F.expr("count_if(NOT is_decoy)"), F.count_if("is_decoy")
    )
    counts_by_stratum = defaultdict(list)
    for stratum, *bin_counts in histogram_df.collect():
        counts_by_stratum[tuple(stratum)].append(bin_counts)

    cutoffs = {}
    for stratum, stratum_counts in counts_by_stratum.items():
        bins, candidate_counts, decoy_counts = np.array(sorted(stratum_counts)).T
        expected_false_positives = candidate_counts.sum() * (
            np.cumsum(decoy_counts) / max(decoy_counts.sum(), 1)
        )
        within_fdr = (
            expected_false_positives
            <= settings.false_discovery_rate * np.cumsum(candidate_counts)
        )
        cutoffs[stratum] = int(
            bins[within_fdr & (bins < _bin_p_values(settings.significance))].max(
                initial=-1
            )
        )
    return cutoffs


def _find_spans(
    texts: pa.Array,
    cutoffs: Mapping[Stratum, int],
    settings: ScanSettings,
    whole_matches: bool = False,
) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in KNOWN_PATTERNS.items():
        for doc_idx, match in _iter_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                spans[doc_idx].append(
                    Span(kind, *match.span(0 if whole_matches else match.lastindex))
                )
    candidates = _find_candidates(texts, settings)
    for token, p_value_bin in zip(candidates, _bin_tokens(candidates), strict=True):
        if p_value_bin <= cutoffs.get(token.stratum, -1):
            spans[token.doc].append(
                Span("random", token.start, token.start + len(token.text))
            )
    return [
        sorted(doc_spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for doc_spans in spans
    ]


def find_secrets(
    docs: DataFrame,
    settings: ScanSettings = ScanSettings(),
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with one :class:`Span` per finding, sorted by start, then by :data:`KINDS` order.

    Spans of different kinds may overlap. Null or empty text produces no spans. Only ``text`` is read,
    so other columns may be null and duplicate rows get identical spans. An existing ``secrets`` column
    is replaced. The corpus is scanned twice and never shuffled.

    An assignment's span covers its value. With ``whole_matches``, it starts at the key, such as ``token``.
    """
    cutoffs = fit_cutoffs(docs, settings)
    return with_text_columns(
        docs,
        lambda texts: {"secrets": _find_spans(texts, cutoffs, settings, whole_matches)},
        _SECRETS_SCHEMA,
    )


def _mask_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a ``redacted`` text column with each group of overlapping findings replaced by a placeholder.

    The value is null where :func:`find_secrets` finds nothing. An existing ``redacted`` column is replaced.
    """
    cutoffs = fit_cutoffs(docs, settings)

    def redact(texts: pa.Array) -> Columns:
        text_spans = zip(texts, _find_spans(texts, cutoffs, settings), strict=True)
        return {
            "redacted": [
                _mask_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in text_spans
            ]
        }

    return with_text_columns(docs, redact, "redacted string")
