"""Document quality filters, run as a cascade that short-circuits on the first failed rule.

Each rule's cost and rejections are profiled on a sample. The rules are then ordered by
rejections per second, counting only documents that pass the earlier rules. The order
affects how much work is done, but never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.llm import arrays
from aftercare.llm.tasks import (
    Columns,
    map_text_batches,
    sanitize_text,
    with_text_columns,
)
from aftercare.llm.text import split_words

SYMBOLS = b"#*$%&|<>"
SAMPLE_DOCUMENTS = 2_000


class Signals:
    """Quality signals for each text in a batch, computed lazily and cached.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and are counted
    only if they contain a word.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def select(self, mask: np.ndarray) -> "Signals":
        """Return the signals for the texts selected by ``mask``, reusing any cached counts."""
        selected = Signals(self.texts.filter(mask))
        cached_counts = {
            name: value[mask]
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }
        vars(selected).update(cached_counts)
        return selected

    @cached_property
    def _words(self) -> tuple[pa.Array, np.ndarray]:
        return split_words(self.texts)

    @cached_property
    def _lines(self) -> tuple[pa.Array, np.ndarray]:
        lines, offsets = arrays.from_lists(pc.split_pattern(self.texts, "\n"))
        has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
        return lines.filter(has_word), arrays.lengths_to_offsets(
            arrays.segment_sums(has_word, offsets)
        )

    def _sum_over_words(self, metric_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        words, offsets = self._words
        return arrays.segment_sums(np.asarray(metric_fn(words)), offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words[1])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total number of code points in words."""
        return self._sum_over_words(pc.utf8_length)

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        """Number of words with at least one uppercase letter and no lowercase letters."""
        return self._sum_over_words(pc.utf8_is_upper)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words with at least one letter."""
        return self._sum_over_words(
            lambda words: pc.match_substring_regex(words, r"\pL")
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data, offsets = arrays.to_bytes(self.texts)
        symbol_positions = np.flatnonzero(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        )
        return np.diff(np.searchsorted(symbol_positions, offsets))

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.diff(self._lines[1])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of lines that duplicate an earlier line in the same text."""
        lines, offsets = self._lines
        codes, distinct_lines = arrays.factorize(lines)
        text_line_keys = np.unique(
            arrays.segment_ids(offsets) * len(distinct_lines) + codes
        )
        return self.n_lines - np.bincount(
            text_line_keys // max(len(distinct_lines), 1), minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by word trigrams that occur more than once in the same text."""
        words, offsets = self._words
        codes, vocabulary = arrays.factorize(words)
        trigram_counts = np.maximum(self.n_words - 2, 0)
        starts = arrays.concat_ranges(offsets[:-1], trigram_counts)
        trigram_ids = arrays.segment_ids(arrays.lengths_to_offsets(trigram_counts))
        for step in range(3):
            trigram_ids = arrays.factorize(
                trigram_ids * len(vocabulary) + codes[starts + step]
            )[0].astype(np.int64)
        repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        is_covered = np.zeros(len(codes), bool)
        is_covered[repeated_starts[:, None] + np.arange(3)] = True
        return arrays.segment_sums(is_covered, offsets)


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for each text to reject."""

    name: str
    rejects: Callable[[Signals], np.ndarray]


STANDARD_RULES = (
    Rule("few_words", lambda s: s.n_words < 50),
    Rule("repeated_words", lambda s: 2 * s.n_repeat_words > s.n_words),
    Rule("repeated_lines", lambda s: 2 * s.n_dup_lines > s.n_lines),
    Rule("many_symbols", lambda s: 10 * s.n_symbols > s.n_words),
    Rule(
        "odd_word_length",
        lambda s: (s.word_chars < 3 * s.n_words) | (s.word_chars > 12 * s.n_words),
    ),
    Rule("few_letters", lambda s: 10 * s.n_letter_words < 7 * s.n_words),
    Rule("shouting", lambda s: 2 * s.n_capital_words > s.n_words),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: CPU seconds per rule, and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by additional rejections per second. Break ties by lower cost, then input order."""
        remaining, ordered, passing = list(rules), [], dict(self.outcomes)

        def score_rule(rule: Rule) -> tuple[float, float]:
            cost = max(self.seconds.get(rule.name, 0), 1e-9)
            return (
                sum(count for failed, count in passing.items() if rule.name in failed)
                / cost,
                -cost,
            )

        while remaining:
            ordered.append(max(remaining, key=score_rule))
            remaining.remove(ordered[-1])
            passing = {
                failed: count
                for failed, count in passing.items()
                if ordered[-1].name not in failed
            }
        return ordered


def _compute_signals(texts: pa.Array, names: Sequence[str]) -> tuple[Signals, Columns]:
    signals = Signals(texts)
    return signals, {name: getattr(signals, name) for name in names}


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> RuleProfile:
    """Profile every rule on about ``sample_documents`` documents.

    Signals in ``report`` are precomputed, so their cost is excluded from the timings.
    """

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        precomputed, _ = _compute_signals(batch["text"], report)
        seconds, rejection_masks = [], []
        for rule in rules:
            signals = precomputed.select(np.ones(len(batch), bool))
            start_time = time.thread_time()
            rejection_masks.append(rule.rejects(signals))
            seconds.append((time.thread_time() - start_time) / len(batch))
        failed_rules = [
            [rule.name for rule in compress(rules, row)]
            for row in np.transpose(rejection_masks)
        ]
        return {"failed": failed_rules, "seconds": [seconds] * len(batch)}

    if not rules:
        return RuleProfile({}, {})
    sample = docs.sample(
        min(sample_documents / max(docs.count(), 1), 1.0), seed=0
    ).select(sanitize_text())
    total_seconds = F.array(*[F.sum(F.col("seconds")[i]) for i in range(len(rules))])
    profiled = map_text_batches(
        sample, profile_batch, "failed array<string>, seconds array<double>"
    )
    outcomes = (
        profiled.groupBy("failed")
        .agg(F.count("*").alias("documents"), total_seconds.alias("seconds"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.seconds[i] for row in outcomes)
            for i, rule in enumerate(rules)
        },
        {frozenset(row.failed): row.documents for row in outcomes},
    )


def first_failed_rules(signals: Signals, rules: Sequence[Rule]) -> pa.Array:
    """Return the name of the first rule that each text fails, or null. Rejected texts skip the later rules."""
    failures = np.full(len(signals.texts), None, object)
    passing_indices = np.arange(len(failures))
    for rule in rules:
        if len(passing_indices) == 0:
            break
        is_rejected = rule.rejects(signals)
        if is_rejected.any():
            failures[passing_indices[is_rejected]] = rule.name
            passing_indices = passing_indices[~is_rejected]
            signals = signals.select(~is_rejected)
    return pa.array(failures, pa.string())


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the :class:`Signals` named in ``report``.

    Rules read only ``text``, so duplicate rows get the same result and other columns
    may be null. A null or empty text has no words. Existing columns with the added names are replaced.
    If a text fails several rules, ``rejected_by`` depends on the rule order chosen by profiling.
    """
    ordered_rules = profile_rules(docs, rules, report, sample_documents).order(rules)

    def evaluate_batch(texts: pa.Array) -> Columns:
        signals, signal_columns = _compute_signals(texts, report)
        failures = first_failed_rules(signals, ordered_rules)
        return {**signal_columns, "kept": failures.is_null(), "rejected_by": failures}

    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_text_columns(docs, evaluate_batch, schema)
