"""Tests for quality signals against a Python reference, rule ordering and short-circuit evaluation."""

import random
import re
from collections import Counter

import pyarrow as pa

from aftercare.llm.quality import (
    STANDARD_RULES,
    Rule,
    Signals,
    RuleProfile,
    first_failed_rules,
    apply_quality_rules,
    profile_rules,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeat_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeat_indices),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(3)
    parts = ["a ", "b ", "é ", "\n", "\n", " ", "#", "\r", "a b\n"]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=n % 30))) for n in range(500)
    ]
    result = apply_quality_rules(
        documents(spark, rows, "kept", "N_WORDS", "failed"), report=COUNT_COLUMNS
    )
    assert result.columns == [
        "doc_id",
        "text",
        "failed",
        *COUNT_COLUMNS,
        "kept",
        "rejected_by",
    ]
    assert_rows(
        result.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )


def test_each_rule_rejects_only_its_target_defect():
    words = random_text(100, 5).split()
    # Synthetic low-quality texts, keyed by the rule that should reject them.
    bad_texts = {
        "few_words": " ".join(words[:49]),
        "repeated_words": " ".join(words[:30] * 2),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
        "many_symbols": " ".join(words) + "#" * 11,
        "odd_word_length": " ".join(word * 5 for word in words),
        "few_letters": " ".join(words + [str(1000 + n) for n in range(44)]),
        "shouting": " ".join(words).upper(),
    }
    signals = Signals(
        pa.array(
            [*bad_texts.values(), " ".join(words[:50]), " ".join(words) + "#" * 10]
        )
    )
    for rule in STANDARD_RULES:
        assert rule.rejects(signals).tolist() == [
            name == rule.name for name in bad_texts
        ] + [False, False]
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        assert first_failed_rules(Signals(signals.texts), rules).to_pylist() == [
            *bad_texts,
            None,
            None,
        ]


def test_later_rules_skip_rejected_documents():
    seen = []

    def spy_predicate(signals):
        seen.extend(signals.texts.to_pylist())
        return signals.n_words > 2

    rules = [
        Rule("short", lambda signals: signals.n_words < 2),
        Rule("long", spy_predicate),
    ]
    signals = Signals(pa.array(["a", "a b", "", "a b c"]))
    assert first_failed_rules(signals, rules).to_pylist() == [
        "short",
        None,
        "short",
        "long",
    ]
    assert seen == ["a b", "a b c"]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        Rule(name, None) for name in ("idle", "slow", "twin", "cheap", "cheap_idle")
    ]
    profile = RuleProfile(
        seconds={"idle": 2, "slow": 50, "twin": 1.5, "cheap": 1, "cheap_idle": 0.1},
        outcomes={
            frozenset({"cheap", "twin"}): 10,
            frozenset({"slow"}): 100,
            frozenset(): 500,
        },
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "cheap",
        "slow",
        "cheap_idle",
        "twin",
        "idle",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    def slow_predicate(signals):
        return signals.n_words < min(sum(range(3_000_000)), 20)

    rules = [
        Rule("wasteful", slow_predicate),
        Rule("cheap", lambda signals: signals.n_words < 10),
    ]
    docs = documents(spark, [(n, random_text(n, n)) for n in range(100)])
    profile = profile_rules(docs, rules)
    assert profile.outcomes == {
        frozenset({"wasteful", "cheap"}): 10,
        frozenset({"wasteful"}): 10,
        frozenset(): 80,
    }
    assert [rule.name for rule in profile.order(rules)] == ["cheap", "wasteful"]
    assert (
        sum(profile_rules(docs, rules[1:], sample_documents=20).outcomes.values()) < 40
    )
    assert (
        apply_quality_rules(docs, rules, sample_documents=1).filter("kept").count()
        == 80
    )


def test_no_rows_and_no_rules(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
    assert_rows(
        apply_quality_rules(documents(spark, [(1, None)]), rules=[]),
        [(1, None, True, None)],
    )
    assert_rows(
        apply_quality_rules(documents(spark, [(1, None)])),
        [(1, None, False, "few_words")],
    )
