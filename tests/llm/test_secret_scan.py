"""Tests for known secret patterns, randomness checks and false discovery rate control. All credentials are fake."""

import random
import re

import numpy as np
import pytest

from aftercare.llm.randomness import ENCODINGS, infer_encoding
from aftercare.llm.secret_scan import (
    ScanSettings,
    find_secrets,
    fit_cutoffs,
    redact_secrets,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

ENCODINGS_BY_NAME = {encoding.name: encoding for encoding in ENCODINGS}


def key(encoding: str, length: int, seed: int) -> str:
    return "".join(
        random.Random(seed).choices(ENCODINGS_BY_NAME[encoding].alphabet, k=length)
    )


def random_identifier(length: int, seed: int) -> str:
    return random_text(length, seed).title().replace(" ", "")[:length]


def spans(docs, settings=ScanSettings()):
    return find_secrets(docs, settings).selectExpr("doc_id", "inline(secrets)")


def test_known_patterns_match_regex_reference(spark):
    rng = random.Random(1)
    parts = ["token", "PassWd", "api_key", "toKen", "=", " = ", ":", '"']
    parts += ["AKIA", "A1B2C3D4", "0123456789ab", "😀", "\n"]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=40))) for n in range(1_500)
    ]
    rows += [
        (90, "token=token: abcdefg"),
        (91, "secret: 12345"),
        (92, "toKen=123456 ſecret=123456"),
    ]
    patterns = [
        (
            "assign",
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (doc_id, kind, *match.span(group))
        for doc_id, text in rows
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    assert {kind for _, kind, _, _ in expected} == {"assign", "access", "hex"}
    assert_rows(
        spans(documents(spark, rows, "secrets", "grade")).filter("kind != 'random'"),
        expected,
    )


@pytest.mark.parametrize("encoding", ENCODINGS_BY_NAME)
@pytest.mark.parametrize("length", [20, 64])
def test_random_keys_have_approximately_uniform_p_values(encoding, length):
    p_values = ENCODINGS_BY_NAME[encoding].randomness(
        [key(encoding, length, seed) for seed in range(3_000)]
    )
    assert (
        0.4 < np.median(p_values) < 0.65
        and np.mean(p_values < 0.01) < 0.035
        and np.mean(p_values < 1e-4) < 0.004
    )
    assert (
        ENCODINGS[infer_encoding(ENCODINGS_BY_NAME[encoding].alphabet)].name == encoding
    )


def test_each_randomness_check_detects_its_target_pattern():
    tokens = {
        "characters": "1a1119aa" * 6,
        "classes": "cafebdadfbec" * 4,
        "runs": "0f1e2d3c4b5a6978" * 3,
    }
    for name, token in {
        **tokens,
        "serial": "".join(3 * digit for digit in "0123456789abcdef"),
    }.items():
        assert ENCODINGS_BY_NAME["hex"].test([token])[name][0] < 1e-6
    assert ENCODINGS_BY_NAME["hex"].test([tokens["runs"]])["characters"][0] > 0.9


def test_detects_keys_among_identifiers_with_few_false_positives(spark):
    tokens = [
        (key("base62", length, n), True) for length in (20, 48) for n in range(100)
    ]
    tokens += [
        (random_identifier(length, n), False)
        for length in (20, 48)
        for n in range(1_000)
    ]
    docs = documents(
        spark,
        [
            (n, f"{token} {random_text(150, 5_000 + n)}")
            for n, (token, _) in enumerate(tokens)
        ],
    )

    detected = [tokens[row.doc_id] for row in spans(docs).collect()]
    assert sum(is_key and len(token) == 48 for token, is_key in detected) >= 98
    assert sum(is_key and len(token) == 20 for token, is_key in detected) >= 30
    assert np.mean([not is_key for _, is_key in detected]) <= 0.08
    assert spans(docs, ScanSettings(false_discovery_rate=10)).count() > 2 * len(
        detected
    )
    base62 = ENCODINGS.index(ENCODINGS_BY_NAME["base62"])
    short_cutoff, long_cutoff = (
        cutoff
        for (encoding, _), cutoff in sorted(fit_cutoffs(docs).items())
        if encoding == base62
    )
    assert short_cutoff < long_cutoff


def test_redaction_merges_overlapping_spans_and_skips_clean_texts(spark):
    rows = [
        (1, f'é token = "{key("hex", 40, 1)}" and {key("base64", 44, 2)}!'),
        (2, random_text(500, 1) + " " + "ka" * 30),
    ]
    redacted = redact_secrets(documents(spark, [*rows, (3, None)], "redacted")).select(
        "doc_id", "redacted"
    )
    assert_rows(
        redacted, [(1, 'é token = "[REDACTED]" and [REDACTED]!'), (2, None), (3, None)]
    )


def test_empty_input(spark):
    assert_rows(find_secrets(documents(spark, [])), [])
