"""Tests for the URL rule hash index against brute-force matching of every rule and URL."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aftercare.llm.url_filter import build_rule_index, apply_url_rules, probe_shard
from tests.compare import assert_rows, make_df

RULE_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(params=[1 << 30, 0], ids=["index copied", "probes shuffled"])
def copied_bytes(request):
    return request.param


def judged(spark, copied_bytes, rules, urls):
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS verdict")
    index = build_rule_index(
        make_df(spark, RULE_SCHEMA, rules), shard_bytes=2_000, copied_bytes=copied_bytes
    )
    return apply_url_rules(pages_df, index, default="none").select(
        "url", "host", "path", "rule", "verdict"
    )


def test_verdicts_match_brute_force(spark, copied_bytes):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é", "org"], k=rng.randint(2, 4)))

    def random_path():
        return "/" + "".join(rng.choices(["x", "/", "é", "."], k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    expected = []
    for host, path in [(random_host(), random_path()) for _ in range(1_000)]:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        decision = (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "none")
        )
        expected.append((f"http://{host}{path}?q=/", host, path, *decision))
    assert {row[-1] for row in expected} == {"allow", "block", "none"}
    assert_rows(
        judged(spark, copied_bytes, rules, [row[0] for row in expected]), expected
    )


def test_edge_case_rules_and_urls(spark, copied_bytes):
    rules = [("ORG", "/", "allow"), ("bad.org", None, "block")]
    rules += [(None, "/", "block"), ("", "", "block"), ("net", "/", None)]
    long_path = "/" + "p" * 200_000
    expected = [
        (None, "", "", None, "none"),
        (None, "", "", None, "none"),
        ("", "", "", None, "none"),
        ("bad.org/", "", "", None, "none"),
        ("HTTP://É.Bad.ORG#/x", "É.bad.org", "", "bad.org", "block"),
        ("http://notbad.org/A\nb?c", "notbad.org", "/A\nb", "org/", "allow"),
        ("http://x.org?to=http://bad.org/", "x.org", "", None, "none"),
        ("file:///org/", "", "/org/", None, "none"),
        (f"://x.net{long_path}", "x.net", long_path, None, "none"),
    ]
    assert_rows(
        judged(spark, copied_bytes, rules, [row[0] for row in expected]), expected
    )


def test_hash_collisions_are_resolved_by_comparing_stored_rules():
    shard = pa.record_batch(
        {"digest": [1, 5, 5, 5, 9], "rule": ["a/", "b/", "c/", "d/", "e/"]}
    )
    keys = pa.array(["d/", "x/", "b/", "e/", "z/"])
    assert probe_shard(shard, keys, np.array([5, 5, 5, 9, 10])).tolist() == [
        3,
        -1,
        1,
        4,
        -1,
    ]


def test_empty_tables(spark, copied_bytes):
    assert_rows(
        judged(spark, copied_bytes, [], ["http://a/b"]),
        [("http://a/b", "a", "/b", None, "none")],
    )
    assert_rows(judged(spark, copied_bytes, [("a", "/", "block")], []), [])
