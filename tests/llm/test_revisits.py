"""Tests for WARC revisit resolution on synthetic records, using hand-written cases and a brute-force reference."""

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from aftercare.llm.http_rules import canonicalize_url, merge_headers, validators_match
from aftercare.llm.revisits import resolve_revisits
from tests.compare import assert_rows, make_df

RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, "
    "truncated string, status int, headers string, payload binary"
)
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
HOME_URL = "http://example.org/"


def timestamp_at(epoch_seconds):
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


def make_response(
    record_id,
    epoch_seconds,
    url=HOME_URL,
    headers="",
    payload=b"page",
    status=200,
    truncated=None,
):
    return (
        record_id,
        "response",
        url,
        timestamp_at(epoch_seconds),
        None,
        truncated,
        status,
        headers,
        payload,
    )


def make_revisit(
    record_id,
    epoch_seconds,
    url=HOME_URL,
    headers="",
    profile=NOT_MODIFIED,
    status=None,
):
    return (
        record_id,
        "revisit",
        url,
        timestamp_at(epoch_seconds),
        profile,
        None,
        status,
        headers,
        None,
    )


def resolve(spark, records, *columns, **options):
    df = make_df(spark, RECORD_SCHEMA, records).selectExpr(
        "*", "1 AS url", "2 AS range", "3 AS outcome"
    )
    return resolve_revisits(df, **options).select("record_id", *columns)


def test_url_canonicalization(spark):
    cases = {
        " <HTTP://User@Example.ORG:80> ": HOME_URL,
        "https://a.b:443/X y?b=2&utm_source=x&&a=1#top": "https://a.b/X%20y?a=1&b=2",
        "https://a.b:80/?utm_medium=y": "https://a.b:80/",
        "example.org/path": None,
        "": None,
        None: None,
    }
    df = make_df(spark, "url string", [(url,) for url in cases])
    assert_rows(df.select("url", canonicalize_url(F.col("url"))), cases.items())


def test_etag_and_last_modified_matching(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    cases = [
        ('ETag: "a"', 'X: 1\r\netag:"a" \r\nY: 2', True),
        ('ETag: "a"', 'ETag: W/"a"', True),
        ('ETag: W/"a"', 'ETag: "a"', False),
        (f'ETag: "a"\r\n{last_modified}', f'ETag: "b"\r\n{last_modified}', False),
        (last_modified, 'ETag: "a"', False),
        (f'ETag: "a"\r\n{last_modified}', last_modified, True),
        (last_modified, last_modified.replace("01 Jan", "08 Jan"), False),
        ('ETag: "a"', 'X-ETag: "b"', None),
        (None, None, None),
    ]
    df = make_df(spark, "stored string, fresh string", [case[:2] for case in cases])
    assert_rows(
        df.select("*", validators_match(F.col("stored"), F.col("fresh"))), cases
    )


def test_only_permitted_headers_are_merged(spark):
    stored = "HTTP/1.1 200 OK\r\nContent-Length: 4\r\nLink: a\r\nLink: b\r\nX-Hop: old\r\nServer: s\r\n 1.0\r\n\r\n"
    fresh = "content-length: 0\nLINK: c\nConnection: close, X-Hop\nX-Hop: new\nSet-Cookie: 1\nSet-Cookie: 2"
    merged = "Content-Length: 4\r\nX-Hop: old\r\nServer: s 1.0\r\nLINK: c\r\nSet-Cookie: 1\r\nSet-Cookie: 2"
    df = make_df(spark, "stored string, fresh string", [(stored, fresh), (None, None)])
    assert_rows(
        df.select(merge_headers(F.col("stored"), F.col("fresh"))), [(merged,), ("",)]
    )


def test_resolution_outcomes(spark):
    large_payload = b"x" * 3_000_000
    records = [
        make_response("v1", 10, headers='ETag: "1"\r\nAge: 1', payload=b""),
        make_response("cut", 11, truncated="length"),
        make_response("partial", 12, status=206),
        make_response("lost", 13, payload=None),
        make_response("undated", None),
        make_response("nowhere", 1, url=None),
        *[
            make_response(record_id, 20, headers='ETag: "2"', payload=large_payload)
            for record_id in ("v2", "v2", "tied", None)
        ],
        make_revisit("early", 10),
        make_revisit("same", 20, "HTTP://EXAMPLE.org#top", 'Age: 9\r\nETag: "1"'),
        make_revisit("stale", 21, headers='ETag: "1"', profile=None, status=304),
        *[make_revisit(None, 22, headers=None)] * 2,
        make_revisit("no_date", None),
        make_revisit("no_url", 30, url=None),
        make_revisit("other_url", 30, url=f"{HOME_URL}other"),
        make_revisit(
            "by_digest",
            30,
            profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        (None,) * 9,
    ]
    expected = [
        ("same", "validated", "v1", 'Age: 9\r\nETag: "1"', 0),
        ("stale", "validator_mismatch", "v2", None, None),
        *[(None, "assumed", "v2", 'ETag: "2"', len(large_payload))] * 2,
        *[
            (record_id, "no_earlier_response", None, None, None)
            for record_id in ("early", "no_date", "no_url", "other_url")
        ],
    ]
    assert_rows(
        resolve(
            spark, records, "outcome", "response_id", "headers", F.length("payload")
        ),
        expected,
    )


def test_skewed_url_is_resolved_across_ranges(spark, without_broadcasts):
    rng = random.Random(0)
    urls = [f"{HOME_URL}{rng.choice([7, 7, rng.randrange(30)])}" for _ in range(2_000)]
    captures = [(f"{n:04}", rng.randrange(500), url) for n, url in enumerate(urls)]
    responses = [
        row
        for row in captures
        if rng.random() < (0.002 if row[2].endswith("/7") else 0.3)
    ]
    expected = []
    for record_id, epoch_seconds, url in captures:
        earlier_responses = [
            (row[1], row[0])
            for row in responses
            if row[2] == url and row[1] < epoch_seconds
        ]
        expected.append(
            (record_id, max(earlier_responses)[1] if earlier_responses else None)
        )
    records = [make_response(*row) for row in responses] + [
        make_revisit(*row) for row in captures
    ]
    assert_rows(resolve(spark, records, "response_id", min_piece_rows=10), expected)


def test_empty_input(spark):
    assert_rows(resolve(spark, []), [])
