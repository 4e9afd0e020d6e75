"""Resolve "not modified" WARC revisit records to the content they refer to.

When a server returns 304, a crawler stores a WARC revisit record without a payload. Its content comes
from the latest prior full response for the same URL, provided that the HTTP validators match.

The as-of join runs on a timeline that holds only the URL and timestamp of each response. The timeline is
range-partitioned evenly, so a heavily skewed URL is spread across many tasks, and the last response from
the preceding partitions is carried forward into each partition. Payloads are shuffled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercare.llm.http_rules import canonicalize_url, merge_headers, validators_match
from aftercare.operators.skew import MIN_SPLIT_ROWS, add_salt, shuffle_partitions
from aftercare.sources.workspace import materialize

_IS_FULL_RESPONSE = "lower(warc_type) = 'response' AND status = 200 AND truncated IS NULL AND payload IS NOT NULL"
_IS_NOT_MODIFIED = "lower(warc_type) = 'revisit' AND (endswith(profile, '/server-not-modified') OR status = 304)"
_RECORD_COLUMNS = (
    "record_id",
    "warc_type",
    "warc_date",
    "profile",
    "truncated",
    "status",
    "headers",
    "payload",
)


def _with_prior_response_date(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Add ``response_date`` to each revisit: the timestamp of the latest prior response for the same ``url``."""
    events = revisits.withColumn("is_response", F.lit(False)).unionByName(
        responses.select("url", "warc_date", F.lit(True).alias("is_response")),
        allowMissingColumns=True,
    )
    # Revisits sort before responses with the same timestamp. The record id lets tied rows span partitions.
    sort_keys = "url", "warc_date", "is_response", "record_id"
    # Range boundaries are sampled, so materialize the result to give both downstream reads the same partitions.
    partitioned = events.repartitionByRange(
        shuffle_partitions(events), *sort_keys
    ).withColumn("range", F.spark_partition_id())
    response = F.when(F.col("is_response"), F.struct("url", "warc_date"))
    timeline = materialize(partitioned)

    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_responses = timeline.groupBy("range").agg(F.max(response).alias("last"))
    # Small enough to broadcast: one row per shuffle partition.
    carryover = F.broadcast(
        last_responses.select(
            "range", F.max("last").over(preceding_window).alias("inherited")
        )
    )
    url_window = (
        Window.partitionBy("range", "url")
        .orderBy(*sort_keys[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_response = F.coalesce(
        F.last(response, ignorenulls=True).over(url_window), "inherited"
    )
    return (
        timeline.join(carryover, "range")
        .withColumn("latest", latest_response)
        .filter("NOT is_response")
        .select(
            *revisits.columns,
            F.expr("if(latest.url = url, latest.warc_date, NULL) AS response_date"),
        )
    )


def resolve_revisits(
    records: DataFrame, min_piece_rows: int = MIN_SPLIT_ROWS
) -> DataFrame:
    """Return one row per not-modified revisit, with its resolved headers and payload.

    Args:
        records: Parsed WARC records: ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``,
            ``profile``, ``truncated`` (the reason, or null), and the HTTP ``status``, ``headers``
            (as a single string) and ``payload``. Other columns are ignored.
        min_piece_rows: Salting threshold. Up to this many revisits of one response stay in one task.

    Returns:
        ``record_id``, the canonical ``url``, ``warc_date``, the ``response_id`` and ``response_date``
        of the latest prior full response, an ``outcome``, and the merged ``headers`` and the
        ``payload``, which are null unless the outcome is ``validated`` or ``assumed``:

        - ``validated``: the ETags match, with Last-Modified used as a fallback;
        - ``assumed``: there are no validators to compare;
        - ``validator_mismatch``: the server validated a different version;
        - ``no_earlier_response``: no prior response exists, or the URL or date is null or invalid.

        A full response has status 200 and a payload, which may be empty, and is not truncated. Timestamp
        ties between responses are broken by highest record id. A response must be strictly earlier
        than the revisit to match. Duplicate revisits each produce a row.
    """
    records = records.select(
        canonicalize_url(F.col("target_uri")).alias("url"), *_RECORD_COLUMNS
    )
    responses = records.filter(_IS_FULL_RESPONSE).filter("warc_date IS NOT NULL")
    revisits = records.filter(_IS_NOT_MODIFIED).select(
        "record_id", "url", "warc_date", "headers"
    )
    keyed_revisits = materialize(_with_prior_response_date(responses, revisits))

    join_keys = ["url", "response_date"]
    payloads = responses.selectExpr(
        "url",
        "warc_date AS response_date",
        "record_id AS response_id",
        "headers AS stored_headers",
        "payload",
    )
    keyed_revisits, payloads = add_salt(
        keyed_revisits, payloads, join_keys, ["record_id", "warc_date"], min_piece_rows
    )
    dedup_window = Window.partitionBy(*join_keys, "_salt").orderBy(
        F.desc("response_id"), "stored_headers", "payload"
    )
    payloads = payloads.withColumn("rank", F.row_number().over(dedup_window)).filter(
        "rank = 1"
    )

    is_validator_match = validators_match(F.col("stored_headers"), F.col("headers"))
    outcome = (
        F.when(F.isnull("response_date"), "no_earlier_response")
        .when(F.isnull("agree"), "assumed")
        .when(F.col("agree"), "validated")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome").isin("validated", "assumed")
    return (
        keyed_revisits.join(payloads, [*join_keys, "_salt"], "left")
        .withColumn("agree", is_validator_match)
        .withColumn("outcome", outcome)
        .select(
            *(
                "record_id",
                "url",
                "warc_date",
                "response_id",
                "response_date",
                "outcome",
            ),
            F.when(
                is_resolved, merge_headers(F.col("stored_headers"), F.col("headers"))
            ).alias("headers"),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )
