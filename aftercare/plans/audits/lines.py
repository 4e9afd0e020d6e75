"""Audits of claim lines and their member ids."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.ascii import ascii_upper
from aftercare.functions.claims import is_inpatient
from aftercare.functions.dates import month_number, utc_date
from aftercare.functions.flags import first_matching_label, is_yes, matching_labels
from aftercare.functions.rates import rate
from aftercare.operators.bitmaps import build_bitmaps, count_between
from aftercare.operators.sequence import number_rows
from aftercare.operators.sieve import BloomFilter
from aftercare.operators.skew import salted_join
from aftercare.schemas import CLAIM_CONTENT_COLUMNS
from aftercare.sources.workspace import materialize


def repeated_lines(claims: DataFrame) -> DataFrame:
    """Return each line that duplicates one received earlier, with the original line id and its copy number.

    For most lines only a hash is shuffled. Lines with a duplicate hash are sorted by their full content.
    """
    lines = claims.filter("member_id IS NOT NULL")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    content_hash = F.xxhash64(
        *CLAIM_CONTENT_COLUMNS, *map(F.isnull, CLAIM_CONTENT_COLUMNS)
    )
    hashed = lines.withColumn("content", content_hash)
    duplicate_hashes = materialize(
        hashed.groupBy("content").count().filter("count > 1").select("content")
    )
    candidates = materialize(BloomFilter(duplicate_hashes).candidates(hashed))
    hash_matches = materialize(
        salted_join(
            candidates, duplicate_hashes, ["content"], "left_semi", ["line_id"]
        ).drop("content")
    )
    numbered = number_rows(
        hash_matches, CLAIM_CONTENT_COLUMNS, ["received_at", "line_id"]
    )
    return numbered.filter("position > 1").select(
        "line_id",
        F.col("first.line_id").alias("original_line_id"),
        F.expr("int(position - 1) AS copy_no"),
        F.datediff(utc_date("received_at"), utc_date("first.received_at")).alias(
            "days_later"
        ),
    )


def find_uncovered_lines(claims: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return each line whose member had no medical coverage in the admission month, with the reason."""
    coverage_bitmaps = build_bitmaps(
        coverage,
        ["member_id"],
        month_number("elig_month"),
        {"listed": F.lit(True), "covered": is_yes("cover_medical")},
    )
    lines = claims.dropna(subset=["member_id", "admit_date"]).withColumn(
        "month", month_number("admit_date")
    )
    reasons = {
        "never_listed": F.isnull("listed"),
        "month_missing": count_between("listed", "month", "month") == 0,
    }
    return (
        salted_join(lines, coverage_bitmaps, ["member_id"], "left", ["line_id"])
        .filter(count_between("covered", "month", "month") == 0)
        .select(
            "line_id",
            "member_id",
            F.trunc("admit_date", "month").alias("service_month"),
            first_matching_label(reasons, "month_not_covered").alias("reason"),
        )
    )


def build_lag_triangle(claims: DataFrame) -> DataFrame:
    """Count inpatient lines by discharge month and months until receipt, with cumulative completeness."""
    month_window = Window.partitionBy("discharge_month")
    lag = month_number(utc_date("received_at")) - month_number("discharge_date")
    return (
        claims.filter(is_inpatient() & F.isnotnull("discharge_date"))
        .groupBy(
            F.trunc("discharge_date", "month").alias("discharge_month"),
            lag.alias("lag_months"),
        )
        .agg(F.count("*").alias("claim_lines"))
        .withColumn(
            "lines_so_far",
            F.sum("claim_lines").over(month_window.orderBy("lag_months")),
        )
        .withColumn(
            "completeness",
            rate("lines_so_far", F.sum("claim_lines").over(month_window)),
        )
    )


def find_member_issues(
    claims: DataFrame, members: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Return each member id that the measure would drop or misclassify, with its row count per table and its issues."""
    sources = {
        "claim_lines": claims.selectExpr("member_id", "date(NULL) AS dob"),
        "member_rows": members.select("member_id", "dob"),
        "coverage_rows": coverage.selectExpr("member_id", "date(NULL) AS dob"),
    }
    tagged_sources = [
        df.withColumn("source", F.lit(i)) for i, df in enumerate(sources.values())
    ]
    member_stats = (
        reduce(DataFrame.union, tagged_sources)
        .filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            *[
                F.expr(f"count_if(source = {i}) AS {name}")
                for i, name in enumerate(sources)
            ],
            F.min("dob").alias("earliest_dob"),
            F.max("dob").alias("latest_dob"),
        )
    )
    normalized_id_window = Window.partitionBy(ascii_upper(F.trim("member_id")))
    issues = {
        "not_in_members": F.expr("member_rows = 0"),
        "misspelt": F.expr("member_rows = 0 AND some_spelling_listed"),
        "repeated": F.expr("member_rows > 1"),
        "no_dob": F.expr("member_rows > 0 AND earliest_dob IS NULL"),
        "several_dobs": F.expr("earliest_dob < latest_dob"),
        "no_coverage": F.expr("coverage_rows = 0"),
    }
    return (
        member_stats.withColumn(
            "some_spelling_listed", F.max("member_rows").over(normalized_id_window) > 0
        )
        .select("member_id", *sources, matching_labels(issues).alias("issues"))
        .filter("size(issues) > 0")
    )
