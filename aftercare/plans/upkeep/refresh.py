"""Incrementally refresh a stored result by recomputing only the members affected by changes.

A member is the smallest unit that can be recomputed: one late-arriving line can change any of that
member's flags, however old, but never another member's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.flags import any_of, is_yes
from aftercare.functions.rates import FLAGS
from aftercare.operators.changes import DELETED, SEQUENCE, get_latest_changes
from aftercare.operators.sieve import BloomFilter
from aftercare.operators.skew import salted_join
from aftercare.plans.measure.run import readmission_flags
from aftercare.plans.measure.stays import get_birth_dates, mask_unused_claim_fields
from aftercare.plans.upkeep.feeds import (
    CLAIM_FEED,
    COVERAGE_FEED,
    with_corrected_claims,
)
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.stored import KeyedTable
from aftercare.sources.tables import Tables, with_tables
from aftercare.sources.workspace import materialize


def get_affected_members(tables: Tables) -> DataFrame:
    """Return the members referenced by a valid change, plus those a changed line previously belonged to."""
    claim_changes = CLAIM_FEED.change_set(tables["claim_changes"])
    original_lines = tables["claims"].join(
        claim_changes.select("line_id").distinct(), "line_id", "left_semi"
    )
    claim_members = claim_changes.select("member_id").union(
        original_lines.select("member_id")
    )
    return (
        claim_members.union(
            COVERAGE_FEED.change_set(tables["coverage_changes"]).select("member_id")
        )
        .dropna()
        .distinct()
    )


def filter_by_members(tables: Tables, member_ids: DataFrame) -> Tables:
    """Filter the measure's input tables to the given members, keeping their full histories."""
    return with_tables(
        tables,
        claims=salted_join(
            mask_unused_claim_fields(tables["claims"]),
            member_ids,
            ["member_id"],
            "left_semi",
            ["line_id"],
        ),
        coverage=salted_join(
            tables["coverage"], member_ids, ["member_id"], "left_semi", ["elig_month"]
        ),
        members=get_birth_dates(tables["members"]).join(
            member_ids, "member_id", "left_semi"
        ),
    )


def refresh_result(
    result: KeyedTable, tables: Tables, settings: MeasureSettings = STANDARD_SETTINGS
) -> None:
    """Merge the effects of ``claim_changes`` and ``coverage_changes`` into the stored line flags.

    ``claims`` and ``coverage`` are the pre-change snapshots that ``result`` was computed from.
    Only inserts, updates and deletes are written, so a second refresh with the same changes writes no rows.
    """
    affected_tables = filter_by_members(
        tables, materialize(get_affected_members(tables))
    )
    coverage = COVERAGE_FEED.apply(
        affected_tables["coverage"], tables["coverage_changes"]
    )
    updated_tables = with_tables(
        with_corrected_claims(affected_tables), coverage=coverage
    )
    stored_flags = result.read()
    is_flagged = any_of(map(is_yes, FLAGS))
    changes = CLAIM_FEED.change_set(tables["claim_changes"]).select(
        "line_id", SEQUENCE, DELETED
    )

    # Most lines are unchanged and unflagged both before and after, so they can skip the comparison.
    candidate_filter = BloomFilter(
        changes.select("line_id").union(
            stored_flags.filter(is_flagged).select("line_id")
        )
    )
    after = candidate_filter.candidates(
        readmission_flags(updated_tables, settings), also=is_flagged
    )
    before = candidate_filter.candidates(stored_flags)
    upserts = after.join(before, stored_flags.columns, "left_anti")
    voids = get_latest_changes(changes, CLAIM_FEED.key).filter(F.col(DELETED))
    deletes = voids.select("line_id", DELETED).join(before, "line_id", "left_semi")
    result.merge(upserts.unionByName(deletes, allowMissingColumns=True))
