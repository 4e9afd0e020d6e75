"""Incremental computation of the measure over a stream of claim lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.claims import is_inpatient
from aftercare.operators.changes import compute_changes
from aftercare.operators.ranking import first_per_group
from aftercare.parallel import run_concurrently
from aftercare.plans.measure.attribution import attribute_cases, select_snf_lines
from aftercare.plans.measure.enrollment import build_coverage_bitmaps
from aftercare.plans.measure.index import select_index_stays
from aftercare.plans.measure.rules import apply_rules
from aftercare.plans.measure.run import build_index_facts
from aftercare.plans.measure.stays import (
    STAY_KEY,
    get_birth_dates,
    meets_min_age,
    select_representative_lines,
    line_sort_order,
)
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.stored import MicroBatch, KeyedTable
from aftercare.sources.tables import Tables
from aftercare.sources.workspace import materialize
from aftercare.streaming.job import StreamJob


class CurrentCaseFlags(StreamJob):
    """Incrementally maintains SNF cases and their flags, matching a full run over all lines received.

    A late-arriving line can change any of its member's flags, so each batch recomputes the affected
    members. This needs only the representative line of each stay and SNF admission, not the full
    history. ``members``, ``coverage`` and ``codes`` are static; the first two are reduced to one
    row per member when the job first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Tables,
        settings: MeasureSettings = STANDARD_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.codes = tables["codes"]
        self.settings = settings
        self.members = KeyedTable(spark, f"{folder}/members", ["member_id"])
        coverage_bitmaps = build_coverage_bitmaps(tables["coverage"])
        self.members.create(
            get_birth_dates(tables["members"]).join(
                coverage_bitmaps, "member_id", "left"
            )
        )
        self.stays = KeyedTable(spark, f"{folder}/stays", STAY_KEY)
        self.admissions = KeyedTable(
            spark, f"{folder}/admissions", ["member_id", "admit_date", "case_id"]
        )
        self.cases = KeyedTable(spark, f"{folder}/cases", ["member_id", "case_id"])

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Persist to share one scan: each consumer would otherwise decode the whole micro-batch, regardless of its filters.
        lines = (
            batch_df.filter(is_inpatient()).filter("member_id IS NOT NULL").persist()
        )
        try:
            affected_ids = materialize(lines.select("member_id").distinct())
            members = self.members.matching(affected_ids)
            self._remember(lines, members, batch)
        finally:
            lines.unpersist()

        stays = self.stays.matching(affected_ids)
        coverage_bitmaps = members.drop("dob")
        facts = build_index_facts(
            select_index_stays(stays, self.settings),
            stays,
            coverage_bitmaps,
            self.codes,
            self.settings,
        )
        cases = attribute_cases(
            apply_rules(facts, self.settings),
            self.admissions.matching(affected_ids),
            self.settings,
        )
        if self.cases.exists():
            cases = compute_changes(
                self.cases.matching(affected_ids), cases, self.cases.key
            )
        self.cases.merge(cases, batch)

    def _remember(
        self, lines: DataFrame, members: DataFrame, batch: MicroBatch
    ) -> None:
        stay_lines = select_representative_lines(lines, settings=self.settings)
        stays = stay_lines.join(members.select("member_id", "dob"), "member_id").filter(
            meets_min_age(self.settings)
        )
        admissions = select_snf_lines(lines).select(
            *self.admissions.key, "line_id", "service_line", "facility_id"
        )
        run_concurrently(
            self.spark,
            lambda: self.stays.fold(
                stays,
                partial(first_per_group, order=line_sort_order(self.settings)),
                batch,
            ),
            lambda: self.admissions.fold(
                admissions, partial(first_per_group, order=["line_id"]), batch
            ),
        )

    def result(self) -> DataFrame:
        return self.cases.read()
