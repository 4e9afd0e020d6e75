"""End-to-end pipeline for the readmission measure."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from aftercare.functions.flags import is_yes
from aftercare.functions.rates import DENOMINATOR_FLAG, FLAGS
from aftercare.plans.measure.attribution import (
    attribute_cases,
    aggregate_case_flags,
    flag_lines,
)
from aftercare.plans.measure.enrollment import (
    count_covered_dates,
    build_coverage_bitmaps,
    with_enrollment_count,
)
from aftercare.plans.measure.index import link_target_groups, select_index_stays
from aftercare.plans.measure.post_acute import count_admissions
from aftercare.plans.measure.rules import apply_rules
from aftercare.plans.measure.stays import (
    MEASURE_DETAIL_COLUMNS,
    build_stays,
    with_exclusion_flag,
)
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.tables import Tables


def build_index_facts(
    index_stays: DataFrame,
    stays: DataFrame,
    bitmaps: DataFrame,
    codes: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Build the inputs to the measure rules, with one row per index stay and readmission target group."""
    facts = count_admissions(index_stays, stays, settings)
    facts = count_covered_dates(facts, bitmaps, settings)
    facts = link_target_groups(facts, stays, settings)
    return with_exclusion_flag(with_enrollment_count(facts), codes)


class Measure:
    """A single measure run that exposes each stage as a lazy DataFrame.

    Args:
        tables: ``claims``, ``members``, ``coverage`` and ``codes``. Columns are resolved by name;
            other tables and columns are ignored.
        settings: The thresholds to apply.
        carry: Claim columns of the index stay, or ``dob``, to propagate to cases as ``index_<name>``.
    """

    def __init__(
        self,
        tables: Tables,
        settings: MeasureSettings = STANDARD_SETTINGS,
        carry: Sequence[str] = (),
    ):
        self.tables = tables
        self.settings = settings
        self.carry = carry

    @cached_property
    def stays(self) -> DataFrame:
        """One row per inpatient stay for members who meet the minimum age."""
        details = [
            *MEASURE_DETAIL_COLUMNS,
            *(name for name in self.carry if name != "dob"),
        ]
        return build_stays(self.tables, details, self.settings)

    @cached_property
    def index_flags(self) -> DataFrame:
        """Rule inputs, counts and flags per index stay and readmission target group."""
        index_stays = select_index_stays(self.stays, self.settings)
        bitmaps = build_coverage_bitmaps(self.tables["coverage"])
        facts = build_index_facts(
            index_stays, self.stays, bitmaps, self.tables["codes"], self.settings
        )
        return apply_rules(facts, self.settings)

    @cached_property
    def cases(self) -> DataFrame:
        """One row per SNF case following an index stay. Rates are computed from these. Requires ``facility_id``."""
        return attribute_cases(
            self.index_flags, self.tables["claims"], self.settings, self.carry
        )

    @cached_property
    def denominator_stays(self) -> DataFrame:
        """The rows of :attr:`index_flags` that are in the denominator."""
        return self.index_flags.filter(is_yes(DENOMINATOR_FLAG))

    @cached_property
    def denominator_cases(self) -> DataFrame:
        """The rows of :attr:`cases` that are in the denominator. These can only be attributed to denominator stays."""
        return attribute_cases(
            self.denominator_stays, self.tables["claims"], self.settings, self.carry
        )

    @cached_property
    def flagged_cases(self) -> DataFrame:
        """Only the key and flag columns of :attr:`denominator_cases`, which are cheaper to compute."""
        return aggregate_case_flags(
            self.denominator_stays, self.tables["claims"], self.settings
        )

    @cached_property
    def flagged_claims(self) -> DataFrame:
        """Every claim line with its original columns plus the numerator and denominator flags."""
        return flag_lines(self.tables["claims"], self.flagged_cases, self.settings)


def readmission_flags(
    tables: Tables, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Run the measure and return ``line_id`` and the numerator and denominator flags for each claim line."""
    return Measure(tables, settings).flagged_claims.select("line_id", *FLAGS)
