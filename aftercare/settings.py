"""The thresholds that define the measure."""

import math
from dataclasses import dataclass

from pyspark.sql import Column

DAYS_PER_YEAR = 365.25


def min_days_for_age(age_years: float) -> int:
    """Convert an age in years to whole days, rounding up."""
    return math.ceil(age_years * DAYS_PER_YEAR)


@dataclass(frozen=True)
class MeasureSettings:
    """Settings for a measure run. The defaults define the standard measure.

    Thresholds that accept a ``Column`` can depend on ``run_keys``, which lets one query plan
    compute several variants at once.

    Attributes:
        min_age_days: Minimum age at discharge for a stay to be included.
        risk_window_days: Days from the hospital discharge to the end of the risk window.
        lookback_months: Months before the discharge at which the enrollment window starts.
        min_covered_months: Minimum enrollment count within that window.
        transfer_gap_days: Maximum days between the hospital discharge and the SNF admission.
        max_snf_admissions: Maximum allowed SNF count.
        max_rehab_admissions: Maximum allowed rehab count.
        adverse_statuses: SNF discharge statuses that cause exclusion: left against medical advice, and died.
        window_scoped: Use plain counts of the post-acute care inside the risk window only.
        run_keys: Claim columns that partition the claims into independent runs.
        tie_break: Claim columns that break ties among a stay's lines with equal ``admits``.
    """

    min_age_days: int | Column = min_days_for_age(65)
    risk_window_days: int | Column = 30
    lookback_months: int | Column = 12
    min_covered_months: int | Column = 13
    transfer_gap_days: int | Column = 1
    max_snf_admissions: int | Column = 1
    max_rehab_admissions: int | Column = 0
    adverse_statuses: tuple[str, ...] = ("07", "20")
    window_scoped: bool = False
    run_keys: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ("line_id",)

    def __post_init__(self):
        negative_fields = [
            name
            for name, value in vars(self).items()
            if isinstance(value, int) and value < 0
        ]
        if negative_fields:
            raise ValueError(
                f"Settings must not be negative: {', '.join(negative_fields)}"
            )

    @property
    def member_key(self) -> list[str]:
        """The columns that identify one member within one run."""
        return ["member_id", *self.run_keys]


STANDARD_SETTINGS = MeasureSettings()
