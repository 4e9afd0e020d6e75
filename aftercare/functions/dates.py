"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftercare.settings import DAYS_PER_YEAR

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_number(date: Column | str) -> Column:
    """Return the number of calendar months since January 1970, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - (1970 * 12 + 1)


def first_day_of(month: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), month)


def age_years(as_of_date: Column | str, dob: Column | str) -> Column:
    """Return the age in years on the given date, using the average year length."""
    return F.datediff(as_of_date, dob) / DAYS_PER_YEAR
