"""Column expressions for Y/N flags and conditional labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_yes(flag: str) -> Column:
    """Return true if the flag is exactly ``Y`` and false for any other value, including null."""
    return F.equal_null(flag, F.lit("Y"))


def is_no(flag: str) -> Column:
    """Return true if the flag is exactly ``N`` and false for any other value, including null."""
    return F.equal_null(flag, F.lit("N"))


def yes_no(condition: Column) -> Column:
    """Return ``Y`` where the condition is true and ``N`` where it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order. The array is never null."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or the default."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(default)
    )
