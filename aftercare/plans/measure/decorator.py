"""Claim decorators: jobs that return a line key and new, prefixed columns for the claims table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aftercare.functions.rates import FLAG_PREFIX
from aftercare.plans.measure.run import readmission_flags
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.tables import Tables
from aftercare.sources.workspace import materialize


class DecoratorError(ValueError):
    """Raised when a decorator's result cannot be joined to the claims."""


class ClaimDecorator(ABC):
    """Base class for calculations that return at most one row per claim line.

    All added columns must start with ``prefix``, which prevents name collisions between decorators.
    """

    prefix: str
    key = ("line_id",)

    @abstractmethod
    def compute(self, tables: Tables) -> DataFrame:
        """Return the key and the new columns, without validation."""

    def owns(self, column: str) -> bool:
        """Return whether the decorator may add a column with this name."""
        return column.startswith(self.prefix)

    def check(self, columns: Sequence[str]) -> None:
        """Raise :class:`DecoratorError` if a key column is missing or any other column lacks the prefix."""
        missing_keys = [name for name in self.key if name not in columns]
        if missing_keys:
            raise DecoratorError(f"The result lacks its key: {', '.join(missing_keys)}")
        unexpected_columns = [
            name for name in columns if name not in self.key and not self.owns(name)
        ]
        if unexpected_columns:
            raise DecoratorError(
                f"Columns must start with {self.prefix!r}: {', '.join(unexpected_columns)}"
            )

    def result(self, tables: Tables) -> DataFrame:
        """Return the key and the new columns, validating their names before the query runs."""
        result = self.compute(tables)
        self.check(result.columns)
        return result

    def decorate(self, tables: Tables) -> DataFrame:
        """Join the new columns to the claims, replacing any from an earlier run.

        A result with duplicate keys is also rejected, because the join would duplicate claim lines.
        """
        result = materialize(self.result(tables))
        duplicate_key = (
            result.groupBy(*self.key).count().filter("count > 1").drop("count").first()
        )
        if duplicate_key:
            raise DecoratorError(f"The result repeats the key {duplicate_key.asDict()}")
        new_columns = [name for name in result.columns if name not in self.key]
        return tables["claims"].drop(*new_columns).join(result, list(self.key), "left")


class ReadmissionDecorator(ClaimDecorator):
    """The SNF readmission measure as a claim decorator."""

    prefix = FLAG_PREFIX

    def __init__(self, settings: MeasureSettings = STANDARD_SETTINGS):
        self.settings = settings

    def compute(self, tables: Tables) -> DataFrame:
        return readmission_flags(tables, self.settings)
