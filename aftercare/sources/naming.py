"""Table and column name mappings for running the measure on a warehouse with its own naming."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.schemas import MEASURE_INPUT_COLUMNS
from aftercare.sources.tables import Tables


@dataclass(frozen=True)
class Naming:
    """Maps the library's canonical names to a warehouse's names.

    Attributes:
        tables: Table name overrides.
        columns: Column name overrides, applied across tables.
        table_columns: Complete per-table column mappings, used instead of ``columns``. Unlisted columns are ignored.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    table_columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def table(self, name: str) -> str:
        """Return the warehouse's name for a table."""
        return self.tables.get(name, name)

    def _columns_of(self, table: str) -> Mapping[str, str]:
        return self.table_columns.get(
            table,
            {
                name: self.columns.get(name, name)
                for name in MEASURE_INPUT_COLUMNS[table]
            },
        )

    def adopt(self, tables: Tables) -> dict[str, DataFrame]:
        """Select the required columns of the measure's four inputs under canonical names. Fails if any are missing."""
        missing = [
            self.table(name)
            for name in MEASURE_INPUT_COLUMNS
            if self.table(name) not in tables
        ]
        if missing:
            raise ValueError(f"The measure lacks the tables {', '.join(missing)}")
        return {
            name: self._adopt_table(name, tables[self.table(name)])
            for name in MEASURE_INPUT_COLUMNS
        }

    def _adopt_table(self, table: str, df: DataFrame) -> DataFrame:
        column_map = self._columns_of(table)
        aliases = {name.lower(): f"_{i}" for i, name in enumerate(df.columns)}
        resolved = {
            name: aliases.get(column_map.get(name, "").lower())
            for name in MEASURE_INPUT_COLUMNS[table]
        }
        missing = [
            column_map.get(name, name)
            for name, alias in resolved.items()
            if alias is None
        ]
        if missing:
            raise ValueError(
                f"The table {self.table(table)} lacks the columns {', '.join(missing)}"
            )
        positional_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
        return positional_df.select(
            *[F.col(alias).alias(name) for name, alias in resolved.items()]
        )

    def restore(self, result: DataFrame) -> DataFrame:
        """Rename result columns back to the warehouse's names, giving precedence to the claims mapping."""
        column_map = {**self.columns, **self._columns_of("claims")}
        return result.toDF(*[column_map.get(name, name) for name in result.columns])


DEFAULT_NAMING = Naming()
