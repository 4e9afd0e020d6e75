"""Builders for test input rows. All members and codes are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aftercare.schemas import CLAIMS, MEASURE_INPUTS, TABLES

BASE_DATE = date(2023, 6, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
CSV_FIELDS = {name: list(TABLES[name])[:15] for name in MEASURE_INPUTS}
SCHEMA_FIELDS = [
    {
        "file_name": f"{name}.csv",
        "field_no": field_no,
        "field_name": field,
        "datatype": TABLES[name][field].replace("bigint", "long"),
        "nullable": "TRUE",
    }
    for name, fields in CSV_FIELDS.items()
    for field_no, field in enumerate(fields, start=1)
]


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days after ``BASE_DATE``, or None if ``offset`` is None."""
    return None if offset is None else BASE_DATE + timedelta(offset)


def month(offset: int, day_of_month: int = 15) -> date:
    """Return the given day in the month ``offset`` months after ``BASE_DATE``."""
    year, month_index = divmod(BASE_DATE.year * 12 + BASE_DATE.month - 1 + offset, 12)
    return date(year, month_index + 1, day_of_month)


def timestamp_at(hours: int) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on ``BASE_DATE``."""
    return datetime(
        BASE_DATE.year, BASE_DATE.month, BASE_DATE.day, tzinfo=UTC
    ) + timedelta(hours=hours)


def make_claim(
    case_id: str | None, admitted: int | None, discharged: int | None, **changed
) -> dict:
    """Build a default acute claim line, with column overrides from ``changed``."""
    defaults = {name: "N" if name.endswith("_yn") else None for name in CLAIMS}
    defaults |= {
        "line_id": 1,
        "member_id": "M1",
        "case_id": case_id,
        "facility_id": "F1",
        "received_at": timestamp_at(0),
    }
    defaults |= {
        "admit_date": day(admitted),
        "discharge_date": day(discharged),
        "discharge_status": "01",
    }
    defaults |= {
        "readmit_case_id": "none",
        "admits": 1,
        "principal_dx": "J18",
        "service_line": "I11a",
    }
    return defaults | changed


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are empty, except for ``schema_fields``."""
    data_dir.mkdir(exist_ok=True)
    tables = {"schema_fields": SCHEMA_FIELDS} | tables
    for name, column_types in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_delivery_lines(delivery_id: int, file_name: str, *lines: str) -> list[dict]:
    """Build the ``delivery_lines`` rows for one file."""
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]
