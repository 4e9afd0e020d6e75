"""Strict loading and validation. All CSV data here, valid or malformed, is synthetic."""

from datetime import date

import pytest

from aftercare import TableFolder, flag_csv_folder, load_csv_folder
from aftercare.plans.intake import queries
from aftercare.schemas import MEASURE_INPUTS
from aftercare.sources.csv_folder import export_csv_folder
from aftercare.sources.declared import (
    SchemaError,
    parse_schema_file,
    schemas_by_file,
    table_name,
)
from tests.builders import CSV_FIELDS, make_delivery_lines, write_tables
from tests.compare import assert_rows, run_statement

SCHEMA_FILE = "name,datatype,nullable\nid,long,TRUE\nnote,string,true\nday,date,true\n"
FIELDS = [
    {
        "file_name": "notes.csv",
        "field_no": field_no,
        "field_name": name,
        "datatype": datatype,
        "nullable": "true",
    }
    for field_no, name, datatype in [
        (3, "day", "date"),
        (1, "id", "long"),
        (2, "note", "string"),
    ]
]
VALID_LINES = {
    "+007,007,2024-02-29": (7, "007", date(2024, 2, 29)),
    "-9223372036854775808, padded ,": (-(2**63), " padded ", None),
    ",,": (None, None, None),
    '"1","a, b,","1582-10-10"': (1, "a, b,", date(1582, 10, 10)),
    '2,"say ""ж"", then go",': (2, 'say "ж", then go', None),
    '3,"",': (3, None, None),
    '4,5" pipe\\,': (4, '5" pipe\\', None),
}
MALFORMED_LINES = {
    "1,a": ("too_few_fields", None),
    " ": ("too_few_fields", None),
    '1,"cut, off': ("too_few_fields", None),
    "x,a,,": ("too_many_fields", None),
    "1.0,a,never": ("bad_long", "id"),
    " 1,a,": ("bad_long", "id"),
    "1\n,a,": ("bad_long", "id"),
    "-,a,": ("bad_long", "id"),
    "١,a,": ("bad_long", "id"),
    "9223372036854775808,a,": ("bad_long", "id"),
    "1,a,2023-02-29": ("bad_date", "day"),
    "1,a,2023-2-01": ("bad_date", "day"),
    "1,a,2023-02-01 ": ("bad_date", "day"),
    "1,a,0000-01-01": ("bad_date", "day"),
}


@pytest.fixture(scope="module")
def notes(tmp_path_factory):
    valid_delivery = make_delivery_lines(1, "notes.csv", "ANY HEADER", "", *VALID_LINES)
    malformed_delivery = make_delivery_lines(
        2, "notes.csv", "id,note,day", *VALID_LINES, *MALFORMED_LINES
    )
    return write_tables(
        tmp_path_factory.mktemp("notes"),
        delivery_lines=valid_delivery + malformed_delivery,
        schema_fields=FIELDS,
    )


def make_csv_folder(tmp_path, csv_text, schema_name="notes.csv"):
    for subdir, name, content in [
        ("data", "notes.csv", csv_text),
        ("schemas", schema_name, SCHEMA_FILE),
    ]:
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / name).write_bytes(content.encode())
    return str(tmp_path / "data"), str(tmp_path / "schemas")


def test_strict_scan_parses_valid_files_and_skips_malformed_files(spark, notes):
    parsed_df = queries.scan_csv_strict(spark, notes, "notes.csv").drop("line_no")
    assert_rows(parsed_df, [(1, *values) for values in VALID_LINES.values()])


def test_malformed_rows_are_quarantined_with_first_failure_reason(spark, notes):
    quarantined_df = queries.quarantine_malformed_rows(spark, notes).select(
        "line_text", "reason", "field_name"
    )
    assert_rows(
        quarantined_df, [(text, *error) for text, error in MALFORMED_LINES.items()]
    )


def test_only_accepted_deliveries_are_loaded(spark, messy_data, tmp_path):
    queries.measure_deliveries(spark, messy_data, str(tmp_path))
    report = run_statement(messy_data, "load_table_set")
    for name in MEASURE_INPUTS:
        row_counts = (
            spark.read.parquet(f"{tmp_path}/tables/{name}")
            .groupBy("delivery_id")
            .count()
        )
        accepted_files = [
            file
            for file in report
            if file.file_name == f"{name}.csv" and file.delivery_accepted
        ]
        assert_rows(
            row_counts,
            [
                (file.delivery_id, file.data_rows)
                for file in accepted_files
                if file.data_rows
            ],
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/refused").select("delivery_id"),
        [(8,), (10,), (11,)],
    )


def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, messy_data, tmp_path
):
    tables = TableFolder(spark, messy_data)
    schemas = {
        table_name(name): schema
        for name, schema in schemas_by_file(tables["schema_fields"]).items()
    }
    export_csv_folder(spark, tables, schemas, f"{tmp_path}/data", f"{tmp_path}/schemas")
    loaded = load_csv_folder(spark, f"{tmp_path}/data", f"{tmp_path}/schemas")
    for name, fields in CSV_FIELDS.items():
        rows = tables[name].select(fields).collect()
        assert_rows(
            loaded[name],
            [[None if value == "" else value for value in row] for row in rows],
        )


def test_crlf_line_endings_are_supported(spark, tmp_path):
    loaded = load_csv_folder(
        spark,
        *make_csv_folder(tmp_path, "id,note,day\r\n1,07,2020-01-31\r\n\r\n2,,\r\n"),
    )
    assert_rows(loaded["notes"], [(1, "07", date(2020, 1, 31)), (2, None, None)])


def test_folder_load_matches_delivery_parsing_and_splits_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    loaded = load_csv_folder(
        spark,
        *make_csv_folder(tmp_path, "\n".join(["id,note,day", *list(VALID_LINES) * 40])),
    )
    assert_rows(loaded["notes"], list(VALID_LINES.values()) * 40)
    assert len(loaded["notes"].inputFiles()) > 4


def test_non_nullable_field_rejects_missing_value(spark, tmp_path):
    input_dirs = make_csv_folder(tmp_path, "id,note,day\n,a,\n")
    (tmp_path / "schemas" / "notes.csv").write_text(
        SCHEMA_FILE.replace("TRUE", "false")
    )
    with pytest.raises(Exception, match="missing_value in id"):
        load_csv_folder(spark, *input_dirs)
    fields = [
        field | {"nullable": "false"} if field["field_name"] == "id" else field
        for field in FIELDS
    ]
    data_dir = write_tables(
        tmp_path,
        delivery_lines=make_delivery_lines(1, "notes.csv", "header", ",a,"),
        schema_fields=fields,
    )
    quarantined_df = queries.quarantine_malformed_rows(spark, data_dir)
    assert_rows(
        quarantined_df.select("reason", "field_name"), [("missing_value", "id")]
    )


@pytest.mark.parametrize(
    "row",
    [
        "1,a,,",
        "1.5,a,",
        "1,a,2023-02-30",
        "1,a,2023-2-1",
        "1,a,2023-02-01x",
        *MALFORMED_LINES,
    ],
)
def test_malformed_row_fails_folder_load_before_writing_output(spark, tmp_path, row):
    input_dirs = make_csv_folder(tmp_path, f"id,note,day\n1,fine,2020-01-01\n{row}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        flag_csv_folder(spark, *input_dirs, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_missing_schema_fails_folder_load(spark, tmp_path):
    with pytest.raises(SchemaError, match="notes.csv"):
        load_csv_folder(
            spark, *make_csv_folder(tmp_path, "id,note,day\n", schema_name="other.csv")
        )


@pytest.mark.parametrize(
    "text",
    ["name,type\nid,long", SCHEMA_FILE + "x,float,true", SCHEMA_FILE + "id,long,true"],
)
def test_invalid_schema_files_are_rejected(text):
    with pytest.raises(SchemaError):
        parse_schema_file(text)


def test_table_name_rejects_path_traversal():
    with pytest.raises(SchemaError):
        table_name("../claims.csv")


def test_each_line_is_either_accepted_or_quarantined_unchanged(
    spark, messy_data, tmp_path
):
    queries.validate_claims(spark, messy_data, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        TableFolder(spark, messy_data)["claims"].collect(),
    )
