"""End-to-end CLI tests covering arguments, output files and exit codes."""

import json

import pytest
from pyspark.errors import AnalysisException

from aftercare import TableFolder
from aftercare.catalog import JOBS
from aftercare.cli import main
from aftercare.sources.csv_folder import export_csv_folder
from tests.builders import CSV_FIELDS
from tests.compare import assert_rows, make_df, run_statement


def test_list_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Flag every claim line" in capsys.readouterr().out


def test_run_writes_result_alongside_job_output_tables(spark, messy_data, tmp_path):
    assert (
        main(
            ["run", "validate_claims", "--data", messy_data, "--output", str(tmp_path)]
        )
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "accepted",
        "quarantine",
        "result",
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_statement(messy_data, "validate_claims"),
    )


def write_measure_inputs(spark, data_dir, output_dir, without=""):
    for name, fields in CSV_FIELDS.items():
        TableFolder(spark, data_dir)[name].select(fields).drop(without).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_measure_runs_with_only_required_columns(spark, messy_data, tmp_path):
    write_measure_inputs(spark, messy_data, tmp_path)
    assert_rows(
        JOBS["snf_readmission"](spark, str(tmp_path)),
        run_statement(messy_data, "snf_readmission"),
    )


@pytest.mark.parametrize("column", ["dob", "readmit_yn"])
def test_missing_column_fails_run(spark, messy_data, tmp_path, column):
    write_measure_inputs(spark, messy_data, tmp_path, without=column)
    with pytest.raises(ValueError, match=column):
        main(["measure", "--data", str(tmp_path), "--output", f"{tmp_path}/run"])
    with pytest.raises(AnalysisException, match=column):
        main(
            [
                "run",
                "snf_readmission",
                "--data",
                str(tmp_path),
                "--output",
                f"{tmp_path}/run",
            ]
        )
    assert not (tmp_path / "run").exists()


def test_missing_table_fails_run(spark, tmp_path):
    with pytest.raises(ValueError, match="claims, members"):
        main(["measure", "--data", str(tmp_path), "--output", f"{tmp_path}/run"])


def test_reconcile_fails_on_duplicate_rows(spark, tmp_path):
    for name, copies in {"once": 1, "twice": 2}.items():
        make_df(
            spark, "line_id long, snfrm_n int", [(1, 0), (2, 0), (3, 1)] * copies
        ).write.parquet(f"{tmp_path}/{name}")
    input_args = ["--expected", f"{tmp_path}/once", "--actual", f"{tmp_path}/twice"]
    assert main(["reconcile", *input_args, "--output", str(tmp_path)]) == 1


def test_measure_with_name_mapping_is_validated_against_golden_file(
    spark, messy_data, tmp_path
):
    column_mappings = {
        name: {field: f"{name}.{field[::-1]}" for field in fields}
        for name, fields in CSV_FIELDS.items()
    }
    column_mappings["claims"]["line_id"] = "row_no"
    for name, mapping in column_mappings.items():
        df = (
            TableFolder(spark, messy_data)[name]
            .select(*reversed(mapping))
            .toDF(*reversed(mapping.values()))
        )
        df.selectExpr("*", "'misleading' AS case_id").write.parquet(
            f"{tmp_path}/dw_{name}.parquet"
        )
    name_mapping = {
        "tables": {name: f"dw_{name}" for name in column_mappings},
        "table_columns": column_mappings,
    }
    (tmp_path / "names.json").write_text(json.dumps(name_mapping))
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path)]
    assert main(["measure", *path_args, "--names", f"{tmp_path}/names.json"]) == 0

    fields = (
        "row_no,long,true",
        "snfrm_numer_yn,string,true",
        "snfrm_denom_yn,string,true",
    )
    (tmp_path / "schema.csv").write_text("\n".join(["name,datatype,nullable", *fields]))

    def run_accept(label, rows):
        lines = [",".join(map(str, row)) for row in rows]
        (tmp_path / f"{label}.csv").write_text("\n".join(["key,numer,denom", *lines]))
        golden_args = [
            "--golden",
            f"{tmp_path}/{label}.csv",
            "--schema",
            f"{tmp_path}/schema.csv",
            "--key",
            "row_no",
        ]
        return main(
            [
                "accept",
                "--actual",
                f"{tmp_path}/flags",
                *golden_args,
                "--output",
                f"{tmp_path}/{label}",
            ]
        )

    extra, duplicated, changed, *rest = flags = run_statement(
        messy_data, "snf_readmission"
    )
    assert run_accept("sound", flags) == 0
    assert (
        run_accept(
            "spoilt",
            [
                duplicated,
                duplicated,
                (*changed[:2], ""),
                (-(10**15), "N", "N"),
                ("", "", ""),
                *rest,
            ],
        )
        == 1
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/spoilt/verdict"),
        [(len(flags) + 2, len(flags), 5, False)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/spoilt/findings"),
        [
            (extra.line_id, 0, 1, "extra", []),
            (duplicated.line_id, 2, 1, "repeated", []),
            (changed.line_id, 1, 1, "changed", ["snfrm_denom_yn"]),
            (-(10**15), 1, 0, "missing", []),
            (None, 1, 0, "null_key", []),
        ],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        run_accept("malformed", [("1.5", "N", "N")])
    assert not (tmp_path / "malformed").exists()


def test_reconcile_distinguishes_matching_and_differing_runs(
    spark, messy_data, tmp_path
):
    for name, options in {
        "whole": [],
        "batched": ["--batches", "2"],
        "wider": ["--transfer-gap-days", "4"],
    }.items():
        assert (
            main(
                [
                    "measure",
                    "--data",
                    messy_data,
                    "--output",
                    f"{tmp_path}/{name}",
                    *options,
                ]
            )
            == 0
        )
    for name, exit_code in {"batched": 0, "wider": 1}.items():
        input_args = [
            "--expected",
            f"{tmp_path}/whole/flags",
            "--actual",
            f"{tmp_path}/{name}/flags",
        ]
        assert (
            main(["reconcile", *input_args, "--output", f"{tmp_path}/{name}"])
            == exit_code
        )
        assert (tmp_path / name / "differences").exists() == bool(exit_code)


def test_measure_csv_supports_name_mapping(spark, sample_data, tmp_path):
    name_mapping = {
        "tables": {"claims": "lines"},
        "columns": {"line_id": "row_no", "admit_date": "began"},
    }
    (tmp_path / "names.json").write_text(json.dumps(name_mapping))
    tables = {
        name: TableFolder(spark, sample_data)[name].select(fields)
        for name, fields in CSV_FIELDS.items()
    }
    tables["lines"] = tables.pop("claims").withColumnsRenamed(name_mapping["columns"])
    schemas = {name: df.schema for name, df in tables.items()}
    export_csv_folder(spark, tables, schemas, f"{tmp_path}/data", f"{tmp_path}/schemas")
    path_args = [
        "--data",
        f"{tmp_path}/data",
        "--schemas",
        f"{tmp_path}/schemas",
        "--output",
        str(tmp_path),
    ]
    assert main(["measure-csv", *path_args, "--names", f"{tmp_path}/names.json"]) == 0
    flags = spark.read.parquet(f"{tmp_path}/flags")
    assert flags.columns == ["row_no", "snfrm_numer_yn", "snfrm_denom_yn"]
    assert_rows(flags, run_statement(sample_data, "measure_from_csv_folder"))
