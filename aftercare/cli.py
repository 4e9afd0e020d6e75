"""Measure readmissions after transfers to skilled nursing facilities."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import asdict

from aftercare.catalog import JOBS
from aftercare.functions.rates import FLAG_PREFIX
from aftercare.operators.reconcile import count_differences, list_differences
from aftercare.plans.intake.loading import flag_csv_folder
from aftercare.plans.intake.warehouse import flag_warehouse
from aftercare.plans.upkeep.golden import check_against_golden
from aftercare.session import build_session
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources import files
from aftercare.sources.naming import DEFAULT_NAMING, Naming
from aftercare.sources.tables import write_table

_DEFAULT_THRESHOLDS = {
    name: value
    for name, value in asdict(STANDARD_SETTINGS).items()
    if type(value) is int
}


def _settings(args: argparse.Namespace) -> MeasureSettings:
    return MeasureSettings(
        window_scoped=args.window_scoped,
        **{name: getattr(args, name) for name in _DEFAULT_THRESHOLDS},
    )


def _load_naming(args: argparse.Namespace) -> Naming:
    return (
        Naming(**json.loads(files.read_text(build_session(), args.names)))
        if args.names
        else DEFAULT_NAMING
    )


def _cmd_list(args: argparse.Namespace) -> int:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _cmd_run(args: argparse.Namespace) -> int:
    """Run a job over a folder of Parquet tables and write its result to OUTPUT/result."""
    spark, job = build_session(), JOBS[args.job]
    job_kwargs = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    write_table(job(spark, args.data, **job_kwargs), f"{args.output}/result")
    return 0


def _cmd_measure(args: argparse.Namespace) -> int:
    """Flag every claim line of a folder of Parquet tables and write OUTPUT/flags."""
    flag_warehouse(
        build_session(),
        args.data,
        args.output,
        _load_naming(args),
        _settings(args),
        args.batches,
    )
    return 0


def _cmd_measure_csv(args: argparse.Namespace) -> int:
    """Load a folder of CSV tables with strict validation, flag every claim line and write OUTPUT/flags."""
    flag_csv_folder(
        build_session(),
        args.data,
        args.schemas,
        args.output,
        _settings(args),
        _load_naming(args),
    )
    return 0


def _cmd_accept(args: argparse.Namespace) -> int:
    """Validate a Parquet result against a golden CSV file. Write OUTPUT/findings, and exit with 1 if there are any."""
    actual_df = build_session().read.parquet(args.actual)
    summary_df, _ = check_against_golden(
        actual_df, args.golden, args.schema, args.key, args.prefix, args.output
    )
    summary_df.show()
    return 0 if summary_df.first().passed else 1


def _cmd_reconcile(args: argparse.Namespace) -> int:
    """Compare two Parquet results. If they differ, write OUTPUT/differences and exit with 1."""
    spark = build_session()
    compare_args = (
        spark.read.parquet(args.expected),
        spark.read.parquet(args.actual),
        args.key,
        args.prefix,
    )
    summary_df = write_table(
        count_differences(*compare_args), f"{args.output}/verdicts"
    )
    summary_df.show(truncate=False)
    if summary_df.filter("NOT passed").isEmpty():
        return 0
    write_table(list_differences(*compare_args), f"{args.output}/differences")
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aftercare", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    data_help = "folder with the tables as NAME.parquet"
    output_help = "folder to write to"
    add_command("list", _cmd_list)
    add_command("run", _cmd_run, data=data_help, output=output_help).add_argument(
        "job", choices=JOBS, metavar="JOB"
    )

    measure = add_command("measure", _cmd_measure, data=data_help, output=output_help)
    measure.add_argument(
        "--batches",
        type=int,
        help="work in batches of members; repeat the command to resume",
    )
    measure_csv = add_command(
        "measure-csv",
        _cmd_measure_csv,
        data="folder of NAME.csv tables",
        schemas="folder of schema files",
        output=output_help,
    )
    for command in (measure, measure_csv):
        command.add_argument(
            "--names", help='JSON file with your "tables", "columns" or "table_columns"'
        )
        command.add_argument(
            "--window-scoped",
            action="store_true",
            help="count only care in the risk window",
        )
        for name, default in _DEFAULT_THRESHOLDS.items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=int,
                default=default,
                help=f"default {default}",
            )

    reconcile = add_command(
        "reconcile",
        _cmd_reconcile,
        expected="the stored result",
        actual="the new result",
        output=output_help,
    )
    accept = add_command(
        "accept",
        _cmd_accept,
        actual="the result",
        golden="the CSV file",
        schema="its schema",
        output=output_help,
    )
    for command in (reconcile, accept):
        command.add_argument(
            "--key", nargs="+", default=["line_id"], help="columns that pair the rows"
        )
        command.add_argument(
            "--prefix",
            default=FLAG_PREFIX,
            help="compare the columns that start with this",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.handler(args)
