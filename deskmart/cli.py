"""The `deskmart` CLI. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from deskmart.dashboard.charts import FilterValues
from deskmart.dashboard.filters import TimeRange
from deskmart.defaults import AS_OF
from deskmart.jobs import Job, all_jobs
from deskmart.marts.staging import register_staging_view
from deskmart.plans.daily_refresh import refresh_from_csv
from deskmart.quality.audit import audit_warehouse
from deskmart.session import build_session
from deskmart.sources.catalog import register_tables
from deskmart.sources.csv_files import DIALECT
from deskmart.sources.inputs import RAW_TABLE, read_raw_tickets
from deskmart.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 20


def _parse_time_range(text: str) -> TimeRange:
    start, end = text.split("..")
    return TimeRange(
        *(date.fromisoformat(bound) if bound else None for bound in (start, end))
    )


# Keyword arguments to `add_argument` for each job parameter type.
_ARGUMENT_KWARGS_BY_TYPE = {
    str: {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM]"},
    TimeRange: {"type": _parse_time_range, "metavar": "START..END"},
    FilterValues: {"nargs": "+"},
}

_OPTION_HELP = {
    "data_dir": "folder of the input tables",
    "output_dir": "folder of the warehouse; by default a new one in the shared folder",
    "as_of": "when the full extract was taken",
    "until": "how far the daily extracts reach",
    "learn_until": "learn from the incidents before this time and answer the later ones",
    "retrain": "train a new model, or use the stored one",
    "num_features": "hash buckets for the terms of a new model",
    "rebuild": "rebuild the marts first, or use them as they are stored",
    "time_range": "creation dates from START up to but not including END; either may be left out",
    "snapshots": "snapshot dates from START up to but not including END; either may be left out",
    "priorities": "priority levels to keep, such as Critical; by default all",
    "categories": "categories to keep; by default all",
    "files_per_batch": "at most this many new files in one batch; by default all",
    "loads": "apply the changes in this many loads",
    "since": "leave out the daily extracts before this date",
    "retry_delay": "seconds before a failed stage is tried again",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskmart").setLevel(logging.INFO)
    options.action(options)


def _run(options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _job_parameters(options.job)
    }
    result = options.job(build_session(options.master), **job_kwargs)
    if options.save_to is None:
        result.show(MAX_DISPLAY_ROWS)
    else:
        write_options = {**DIALECT, "header": True} if options.format == "csv" else {}
        result.write.options(**write_options).save(options.save_to, options.format)


def _refresh_from_csv(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(options.master), options.output_dir)
    refresh_from_csv(
        options.folder, warehouse, options.as_of, "\r\n" if options.crlf else "\n"
    ).show()


def _register_view(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(options.master), options.output_dir)
    for name in register_tables(warehouse, options.database):
        print(name)
    if warehouse.has(RAW_TABLE):
        print(
            register_staging_view(
                warehouse.spark, options.database, RAW_TABLE, options.as_of
            )
        )


def _audit(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    raw_tickets = read_raw_tickets(spark, options.data_dir or options.warehouse)
    audit = audit_warehouse(
        Warehouse(spark, options.warehouse),
        Warehouse(spark, options.findings_dir),
        raw_tickets,
    )
    audit.outcomes.orderBy("status", "model", "column_name").show(
        audit.outcomes.count(), truncate=False
    )
    audit.disagreements.orderBy("model", "value").show(MAX_DISPLAY_ROWS, truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(f"{name:36} {_job_summary(job)}" for name, job in all_jobs().items())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskmart", description="Service-desk incident analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser("list", help="name all jobs and say what they do").set_defaults(
        action=_list_jobs
    )

    jobs = commands.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in all_jobs().items():
        _add_options(jobs.add_parser(name, description=inspect.getdoc(job)), job)

    refresh = commands.add_parser(
        "refresh-from-csv",
        help="run the daily refresh on a folder of exported CSV files",
    )
    refresh.add_argument("folder")
    refresh.add_argument(
        "--crlf", action="store_true", help="records end in CR LF, as on Windows"
    )
    refresh.set_defaults(action=_refresh_from_csv)

    register = commands.add_parser(
        "register",
        help="enter the stored tables in Spark's catalog for SQL and BI tools",
    )
    register.add_argument("--database", required=True)
    register.set_defaults(action=_register_view)

    audit = commands.add_parser(
        "audit", help="test a warehouse as it is stored, without changing it"
    )
    audit.add_argument("warehouse", help="folder of the warehouse")
    audit.add_argument(
        "--data-dir", help="folder of the tickets, if the warehouse has no raw table"
    )
    audit.add_argument(
        "--findings-dir",
        help="folder for the findings; by default a new one in the shared folder",
    )
    audit.set_defaults(action=_audit)

    for command in (refresh, register):
        command.add_argument(
            "--output-dir", required=True, help="folder of the warehouse"
        )
        command.add_argument(
            "--as-of",
            **_ARGUMENT_KWARGS_BY_TYPE[datetime],
            default=AS_OF,
            help=_OPTION_HELP["as_of"],
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in _job_parameters(job):
        arg_kwargs = next(
            kwargs
            for type_, kwargs in _ARGUMENT_KWARGS_BY_TYPE.items()
            if parameter.annotation in (type_, type_ | None)
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = _OPTION_HELP.get(parameter.name, "")
        if parameter.default is parameter.empty:
            parser.add_argument(flag, **arg_kwargs, required=True, help=help_text)
        else:
            default_suffix = " (default: %(default)s)" if parameter.default else ""
            parser.add_argument(
                flag,
                **arg_kwargs,
                default=parameter.default,
                help=help_text + default_suffix,
            )
    parser.add_argument(
        "--save-to",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    parser.set_defaults(action=_run, job=job)


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
