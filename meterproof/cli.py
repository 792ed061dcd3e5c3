"""Command-line interface. Secrets are read from environment variables, never from arguments."""

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterproof import catalog
from meterproof.functions.stats import LOGGED_VERDICTS
from meterproof.plans.auditing.jobs import audit_end_to_end
from meterproof.plans.auditing.stages import STAGES
from meterproof.plans.metering.jobs import extract_database_flows
from meterproof.plans.reporting.jobs import fetch_series
from meterproof.plans.review.jobs import review_worklist
from meterproof.session import build_session
from meterproof.settings import COLLAPSE_MODES, STANDARD, DateWindow, Settings
from meterproof.sources.database import Database, copy_table
from meterproof.sources.logs import read_log_files
from meterproof.sources.service import ReportingService
from meterproof.sources.tables import SCHEMAS
from meterproof.sources.workspace import Workspace

DB_USER_ENV_VAR = "METERPROOF_DB_USER"
DB_PASSWORD_ENV_VAR = "METERPROOF_DB_PASSWORD"
ACCESS_KEY_ENV_VAR = "METERPROOF_ACCESS_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        jobs = catalog.jobs().items()
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
            )
        )
    else:
        args.action(build_session(args.master), args).show(args.show)


def _build_settings(args: argparse.Namespace) -> Settings:
    window = DateWindow(args.start, args.end)
    analysts = tuple(args.analysts)
    return Settings(
        window, args.threshold, args.run_date, analysts, args.seed, args.collapse
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_end_to_end(
        spark,
        args.data,
        _build_settings(args),
        only=args.stages,
        live=args.live,
        charts=args.charts,
        service=_build_service(args) if args.address else None,
        out_dir=args.out,
    )


def _assign_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = _build_settings(args)
    return review_worklist(
        spark, args.data, settings, csv_path=args.results, out_dir=args.out
    )


def _import_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    logs = Workspace(spark, args.out).logs
    logs.start_from(
        read_log_files(spark, {name: getattr(args, name) for name in LOGGED_VERDICTS})
    )
    return logs.read().groupBy("log_name").count()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = catalog.jobs()[args.job]
    options = {"settings": _build_settings(args), "out_dir": args.out}
    job_params = inspect.signature(job).parameters
    df = job(
        spark,
        args.data,
        **{name: options[name] for name in options if name in job_params},
    )
    return Workspace(spark, args.out).publish(f"returned/{args.job}", df)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    user = os.environ.get(DB_USER_ENV_VAR)
    password = os.environ.get(DB_PASSWORD_ENV_VAR)
    database = Database(args.url, user, password, args.connections)
    source = args.source or args.table
    if args.table == "flows":
        settings = _build_settings(args)
        return extract_database_flows(
            spark, database, settings, source=source, out_dir=args.out
        )
    copied_df = copy_table(
        spark, database, args.table, f"{args.out}/{args.table}", source
    )
    return copied_df.groupBy().count()


def _build_service(args: argparse.Namespace) -> ReportingService:
    return ReportingService(
        args.address, os.environ.get(ACCESS_KEY_ENV_VAR, ""), args.connections
    )


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = fetch_series(
        spark, args.data, _build_service(args), resume=args.resume, out_dir=args.out
    )
    return report.groupBy("failure").count()


def _build_parser() -> argparse.ArgumentParser:
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--data", required=True, help="folder of the input tables")

    outputs = argparse.ArgumentParser(add_help=False)
    outputs.add_argument("--out", required=True, help="folder for all that is written")
    outputs.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    outputs.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    scoring = argparse.ArgumentParser(add_help=False)
    iso_date = date.fromisoformat
    scoring.add_argument(
        "--start", type=iso_date, default=STANDARD.window.start, help="first gas day"
    )
    scoring.add_argument(
        "--end", type=iso_date, default=STANDARD.window.end, help="last gas day"
    )
    scoring.add_argument("--threshold", type=float, default=STANDARD.threshold)
    scoring.add_argument(
        "--run-date", type=iso_date, default=date.today(), help="default: today"
    )
    scoring.add_argument(
        "--analysts", nargs="+", default=STANDARD.analysts, metavar="NAME"
    )
    scoring.add_argument("--seed", type=int, default=STANDARD.seed)
    scoring.add_argument(
        "--collapse", choices=COLLAPSE_MODES, default=STANDARD.collapse
    )

    parser = argparse.ArgumentParser(
        "meterproof", description="Audit a meter to plant mapping."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the jobs")

    audit = commands.add_parser(
        "audit", parents=[inputs, outputs, scoring], help="run the audit"
    )
    audit.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    audit.add_argument(
        "--live", action="store_true", help="score from raw scheduled flows"
    )
    audit.add_argument(
        "--no-charts", dest="charts", action="store_false", help="with --live"
    )
    address_help = (
        f"URL with {{series_id}} and {{access_key}}; the key is ${ACCESS_KEY_ENV_VAR}"
    )
    audit.add_argument(
        "--address", help=f"request the reports that are needed: {address_help}"
    )
    audit.add_argument("--connections", type=int)
    audit.set_defaults(action=_run_audit)

    assign_help = "make the worklist from a delivered results CSV"
    assign = commands.add_parser(
        "hand-out", parents=[inputs, outputs, scoring], help=assign_help
    )
    assign.add_argument("results", metavar="FILE")
    assign.set_defaults(action=_assign_reviews)

    import_logs = commands.add_parser(
        "adopt", parents=[outputs], help="continue existing log files"
    )
    for name in LOGGED_VERDICTS:
        import_logs.add_argument(f"--{name}", required=True, metavar="FILE")
    import_logs.set_defaults(action=_import_logs)

    run = commands.add_parser(
        "run", parents=[inputs, outputs, scoring], help="run and store one job"
    )
    run.add_argument(
        "job", choices=catalog.jobs(), metavar="JOB", help="see the list command"
    )
    run.set_defaults(action=_run_job)

    extract = commands.add_parser(
        "extract", parents=[outputs, scoring], help="copy a JDBC table"
    )
    extract.add_argument(
        "table", choices=SCHEMAS, metavar="TABLE", help="the input table to fill"
    )
    url_help = f"JDBC URL; the login is ${DB_USER_ENV_VAR} and ${DB_PASSWORD_ENV_VAR}"
    extract.add_argument("--url", required=True, help=url_help)
    extract.add_argument(
        "--source", help="table, view or (subquery) alias, if not TABLE"
    )
    extract.add_argument("--connections", type=int, default=Database.connections)
    extract.set_defaults(action=_run_extract)

    fetch = commands.add_parser(
        "fetch", parents=[inputs, outputs], help="request plants' reports"
    )
    fetch.add_argument("--address", required=True, help=address_help)
    fetch.add_argument("--connections", type=int)
    fetch.add_argument(
        "--resume", action="store_true", help="keep the documents stored already"
    )
    fetch.set_defaults(action=_run_fetch)
    return parser
