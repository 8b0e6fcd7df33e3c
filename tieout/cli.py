"""Command-line interface: `python -m tieout <command>`. Pass --help to any command for usage."""

import argparse
import inspect
import sys
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tieout import schemas
from tieout.plans import exports
from tieout.plans.named_files import reconcile_files
from tieout.plans.reports import REJECTED_REPORT
from tieout.plans.run import Outcome, import_and_reconcile, reconcile
from tieout.plans.summary import LABELS
from tieout.queries.catalog import discover_jobs
from tieout.queries.defaults import SEED
from tieout.scope import Period, Scope
from tieout.session import build_session
from tieout.sources.books import Books
from tieout.sources.dataset import feed_stream
from tieout.sources.paths import SharedPath
from tieout.streaming.imports import BankFeedImport, SystemFileImport
from tieout.streaming.matching import LivePairs, OpenItemClearing, OverdueAlerts
from tieout.streaming.totals import DailySummary, HourlyTotals

MAX_DISPLAY_ROWS = 20

# Each `watch` target maps to its streaming job and a source factory for each side it reads.
_SYSTEM_FEED = {schemas.SYSTEM: partial(feed_stream, schema=schemas.SYSTEM_FEED)}
_BANK_FEED = {schemas.BANK: partial(feed_stream, schema=schemas.BANK_FEED)}
WATCH_TARGETS = {
    "system-files": (SystemFileImport, {schemas.SYSTEM: SharedPath}),
    "bank-feed": (BankFeedImport, _BANK_FEED),
    "pairs": (LivePairs, _SYSTEM_FEED | _BANK_FEED),
    "daily-summary": (DailySummary, _SYSTEM_FEED | _BANK_FEED),
    "hourly-totals": (HourlyTotals, _SYSTEM_FEED),
    "cleared-items": (OpenItemClearing, _BANK_FEED),
    "overdue-alerts": (OverdueAlerts, _SYSTEM_FEED | _BANK_FEED),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"tieout: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tieout", description="Reconcile a ledger with its banks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, books: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if books:
            subparser.add_argument(
                "--books", required=True, help="folder of the lasting tables"
            )
        return subparser

    run_cmd = add_command("run", _run)
    reconcile_cmd = add_command("reconcile", _reconcile)
    compare_cmd = add_command("compare", _compare, books=False)
    run_cmd.add_argument(
        "--system", required=True, help="a <unix time>.csv file or a folder of them"
    )
    compare_cmd.add_argument(
        "--system", required=True, help="a CSV file of transactions"
    )
    reconcile_cmd.add_argument(
        "--file", help="system file to reconcile (default: the newest)"
    )
    for subparser in (run_cmd, compare_cmd):
        subparser.add_argument(
            "--bank", required=True, nargs="+", help="statement files or folders"
        )
    for subparser in (run_cmd, reconcile_cmd, compare_cmd):
        subparser.add_argument(
            "--from", dest="first", required=True, help="yyyy-MM-dd or yyyy/MM/dd"
        )
        subparser.add_argument(
            "--to", dest="last", required=True, help="last day, included"
        )
    for subparser in (run_cmd, reconcile_cmd):
        subparser.add_argument(
            "--reports", help="folder for the reports (default: <books>/reports)"
        )
    compare_cmd.add_argument("--reports", required=True, help="folder for the reports")

    sample_cmd = add_command("sample", _sample, books=False)
    sample_cmd.add_argument(
        "--out", required=True, help="folder for system_trx/ and bank_trx/"
    )
    sample_cmd.add_argument(
        "--until", type=datetime.fromisoformat, help="last time (default: now)"
    )
    sample_cmd.add_argument("--days", type=int, default=7, help="days to cover")
    sample_cmd.add_argument(
        "--per-second", type=int, default=1, help="transactions to draw from"
    )
    sample_cmd.add_argument(
        "--size", type=int, default=exports.SAMPLE_SIZE, help="rows per side"
    )
    sample_cmd.add_argument(
        "--seed", type=int, default=SEED, help="the same seed gives the same rows"
    )
    sample_cmd.add_argument(
        "--banks",
        nargs="+",
        choices=exports.SAMPLE_BANKS,
        default=exports.SENDING_BANKS,
    )

    job_cmd = add_command("job", _job, books=False)
    job_cmd.add_argument("name", nargs="?", help="leave out to list the jobs")
    job_cmd.add_argument(
        "--tables", help="folder of books or of <table>.parquet tables"
    )
    job_cmd.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    job_cmd.add_argument(
        "--out", help="new folder for the result as Parquet (default: show its start)"
    )

    watch_cmd = add_command("watch", _watch)
    watch_cmd.add_argument("name", choices=WATCH_TARGETS)
    watch_cmd.add_argument(
        "--system", help="folder in which system files or feed parts arrive"
    )
    watch_cmd.add_argument("--bank", help="folder in which bank feed parts arrive")
    watch_cmd.add_argument(
        "--every", help="such as '1 minute' (default: catch up and stop)"
    )

    add_command("show", _show).add_argument(
        "table", nargs="?", help="leave out to list the tables"
    )
    add_command("compact", _compact)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import both folders, reconcile the newest system file and write the reports."""
    books = Books(spark, args.books)
    _print_outcome(
        import_and_reconcile(
            books, args.system, args.bank, args.first, args.last, args.reports
        )
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile rows that are already stored and write the reports."""
    period = Period.parse(args.first, args.last)
    books = _open_existing_books(spark, args.books)
    _print_outcome(
        reconcile(books, Scope(args.file or books.latest_file(), period), args.reports)
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile files without importing them, also matching rows that differ only in amount."""
    result = reconcile_files(
        spark, args.system, args.bank, args.first, args.last, args.reports
    )
    for name, value in result.first().asDict().items():
        print(f"{name:<40}{value:>24}")
    print(f"\nReports: {args.reports}")


def _print_outcome(result: Outcome) -> None:
    period = result.scope.period
    summary = result.summary.first()
    print(
        f"Reconciliation of {result.scope.file}, {period.first} through {period.last}\n"
    )
    for name, label in LABELS.items():
        print(f"{label:<40}{'-' if summary[name] is None else summary[name]:>24}")
    print(f"\nReports: {result.reports_folder}")
    if rejected_count := result.rejected_files.count():
        print(
            f"Files rejected for bad lines: {rejected_count}, listed in {REJECTED_REPORT}.csv"
        )


def _sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic transactions to a system folder and a bank folder for a trial run."""
    end = args.until or datetime.now().replace(microsecond=0)
    start = end - timedelta(days=args.days)
    folder = SharedPath(spark, args.out)
    synthetic_df = exports.generate_synthetic_transactions(
        spark, start, end, args.seed, args.per_second
    )
    exports.export_samples(
        synthetic_df, folder, int(time.time()), args.seed, args.size, args.banks
    )
    print(f"System files: {folder / exports.SYSTEM_SAMPLES}")
    print(f"Bank files: {folder / exports.BANK_SAMPLES}")


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the built-in reports, controls and models."""
    jobs = discover_jobs()
    if not args.name:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job)}")
        return
    if args.name not in jobs:
        raise ValueError(f"no job is called {args.name!r}; `tieout job` lists them")
    if not args.tables:
        raise ValueError("--tables is required")
    job = jobs[args.name]
    result = job(
        spark,
        args.tables,
        **dict(_parse_parameter(job, setting) for setting in args.set),
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_parameter(job: Callable[..., DataFrame], setting: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of that parameter's default."""
    name, _, text = setting.partition("=")
    defaults = {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]
    }
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no parameter {name!r}, only {list(defaults)}"
        )
    param_type = str if defaults[name] is None else type(defaults[name])
    try:
        return name, (
            param_type.fromisoformat(text)
            if issubclass(param_type, date)
            else param_type(text)
        )
    except (ValueError, ArithmeticError):
        raise ValueError(
            f"{name} must be written like {defaults[name]}, not {text!r}"
        ) from None


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a stored table as new files arrive."""
    job, source_factories = WATCH_TARGETS[args.name]
    for side in source_factories:
        if not getattr(args, side):
            raise ValueError(f"--{side} is required to watch {args.name}")
    sources = [
        factory(spark, getattr(args, side))
        for side, factory in source_factories.items()
    ]
    job(Books(spark, args.books), *sources).start(args.every).awaitTermination()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the stored tables, or show the first rows of one."""
    tables = _open_existing_books(spark, args.books).tables()
    if not args.table:
        for name, table in tables.items():
            print(f"{name}: version {table.version}")
    elif args.table in tables:
        tables[args.table].read().show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        raise ValueError(f"no table is called {args.table!r}, only {list(tables)}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small data folders of each partition and list unreferenced folders."""
    books = _open_existing_books(spark, args.books)
    books.commit(*(table.compacted(at_least=2) for table in books.tables().values()))
    for folder in books.unused_folders():
        print(folder)


def _open_existing_books(spark: SparkSession, folder: str) -> Books:
    books = Books(spark, folder)
    if not books.exist():
        raise FileNotFoundError(f"no books in {folder}")
    return books
