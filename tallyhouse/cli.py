"""Command-line interface with one subcommand per back-office job, for use with any scheduler.

The input directory is read-only. The first job that needs a stored table copies it to the output
directory, and later jobs use that copy. Every job requires the error log.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import business_day, cutoff_time
from tallyhouse.operators.settlement import ROUTES, get_bank_detail
from tallyhouse.plans import (
    bank_refresh,
    bulk_load,
    close,
    compaction,
    intake,
    pending,
    report_repair,
)
from tallyhouse.plans.layout import write_by_bank_group
from tallyhouse.plans.morning import FAILED, run_morning_jobs
from tallyhouse.plans.office import BackOffice
from tallyhouse.plans.report_folder import DETAIL_FILES, TOTALS_FILES
from tallyhouse.queries.catalogue import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources.bank_feed import read_feed, restore_feed
from tallyhouse.sources.inputs import has_table, read_table
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import Store
from tallyhouse.streaming.inbox import (
    run_available_now,
    read_feed_stream,
    read_table_stream,
)
from tallyhouse.streaming.intake import (
    build_feed_ingest_writer,
    build_notification_ingest_writer,
    build_payment_ingest_writer,
)
from tallyhouse.streaming.monitors import (
    build_error_burst_writer,
    build_failure_rate_writer,
    build_notification_pair_writer,
)
from tallyhouse.streaming.settlement import (
    build_status_split_writer,
    build_totals_writer,
)

Job = Callable[[BackOffice, argparse.Namespace], int | None]

_REPORT_KINDS = {"totals": TOTALS_FILES, "details": DETAIL_FILES}


def take_over(office: BackOffice, args: argparse.Namespace) -> None:
    """Import an existing back office's available tables and reports from the input directory."""
    tables = (
        "payments",
        "notifications",
        "accounts",
        "banks",
        "status_rows",
        "report_file_lines",
    )
    _import_available_tables(office, args, *tables)


def morning(office: BackOffice, args: argparse.Namespace) -> int:
    """Refresh the bank master and close the previous day; exit with 1 if any job failed."""
    office.take_over(args.input, "banks")
    payments = _read_ledger(office, args, [business_day(args.run_date)])
    with _resolve_feed_dir(office, args, [args.run_date]) as feed_dir:
        reports = run_morning_jobs(
            office, payments, feed_dir, args.run_date, args.line_end
        )
    for report in reports:
        print(f"{report.job}: {report.outcome}, {report.n_rows} rows")
        if report.failure:
            print(f"{report.job} failed: {report.failure}", file=sys.stderr)
    return int(any(report.outcome == FAILED for report in reports))


def refresh_banks(office: BackOffice, args: argparse.Namespace) -> None:
    """Apply the run date's feed file to the bank master."""
    office.take_over(args.input, "banks")
    with _resolve_feed_dir(office, args, [args.run_date]) as feed_dir:
        bank_refresh.refresh_banks(office, feed_dir, args.run_date, args.line_end)


def split(office: BackOffice, args: argparse.Namespace) -> None:
    """Copy the previous day's payments into the status tables."""
    days = [business_day(args.run_date)]
    close.split_days(office, _read_ledger(office, args, days), days)


def export_totals(office: BackOffice, args: argparse.Namespace) -> None:
    """Write the previous day's totals file from the current status tables."""
    close.export_totals(office, [business_day(args.run_date)])


def export_details(office: BackOffice, args: argparse.Namespace) -> None:
    """Write the previous day's detail files from the current status tables."""
    close.export_details(office, [business_day(args.run_date)])


def close_day(office: BackOffice, args: argparse.Namespace) -> None:
    """Run or rerun the daily close for the day before the run date."""
    payments = _read_ledger(office, args, [business_day(args.run_date)])
    close.close_day(office, payments, args.run_date, args.resume)


def backfill(office: BackOffice, args: argparse.Namespace) -> None:
    """Run the daily close for every day in the ledger."""
    close.backfill(office, _read_ledger(office, args))


def reconcile(office: BackOffice, args: argparse.Namespace) -> int:
    """Reconcile a daily close's report files with its tables; exit with 1 if they differ."""
    discrepancies = close.find_discrepancies(office, args.run_date)
    if discrepancies.isEmpty():
        return 0
    discrepancies.show(truncate=False)
    return 1


def repair_reports(office: BackOffice, args: argparse.Namespace) -> None:
    """Regenerate missing or corrupt reports from the status tables, leaving valid ones unchanged."""
    kinds = [_REPORT_KINDS[args.only]] if args.only else _REPORT_KINDS.values()
    actions = report_repair.repair_reports(office, args.run_date, args.bank, kinds)
    for action, n_files in sorted(actions.groupBy("action").count().collect()):
        print(f"{action}: {n_files} files")


def bank_payments(office: BackOffice, args: argparse.Namespace) -> None:
    """Fetch the previous day's payments for one bank and route from its bank group's ledger partition."""
    office.take_over(args.input, "payments")
    payments = office.payments_to(args.bank, [business_day(args.run_date)])
    _save_or_show(get_bank_detail(payments, args.route, args.bank, args.run_date), args)


def settle_pending(office: BackOffice, args: argparse.Namespace) -> None:
    """Update pending payments with the outcomes from the staged payments."""
    office.take_over(args.input, "payments")
    pending.settle_pending(office, *_inputs(office, args, "staged_payments"))


def compact(office: BackOffice, args: argparse.Namespace) -> None:
    """Compact small files in the ledger, notifications and error log."""
    compaction.compact_store(office, args.file_bytes)


def lay_out(office: BackOffice, args: argparse.Namespace) -> None:
    """Write a copy of the ledger partitioned by day and bank group."""
    write_by_bank_group(
        office.store, _read_ledger(office, args), *_inputs(office, args, "bank_groups")
    )


def ingest_payments(office: BackOffice, args: argparse.Namespace) -> None:
    """Ingest payment requests, skipping those already recorded."""
    office.take_over(args.input, "payments")
    intake.ingest_payments(
        office, *_inputs(office, args, "payment_requests", "tran_types")
    )


def ingest_backlog(office: BackOffice, args: argparse.Namespace) -> None:
    """Like ingest-payments, but numbered and published day by day."""
    office.take_over(args.input, "payments")
    intake.ingest_backlog(
        office, *_inputs(office, args, "payment_requests", "tran_types")
    )


def notify_outcomes(office: BackOffice, args: argparse.Namespace) -> None:
    """Record a notification for each failed or pending payment from the previous day. Run once a day."""
    office.take_over(args.input, "notifications", "accounts")
    payments = _read_ledger(office, args, [business_day(args.run_date)])
    intake.record_outcome_notifications(
        office, payments, office.accounts.read(), cutoff_time(args.run_date)
    )


def ingest_notices(office: BackOffice, args: argparse.Namespace) -> None:
    """Ingest notification requests, skipping those already recorded."""
    office.take_over(args.input, "notifications", "accounts")
    intake.ingest_notifications(
        office, *_inputs(office, args, "notification_requests"), office.accounts.read()
    )


def reclose_late(office: BackOffice, args: argparse.Namespace) -> None:
    """Ingest payment requests dated before the run date and rerun the close for the affected days."""
    office.take_over(args.input, "payments")
    close.reprocess_late_payments(
        office, *_inputs(office, args, "payment_requests", "tran_types"), args.run_date
    )


def load_payments(office: BackOffice, args: argparse.Namespace) -> None:
    """Bulk-load the staged payments."""
    office.take_over(args.input, "payments")
    bulk_load.load_payments(
        office, *_inputs(office, args, "staged_payments", "tran_types")
    )


def load_accounts(office: BackOffice, args: argparse.Namespace) -> None:
    """Bulk-load the staged accounts."""
    office.take_over(args.input, "accounts")
    bulk_load.load_accounts(office, *_inputs(office, args, "staged_accounts"))


def catch_up_banks(office: BackOffice, args: argparse.Namespace) -> None:
    """Apply every feed file to the bank master."""
    office.take_over(args.input, "banks")
    with _resolve_feed_dir(office, args) as feed_dir:
        bank_refresh.apply_feed_backlog(
            office, read_feed(office.spark, feed_dir, line_end=args.line_end)
        )


def watch(office: BackOffice, args: argparse.Namespace) -> None:
    """Run a streaming job on the data available in the inbox or, with --every, until stopped."""
    writer = _build_stream_writer(office, args)
    if args.every:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)


_STREAMS = (
    "payments",
    "notices",
    "banks",
    "split",
    "totals",
    "failures",
    "notice-pairs",
    "error-bursts",
)

_OPTIONS = {
    "stream": {"choices": _STREAMS},
    "--inbox": {"help": "has a folder per table, such as payments or bank_feed"},
    "--every": {"type": int, "metavar": "SECONDS"},
    "--input": {"help": "the folder of input tables"},
    "--output": {"help": "the back office's folder"},
    "--run-date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--bank": {"help": "a bank's exact name"},
    "--route": {"choices": list(ROUTES.values())},
    "--only": {"choices": list(_REPORT_KINDS)},
    "--feed": {
        "help": "the folder of bank feed files; by default the input's archive of them"
    },
    "--crlf": {
        "dest": "line_end",
        "action": "store_const",
        "const": "\r\n",
        "default": "\n",
        "help": "the files in the feed folder end their lines with CR LF",
    },
    "--resume": {
        "action": "store_true",
        "help": "finish the latest attempt instead of starting over",
    },
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "the size to aim for",
    },
    "--save": {
        "help": "write the result to this new folder instead of showing its start"
    },
}

# Each job's options in addition to --input and --output; brackets mark optional ones.
_JOB_USAGE: dict[Job, str] = {
    take_over: "",
    morning: "--run-date [--feed] [--crlf]",
    refresh_banks: "--run-date [--feed] [--crlf]",
    split: "--run-date",
    export_totals: "--run-date",
    export_details: "--run-date",
    close_day: "--run-date [--resume]",
    backfill: "",
    reconcile: "--run-date",
    repair_reports: "[--run-date] [--bank] [--only]",
    bank_payments: "--run-date --bank --route [--save]",
    settle_pending: "",
    compact: "[--file-bytes]",
    lay_out: "",
    ingest_payments: "",
    ingest_backlog: "",
    notify_outcomes: "--run-date",
    ingest_notices: "",
    reclose_late: "--run-date",
    load_payments: "",
    load_accounts: "",
    catch_up_banks: "[--feed] [--crlf]",
    watch: "stream --inbox [--every] [--crlf]",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "feed" in args and args.line_end != "\n" and not args.feed:
        parser.error("--crlf needs --feed")
    if args.job:
        office = BackOffice(build_session(), args.output)
        _import_available_tables(office, args, "bank_groups", "error_log")
        return args.job(office, args) or 0

    query = discover_queries()[args.name]
    query_kwargs = {
        name: value
        for name in ("run_date", "bank", "route")
        if (value := getattr(args, name))
    }
    for name in query_kwargs.keys() - inspect.signature(query).parameters.keys():
        parser.error(f"{args.name} takes no --{name.replace('_', '-')}")
    _save_or_show(query(build_session(), args.input, **query_kwargs), args)
    return 0


def _add_options(command: argparse.ArgumentParser, usage: str) -> None:
    for token in usage.split():
        option = token.strip("[]")
        command.add_argument(
            option,
            **_OPTIONS[option],
            **({"required": True} if token[0] == "-" else {}),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, usage in _JOB_USAGE.items():
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        command.set_defaults(job=job)
        _add_options(command, f"--input --output {usage}")

    queries = discover_queries()
    command = subparsers.add_parser(
        "query",
        help="Run a ready-made query; its --help lists them.",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(q).splitlines()[0]}"
            for name, q in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(job=None)
    command.add_argument("name", choices=queries, metavar="NAME")
    _add_options(command, "--input [--run-date] [--bank] [--route] [--save]")
    return parser


def _build_stream_writer(
    office: BackOffice, args: argparse.Namespace
) -> DataStreamWriter:
    def read_inbox(name: str) -> DataFrame:
        return read_table_stream(office.spark, f"{args.inbox}/{name}", name)

    match args.stream:
        case "payments":
            office.take_over(args.input, "payments")
            return build_payment_ingest_writer(
                office,
                read_inbox("payment_requests"),
                *_inputs(office, args, "tran_types"),
            )
        case "notices":
            office.take_over(args.input, "notifications", "accounts")
            return build_notification_ingest_writer(
                office, read_inbox("notification_requests"), office.accounts.read()
            )
        case "banks":
            office.take_over(args.input, "banks")
            return build_feed_ingest_writer(
                office,
                read_feed_stream(
                    office.spark, f"{args.inbox}/bank_feed", args.line_end
                ),
            )
        case "split":
            return build_status_split_writer(office, read_inbox("payments"))
        case "totals":
            return build_totals_writer(office, read_inbox("payments"))
        case "failures":
            return build_failure_rate_writer(office, read_inbox("payments"))
        case "notice-pairs":
            return build_notification_pair_writer(
                office, read_inbox("payments"), read_inbox("notifications")
            )
        case "error-bursts":
            return build_error_burst_writer(office, read_inbox("error_log"))
    raise ValueError(f"no streaming job is called {args.stream!r}")


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _import_available_tables(
    office: BackOffice, args: argparse.Namespace, *names: str
) -> None:
    office.take_over(
        args.input,
        *[name for name in names if has_table(office.spark, args.input, name)],
    )


def _inputs(
    office: BackOffice, args: argparse.Namespace, *names: str
) -> list[DataFrame]:
    return [read_table(office.spark, args.input, name) for name in names]


def _read_ledger(
    office: BackOffice, args: argparse.Namespace, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the stored ledger or, if it is still empty, the input payments table."""
    if office.payments.is_empty():
        return read_table(office.spark, args.input, "payments")
    return office.payments.read(days)


@contextmanager
def _resolve_feed_dir(
    office: BackOffice, args: argparse.Namespace, days: Sequence[date] | None = None
) -> Iterator[str]:
    """Yield the --feed directory if given, otherwise a temporary one restored from the input archive."""
    if args.feed:
        yield args.feed
        return
    with Scratch(office.spark) as scratch:
        yield restore_feed(
            *_inputs(office, args, "bank_feed_lines"),
            Store(office.spark, scratch.path),
            days,
        )
