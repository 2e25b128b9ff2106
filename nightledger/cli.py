"""Command-line interface. Run ``python -m nightledger <command> --help`` for each job's usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from nightledger.analytics import queries as analytics
from nightledger.fraud import queries as fraud
from nightledger.histories import queries as histories
from nightledger.inbox import queries as deliveries
from nightledger.plans import loads, nightly, writes
from nightledger.plans import queries as plans
from nightledger.plans.catch_up import catch_up
from nightledger.plans.status import get_table_status
from nightledger.session import build_session
from nightledger.sources.bank import Bank, JdbcBank
from nightledger.sources.day_files import FolderInbox
from nightledger.sources.tables import Inbox, TableFolder
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming import queries as streaming

_Job = Callable[[SparkSession, argparse.Namespace], None]

_DEFAULT_SCORING_PERIOD = timedelta(days=14)
_QUERIES = {
    name: function
    for module in (plans, deliveries, histories, fraud, streaming, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process's arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)


def _create(spark: SparkSession, given: argparse.Namespace) -> None:
    """Set up a warehouse, empty or from existing Parquet tables."""
    if given.adopt:
        Warehouse.adopt(spark, given.warehouse, given.adopt)
    else:
        Warehouse.create(spark, given.warehouse)


def _nightly(spark: SparkSession, given: argparse.Namespace) -> None:
    """Archive the inbox, load all feeds and extend the fraud report."""
    warehouse = Warehouse(spark, given.warehouse)
    inbox = _open_inbox(spark, given)
    bank = _open_bank(spark, given)
    nightly.run_nightly(warehouse, inbox, bank, given.time, given.archive)


def _catch_up(spark: SparkSession, given: argparse.Namespace) -> None:
    """Archive the inbox, then load and report the missed nights in order."""
    warehouse = Warehouse(spark, given.warehouse)
    inbox = _open_inbox(spark, given)
    nightly.archive_inbox(warehouse, inbox, given.archive)
    catch_up(warehouse, inbox, _open_bank(spark, given), run_dt=given.time)


def _backfill(spark: SparkSession, given: argparse.Namespace) -> None:
    """Archive the inbox, then merge its transaction files of days already loaded."""
    warehouse = Warehouse(spark, given.warehouse)
    inbox = _open_inbox(spark, given)
    nightly.archive_inbox(warehouse, inbox, given.archive)
    loads.backfill_transactions(warehouse, inbox, given.time)


def _report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Extend the fraud report from the tables as they are."""
    nightly.run_report(Warehouse(spark, given.warehouse), given.time)


def _mark_deleted(spark: SparkSession, given: argparse.Namespace) -> None:
    """Mark the cards, accounts and clients that the bank no longer has as deleted."""
    loads.load_bank_deletes(
        Warehouse(spark, given.warehouse), _open_bank(spark, given), given.time
    )


def _compact(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge small files and fold in corrections. Stop a stream before compacting its tables."""
    with Warehouse(spark, given.warehouse).transaction() as txn:
        for table_name in given.tables:
            writes.compact(txn, table_name)


def _status(spark: SparkSession, given: argparse.Namespace) -> None:
    """Show each table's row counts and watermark."""
    get_table_status(Warehouse(spark, given.warehouse).snapshot()).show(truncate=False)


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a query on a warehouse, or on a folder of Parquet tables, without changing it."""
    query = _QUERIES[given.name]
    time_args = {
        "report_dt": given.time,
        "moment": given.time,
        "previous_report_dt": given.time - timedelta(days=1),
        "runs": [(given.time, None)],
        "cutoff": given.cutoff or given.time - _DEFAULT_SCORING_PERIOD,
    }
    params = inspect.signature(query).parameters
    result = query(
        spark,
        given.warehouse,
        **{name: time_args[name] for name in time_args if name in params}
    )
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=False)


def _open_inbox(spark: SparkSession, given: argparse.Namespace) -> Inbox:
    if given.inbox:
        return FolderInbox(spark, given.inbox, given.title_rows)
    return TableFolder(spark, given.inbox_tables)


def _open_bank(spark: SparkSession, given: argparse.Namespace) -> Bank:
    if given.bank_jdbc:
        settings = json.loads(given.bank_jdbc.read_text(encoding="utf-8"))
        return JdbcBank(spark, settings["connection"], settings["tables"])
    return TableFolder(spark, given.bank_tables)


def _build_parser() -> argparse.ArgumentParser:
    inbox_parser = argparse.ArgumentParser(add_help=False)
    source_group = inbox_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inbox", help="folder of day files")
    source_group.add_argument(
        "--inbox-tables", help="folder with the inbox as Parquet tables"
    )
    inbox_parser.add_argument(
        "--title-rows", type=int, default=0, help="rows above a day file's header"
    )
    inbox_parser.add_argument(
        "--archive", help="folder for inbox copies (default: <warehouse>/archive)"
    )

    bank_parser = argparse.ArgumentParser(add_help=False)
    source_group = bank_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--bank-tables", help="folder with the bank's tables as Parquet"
    )
    source_group.add_argument(
        "--bank-jdbc", type=Path, help="JSON file of JDBC options and credentials"
    )

    time_parser = argparse.ArgumentParser(add_help=False)
    time_parser.add_argument(
        "--time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="time of the run, such as 2024-03-15T02:00 (default: now)",
    )

    parser = argparse.ArgumentParser(prog="nightledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.add_argument("warehouse", help="location of the warehouse")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create", _create).add_argument(
        "--adopt", help="folder of tables to start from"
    )
    add_command("nightly", _nightly, inbox_parser, bank_parser, time_parser)
    add_command("catch-up", _catch_up, inbox_parser, bank_parser, time_parser)
    add_command("backfill", _backfill, inbox_parser, time_parser)
    add_command("report", _report, time_parser)
    add_command("mark-deleted", _mark_deleted, bank_parser, time_parser)
    add_command("compact", _compact).add_argument(
        "tables", nargs="+", help="names of the tables"
    )
    add_command("status", _status)
    query_parser = add_command("query", _query, time_parser)
    query_parser.add_argument(
        "name", choices=sorted(_QUERIES), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result (default: show its start)"
    )
    query_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="models learn before this time and score from it on (default: 14 days before --time)",
    )
    return parser
