"""The nightly run: archive the inbox, load all feeds, then update the fraud report."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from nightledger.fraud.patterns import DEFAULT_THRESHOLDS, RuleThresholds
from nightledger.inbox.parsing import FILE_FEEDS, FileFeed
from nightledger.plans.loads import load_bank, load_files
from nightledger.plans.reporting import run_report
from nightledger.plans.staging import record_files, stage_only
from nightledger.session import run_in_parallel
from nightledger.sources.bank import Bank
from nightledger.sources.tables import Inbox
from nightledger.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


def run_nightly(
    warehouse: Warehouse,
    inbox: Inbox,
    bank: Bank,
    report_dt: datetime,
    archive: str | None = None,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Run the nightly pipeline. Safe to retry after a failure: completed feeds are not loaded twice."""
    steps = [
        partial(archive_inbox, warehouse, inbox, archive),
        partial(load_all, warehouse, inbox, bank, report_dt),
    ]
    _, version_range = run_in_parallel(warehouse.spark, steps)
    run_report(warehouse, report_dt, thresholds, version_range)


def archive_inbox(
    warehouse: Warehouse, inbox: Inbox, archive: str | None = None
) -> None:
    """Copy the inbox to a new timestamped directory under ``archive`` (default: in the warehouse)."""
    archive = archive or f"{warehouse.location}/archive"
    location = f"{archive}/{datetime.now():%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
    inbox.archive(location)
    _log.info("inbox archived in %s", location)


def ingest(
    warehouse: Warehouse,
    inbox: Inbox,
    feeds: Sequence[FileFeed],
    archive: str | None = None,
    run_dt: datetime | None = None,
) -> list[DataFrame]:
    """Archive the inbox and stage ``feeds`` without loading them; return each feed's valid rows."""
    run_dt = run_dt or datetime.now()
    steps = [partial(stage_only, warehouse, inbox, feed, run_dt) for feed in feeds]
    steps.append(partial(archive_inbox, warehouse, inbox, archive))
    steps.append(partial(_record_unrecognized_files, warehouse, inbox, run_dt))
    return run_in_parallel(warehouse.spark, steps)[: len(feeds)]


def load_all(
    warehouse: Warehouse,
    inbox: Inbox,
    bank: Bank | None,
    run_dt: datetime | None = None,
) -> tuple[int, int] | None:
    """Load the three file feeds and the bank, if given, in parallel, each in its own commit.

    Returns the warehouse versions before and after, or None if another job committed in between.
    """
    run_dt = run_dt or datetime.now()
    _record_unrecognized_files(warehouse, inbox, run_dt)
    loads = [partial(load_files, warehouse, inbox, feed, run_dt) for feed in FILE_FEEDS]
    if bank is not None:
        loads.append(partial(load_bank, warehouse, bank))
    start_version = warehouse.snapshot().version
    run_in_parallel(warehouse.spark, loads)
    end_version = warehouse.snapshot().version
    return (
        (start_version, end_version)
        if end_version - start_version == len(loads)
        else None
    )


def _record_unrecognized_files(
    warehouse: Warehouse, inbox: Inbox, run_dt: datetime
) -> None:
    with warehouse.transaction() as change:
        record_files(change, inbox.stray_files(), run_dt)
