"""Exactly-once micro-batch commits to the warehouse.

A batch's table writes and its batch ID are committed atomically, so a batch that Spark replays
after a restart is detected and skipped. Late data is never dropped: instead of keyed state with an
event-time watermark, each stream appends its input to a *journal* table partitioned by day, and
each batch recomputes only the results that its rows can affect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.storage.tables import Partitions
from nightledger.storage.warehouse import Snapshot, Transaction, Warehouse

BatchStep = Callable[[Transaction, DataFrame, Snapshot], None]


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: BatchStep,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(txn, batch_df, initial_snapshot)`` and commit for each micro-batch.

    ``initial_snapshot`` is the warehouse state before the stream's very first batch. With a
    ``trigger_interval`` such as ``"1 minute"``, the stream keeps polling; otherwise it processes
    all available data and stops. Restarting with the same ``name`` resumes from the checkpoint.
    """
    progress_key = f"stream_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn:
            progress = txn.notes.get(progress_key, {"start": txn.version, "batch": -1})
            if batch_id > progress["batch"]:
                process_batch(txn, batch_df, warehouse.snapshot(progress["start"]))
                txn.notes[progress_key] = progress | {"batch": batch_id}

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def append_to_journal(txn: Transaction, name: str, batch_df: DataFrame) -> DataFrame:
    """Append a batch to ``journal_<name>`` and return the written rows."""
    return txn.append(f"journal_{name}", batch_df)


def journaled(txn: Transaction, name: str, days: Partitions) -> DataFrame | None:
    """Read the rows earlier batches journaled for ``days``. Return None if there is no journal."""
    table = f"journal_{name}"
    return txn.base.read(table, days) if table in txn.base.tables else None
