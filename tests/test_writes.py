"""Write volume is proportional to the data changed, and reads prune unneeded partitions."""

from datetime import datetime, timedelta

import pytest

from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP, month_number
from nightledger.inbox.parsing import BLACKLIST_FILES, TRANSACTION_FILES
from nightledger.plans import loads, writes
from nightledger.plans.trial import create_empty_sandbox, create_sandbox_warehouse
from nightledger.schemas import CARDS, CORRECTIONS_TABLE, FACT_TABLE
from nightledger.sources.tables import TableFolder
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    march,
    transaction,
    write_tables,
)

SECONDS_PER_DAY = 86_400
STORED_TRANSACTIONS = [
    transaction(f"{day}-{n}", day * SECONDS_PER_DAY + n)
    for day in range(-9, 51)
    for n in range(50)
]


def folders(snapshot):
    return {path for table in snapshot.tables.values() for _, path in table.folders}


def load_delivery(warehouse, folder, day, rows):
    lines = [
        (
            f"transactions_{day:02}032024.txt",
            line_no,
            f"{trans_id};{time};{day};c;PAYMENT;SUCCESS;t",
        )
        for line_no, (trans_id, time) in enumerate(rows, 2)
    ]
    inbox = TableFolder(
        warehouse.spark, write_tables(folder / str(day), inbox_lines=lines)
    )
    loads.load_files(warehouse, inbox, TRANSACTION_FILES)
    return warehouse.snapshot()


@pytest.fixture
def sixty_days(any_spark):
    warehouse = create_empty_sandbox(any_spark)
    with warehouse.transaction() as txn:
        txn.append(
            FACT_TABLE,
            make_df(any_spark, STORED_TRANSACTIONS, FACT_TABLE).repartitionByRange(
                60, "trans_date"
            ),
        )
    return warehouse


def test_scattered_corrections_do_not_rewrite_fact_files(spark, sixty_days, tmp_path):
    before = sixty_days.snapshot()
    batch = [row[:2] for row in STORED_TRANSACTIONS[::50]] + [
        (f"new{n}", march(1)) for n in range(10)
    ]
    after = load_delivery(sixty_days, tmp_path, 1, batch)

    assert len(before[FACT_TABLE].inputFiles()) >= 60
    assert folders(before) <= folders(after)
    added_paths = [
        path for path in folders(after) - folders(before) if f"/{FACT_TABLE}" in path
    ]
    assert sum(spark.read.parquet(path).count() for path in added_paths) == len(batch)
    assert after[FACT_TABLE].count() == len(STORED_TRANSACTIONS) + 10
    assert after[FACT_TABLE].where("update_dt IS NOT NULL").count() == 60


def test_reading_one_month_prunes_other_partitions(sixty_days, tmp_path):
    moved_out_id = STORED_TRANSACTIONS[-1][0]
    moved_in_id = STORED_TRANSACTIONS[0][0]
    after = load_delivery(
        sixty_days,
        tmp_path,
        1,
        [(moved_out_id, NOON), (moved_in_id, datetime(2024, 2, 2))],
    )
    february_df = after.read(FACT_TABLE, [202402])
    assert all(
        "part=202402" in file
        for file in february_df.inputFiles()
        if f"/{FACT_TABLE}/" in file
    )
    assert_same_rows(february_df, after[FACT_TABLE].where("month(trans_date) = 2"))
    ids = {row.trans_id for row in february_df.collect()}
    assert moved_in_id in ids and moved_out_id not in ids


def test_compaction_merges_corrections_and_skips_unaffected_months(
    sixty_days, tmp_path
):
    corrected_id = STORED_TRANSACTIONS[0][0]
    load_delivery(
        sixty_days, tmp_path, 1, [(corrected_id, march(1)), ("new", march(1))]
    )
    before = load_delivery(
        sixty_days,
        tmp_path,
        2,
        [(corrected_id, NOON + timedelta(days=400)), ("new", NOON)],
    )
    assert (
        before[CORRECTIONS_TABLE].count() == 2
        and before[FACT_TABLE].count() == len(STORED_TRANSACTIONS) + 1
    )

    with sixty_days.transaction() as txn:
        writes.compact(txn, FACT_TABLE)
    after = sixty_days.snapshot()
    assert after.tables[CORRECTIONS_TABLE].is_blank
    assert_same_rows(after[FACT_TABLE], before[FACT_TABLE])
    assert [
        path for path in folders(before) & folders(after) if f"/{FACT_TABLE}/" in path
    ] == [path for month, path in before.tables[FACT_TABLE].folders if month == 202402]


def test_compaction_partitions_adopted_table(spark, odd_dir):
    warehouse = create_sandbox_warehouse(spark, odd_dir)
    with warehouse.transaction() as txn:
        writes.compact(txn, CARDS.table)
    table = warehouse.snapshot().tables[CARDS.table]
    assert not table.adopted and month_number(MAX_TIMESTAMP) in table.partitions
    assert_same_rows(warehouse[CARDS.table], TableFolder(spark, odd_dir)[CARDS.table])


def test_load_does_not_rewrite_closed_version_files(spark, tmp_path):
    closed_versions = [(f"old{n}", "a", MIN_TIMESTAMP, NOON, "N") for n in range(100)]
    history = [*closed_versions, ("c", "a", MIN_TIMESTAMP, MAX_TIMESTAMP, "N")]
    warehouse = create_sandbox_warehouse(
        spark, write_tables(tmp_path, dim_cards_hist=history)
    )
    closed_folders = []
    for day in (1, 2):
        source_rows = [("c", f"account {day}", MIN_TIMESTAMP, march(day))]
        bank = TableFolder(
            spark, write_tables(tmp_path / str(day), bank_cards=source_rows)
        )
        loads.load_bank(warehouse, bank, [CARDS])
        table = warehouse.snapshot().tables[CARDS.table]
        closed_folders.append(set(table.without([month_number(MAX_TIMESTAMP)]).folders))
    assert closed_folders[0] < closed_folders[1]
    assert table._replace(adopted=None).read(spark).count() == 3
    assert warehouse[CARDS.table].count() == len(history) + 2


def test_unchanged_blacklist_is_not_rewritten(spark, sample_dir):
    warehouse = create_sandbox_warehouse(spark, sample_dir)
    inbox = TableFolder(spark, sample_dir)
    states = [warehouse.snapshot().tables["fct_passport_blacklist"]]
    for _ in range(2):
        loads.load_files(warehouse, inbox, BLACKLIST_FILES)
        states.append(warehouse.snapshot().tables["fct_passport_blacklist"])
    assert states[0] != states[1] == states[2]


def test_backfill_preserves_newer_corrections_and_watermark(spark, tmp_path):
    update_dates = {"newer": march(3), "older": march(1), "same": None}
    backfill_amounts = {"newer": 2, "older": 2, "same": 1, "missing": 2}
    data_dir = write_tables(
        tmp_path,
        load_watermarks=[("transactions", march(5))],
        fct_transactions=[
            (*transaction(trans_id)[:-1], update_dt)
            for trans_id, update_dt in update_dates.items()
        ],
        inbox_lines=[
            (
                "transactions_02032024.txt",
                n,
                f"{trans_id};{NOON};{amount};c;PAYMENT;SUCCESS;t",
            )
            for n, (trans_id, amount) in enumerate(backfill_amounts.items(), 2)
        ],
    )
    warehouse = create_sandbox_warehouse(spark, data_dir)
    for _ in range(2):
        loads.backfill_transactions(warehouse, TableFolder(spark, data_dir))
        assert warehouse.snapshot().watermarks["transactions"] == march(5)
        assert_same_rows(
            warehouse[FACT_TABLE].select("trans_id", "amt", "create_dt", "update_dt"),
            [
                ("newer", 1, NOON, march(3)),
                ("older", 2, NOON, march(2)),
                ("same", 1, NOON, None),
                ("missing", 2, march(2), None),
            ],
        )
