"""Check physical plans for column pruning, predicate pushdown, shuffle counts and skew handling."""

import re

import pytest

from nightledger.fraud import patterns, rules
from nightledger.functions.times import timestamp
from nightledger.histories.lookups import Holders, get_terminal_cities
from nightledger.inbox import queries as inbox
from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.operators.temporal import Versions
from nightledger.sources.tables import TableFolder
from tests.support import ALWAYS_VALID, march, write_tables


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fraud_rules_prune_unused_columns(spark, sample_dir, plan):
    events = rules.detect_fraud_events(TableFolder(spark, sample_dir))
    schemas = " ".join(re.findall("ReadSchema: .*", plan(events)))
    assert "trans_id" in schemas
    assert not re.search(
        "amt|oper_type|create_dt|terminal_address|date_of_birth", schemas
    )


def test_both_behaviour_rules_share_one_shuffle_and_one_sort(spark, sample_dir, plan):
    tables = TableFolder(spark, sample_dir)
    plan_text = plan(
        patterns.with_pattern_flags(
            tables["fct_transactions"], get_terminal_cities(tables)
        )
    )
    assert plan_text.count("hashpartitioning(card_num") == 1
    assert len(re.findall(r"^\(\d+\) Sort", plan_text, re.MULTILINE)) == 1


def test_fraud_report_looks_up_cardholders_once(spark, sample_dir, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = plan(rules.detect_fraud_events(TableFolder(session, sample_dir)))
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plan_text)
    assert len(scanned_tables) == len(set(scanned_tables)) == 6
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) <= 16


def test_key_with_many_versions_adds_no_shuffle_or_window(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    time_expr = f"{timestamp(march(1))} + make_dt_interval(0, 0, int(id))"
    history = session.range(1000).selectExpr(
        "IF(id < 600, 0, id) AS key",
        f"{time_expr} AS effective_from",
        f"{time_expr} AS effective_to",
    )
    versions = Versions.covering(history, "key")
    events = session.range(1000).selectExpr("id % 700 AS key", f"{time_expr} AS time")
    plan_text = plan(versions.attach(events, "time", "left"))
    assert versions.crowded is not None and "Window" not in plan_text
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2


def test_hot_card_is_split_across_partitions_in_every_join_without_aqe(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    data_dir = write_tables(
        tmp_path,
        dim_cards_hist=[("hot", "a", *ALWAYS_VALID)],
        dim_accounts_hist=[("a", None, 1, *ALWAYS_VALID)],
        dim_clients_hist=[(1, "L", "F", None, None, "p", None, None, *ALWAYS_VALID)],
    )
    df = session.range(120_000).selectExpr(
        "element_at(array('hot', NULL, string(id)), int(id % 3) + 1) AS card_num",
        f"{timestamp(march(1))} + make_dt_interval(0, 0, int(id)) AS trans_date",
    )
    holders = Holders.of(TableFolder(session, data_dir), df)
    for versions in (holders.cards, holders.accounts, holders.clients):
        df = versions.attach(df, "trans_date", "left")
        partition_counts = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(count for _, count in partition_counts.collect()) < 40_000
    assert df.where("passport_num = 'p'").count() == 40_000


def test_watermark_filter_is_pushed_down(spark, sample_dir, plan):
    extract_df = TableFolder(spark, sample_dir).extract("bank_cards", march(1))
    assert "PushedFilters: [Or(GreaterThan(update_dt" in plan(extract_df)


def test_aggregate_self_join_uses_skew_join_for_hot_key(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    joined_df = join_null_safe(df, aggregate(df, ["key"], "max(id) AS last"), ["key"])
    latest_df = joined_df.where("id >= last")
    assert len(latest_df.collect()) == 10_000
    assert "skew=true" in plan(latest_df)
