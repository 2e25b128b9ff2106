"""Window functions return the same results whether or not hot keys are split into slices."""

from itertools import accumulate, groupby
from random import Random

import pytest

from nightledger.operators.sequences import Cuts, Sequences, with_count_up_to
from tests.support import assert_same_rows, make_df

SCHEMA = "key string, position bigint, kind string, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Rows for hot keys (including null) and small keys, with a rare kind found in few slices."""
    rng = Random(0)
    rows_per_key = {
        "hot": 900,
        None: 600,
        "over two slices": 70,
        "under two slices": 35,
    }
    rows_per_key |= {f"key{n}": n for n in range(1, 12)}
    kinds = ["usual"] * 200 + ["rare", None]
    return [
        (key, position, rng.choice(kinds), rng.randrange(-5, 9))
        for key, num_rows in rows_per_key.items()
        for position in range(num_rows)
    ]


@pytest.fixture(scope="module")
def table(splitting_spark, rows):
    return make_df(splitting_spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def sequences(table):
    return Sequences.measure(table, ["key"], ["position"])


def look_around(rows, window):
    rare_position = "IF(kind = 'rare', position, NULL)"
    return rows.selectExpr(
        "*",
        f"lag(value, 3) OVER ({window}) AS third_before",
        f"lead(value, 3) OVER ({window}) AS third_after",
        f"lag({rare_position}) IGNORE NULLS OVER ({window}) AS rare_before",
        f"lead({rare_position}) IGNORE NULLS OVER ({window}) AS rare_after",
    )


def test_only_hot_keys_are_split(sequences):
    split_keys = {row.key for row in sequences.cuts.table.collect()}
    assert split_keys == {"hot", None, "over two slices"}


def test_small_table_is_not_split(spark, rows):
    assert (
        Sequences.measure(make_df(spark, rows, SCHEMA), ["key"], ["position"]).cuts
        is None
    )


def test_window_partition_size_is_bounded_for_hot_keys(table, sequences):
    def with_row_number(rows, window):
        return rows.selectExpr("*", f"row_number() OVER ({window}) AS size")

    assert (
        sequences.scan(table, with_row_number).selectExpr("max(size)").first()[0] < 120
    )


def test_sliced_scan_matches_unsliced_scan(table, sequences):
    expected_df = Sequences(["key"], ["position"]).scan(table, look_around)
    assert_same_rows(
        sequences.scan(table, look_around, reach=3, per=["kind"]), expected_df
    )


def test_results_do_not_depend_on_split_points(splitting_spark, table):
    split_points = ", ".join(
        f"struct({n}L AS position)" for n in (-9, -1, 5, 6, 7, 9, 899, 2000)
    )
    cuts_df = splitting_spark.sql(
        f"SELECT 'hot' AS key, array({split_points}) AS _cuts"
    )
    uneven_sequences = Sequences(["key"], ["position"], Cuts.collect(cuts_df, ["key"]))
    expected_df = Sequences(["key"], ["position"]).scan(table, look_around)
    assert_same_rows(
        uneven_sequences.scan(table, look_around, reach=3, per=["kind"]), expected_df
    )


def test_running_sums_accumulate_across_slices(rows, table, sequences):
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        expected += accumulate(group, lambda acc, row: (*row[:3], acc[3] + row[3]))
    assert_same_rows(sequences.running_sums(table, ["value"]), expected)


@pytest.mark.parametrize("size", [1, 2, 7, 8])
def test_binary_search_counts_elements_up_to_value(spark, size):
    values_df = spark.range(-1, 20).selectExpr(
        "id", f"sequence(0, {2 * size - 2}, 2) AS evens"
    )
    counts_df = with_count_up_to(values_df, "found", "evens", "id", size)
    assert all(
        row.found == sum(even <= row.id for even in row.evens)
        for row in counts_df.collect()
    )
