"""Salting does not change join results."""

import pytest

from nightledger.operators.skew import HotKeys
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(9000).selectExpr(
        "element_at(array(5, NULL, id), int(id % 3) + 1) key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id % 20 AS key", "id AS value")
    hot_keys = HotKeys.counted(skewed_df, ["key"])
    assert len(hot_keys.hashes) == 2
    assert_same_rows(
        hot_keys.join(skewed_df, lookup_df, ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )
