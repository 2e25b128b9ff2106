"""Test that consecutive workspaces do not leak driver memory."""

import gc
import logging
import weakref

from nightledger.storage.scratch import workspace


def test_workspace_releases_previous_plans_and_trims_memory_after_each_table(
    spark, caplog
):
    caplog.set_level(logging.DEBUG, "nightledger.session")
    previous_df = spark.range(3)
    assert previous_df.count() == 3
    plan_ref = weakref.ref(previous_df._jdf)
    gc.collect()
    del previous_df

    with workspace(spark) as scratch:
        assert plan_ref() is None
        assert [
            scratch.store(spark.range(num_rows)).count() for num_rows in (1, 2)
        ] == [1, 2]
    assert caplog.text.count("driver memory:") == 2
