"""Test that packed batches preserve (owner ID, value) pairs and are compact at any bucket count."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from nightledger.llm.parcels import assign_buckets, pack, unpack

LEAST, GREATEST = -(2**63), 2**63 - 1
INTEGER_STRATEGY = st.one_of(st.integers(-2, 2), st.integers(LEAST, GREATEST))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 3), INTEGER_STRATEGY, INTEGER_STRATEGY)))
@example([])
@example([(0, GREATEST, 1), (0, LEAST, 2), (0, 0, 3), (1, LEAST, 4), (2, GREATEST, 5)])
@example([(0, 7, 1)] * 20_000)
def test_round_trip_preserves_buckets_owner_ids_and_values(rows):
    packed = pa.table(pack(*np.array(rows, np.int64).reshape(-1, 3).T))
    for bucket_ids in ({0}, {1, 3}, {0, 1, 2, 3}):
        filtered = packed.filter(pc.field("bucket").isin(bucket_ids))
        expected = [
            row[1:]
            for row in sorted(rows, key=lambda row: row[0])
            if row[0] in bucket_ids
        ]
        assert list(zip(*unpack(filtered, "<i8"), strict=True)) == expected


@pytest.mark.parametrize("buckets", [1, 100, 5000])
def test_owner_id_overhead_is_at_most_about_two_bytes_per_value(buckets):
    owner_ids = np.repeat(np.arange(1000) + 10**12, 300)
    values = np.arange(len(owner_ids))
    packed = pack(assign_buckets(values, buckets), owner_ids, values)
    overhead_bytes = sum(
        pc.sum(pc.binary_length(packed[name])).as_py() for name in ("owners", "counts")
    )
    assert overhead_bytes < 2.2 * len(values)
