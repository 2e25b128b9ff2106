"""Temporal joins match a nested-loop reference, including for keys with many versions."""

from datetime import timedelta
from random import Random

import pytest

from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP
from nightledger.operators.temporal import Versions, filter_by_time_proximity
from tests.support import NOON, SECOND, assert_same_rows, make_df

PERIOD_SCHEMA = "effective_from timestamp_ntz, effective_to timestamp_ntz"
HISTORY_SCHEMA = f"key string, label bigint, {PERIOD_SCHEMA}"
EVENTS_SCHEMA = "key string, time timestamp_ntz"


def generate_periods(seed):
    """Generate periods of widely varying length, with duplicates, null ends and inverted ranges."""
    rng = Random(seed)
    rows = [
        ("crowded", -1, MIN_TIMESTAMP, NOON),
        ("plain", -2, NOON, MAX_TIMESTAMP),
    ] * 2
    for label in range(80):
        start = NOON + rng.randrange(2000) * SECOND
        duration = rng.choice([-5, 0, 0.5, 1, 15, 16, 17, 255, 300])
        rows.append(
            ("crowded", label, start, start + duration * SECOND if label % 9 else None)
        )
    return rows


@pytest.fixture(scope="module")
def events():
    boundaries = [time for row in generate_periods(0) for time in row[2:] if time]
    times = [
        time + offset * timedelta(microseconds=1)
        for time in boundaries
        for offset in (-1, 0, 1)
    ]
    return [("crowded", time) for time in times] + [
        (key, time) for key in ("plain", "unknown", None) for time in times[:12]
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_finds_every_version_valid_at_event_time(
    any_spark, splitting_spark, events, how
):
    expected = []
    for key, time in events:
        labels = [
            label
            for version_key, label, start, end in generate_periods(0)
            if version_key == key and end and start <= time <= end
        ]
        expected += [(key, time, label) for label in labels or [None] * (how == "left")]
    versions = Versions.covering(
        make_df(any_spark, generate_periods(0), HISTORY_SCHEMA), "key"
    )
    assert (versions.crowded is not None) == (any_spark is splitting_spark)
    assert_same_rows(
        versions.attach(make_df(any_spark, events, EVENTS_SCHEMA), "time", how),
        expected,
    )


def test_intersect_finds_every_overlap_once(any_spark):
    expected = [
        (left[0], left[1], right[1], max(left[2], right[2]), min(left[3], right[3]))
        for left in generate_periods(1)
        for right in generate_periods(0)
        if left[0] == right[0] and left[3] and right[3]
        if max(left[2], right[2]) <= min(left[3], right[3])
    ]
    versions = Versions.covering(
        make_df(any_spark, generate_periods(0), HISTORY_SCHEMA), "key"
    )
    periods_df = make_df(
        any_spark, generate_periods(1), f"key string, other bigint, {PERIOD_SCHEMA}"
    )
    assert_same_rows(versions.intersect(periods_df), expected)


def test_as_of_lookup_has_no_subsecond_gap_between_versions(any_spark):
    history = [
        ("k", 1, NOON, NOON + 9 * SECOND),
        ("k", 2, NOON + 10 * SECOND, None),
        ("k", 3, NOON + 10 * SECOND, NOON),
        ("k", None, NOON + 10 * SECOND, MAX_TIMESTAMP),
    ]
    expected = [
        ("k", NOON + seconds * SECOND, label)
        for seconds, label in [(-1, None), (0, 1), (9.5, 1), (10, 3), (10**11, 3)]
    ]
    versions = Versions.latest_begun(
        make_df(any_spark, history, HISTORY_SCHEMA), "key", "label"
    )
    assert_same_rows(
        versions.attach(make_df(any_spark, expected, EVENTS_SCHEMA), "time", "left"),
        expected,
    )


def test_time_proximity_filter_keeps_nearby_rows_and_drops_distant_rows(spark):
    events_df = make_df(
        spark,
        [(key, NOON + n * SECOND) for key in "ab" for n in range(-50, 50)],
        EVENTS_SCHEMA,
    )
    reference_df = make_df(spark, [("a", NOON + 3 * SECOND)] * 2, EVENTS_SCHEMA)
    matched_rows = filter_by_time_proximity(
        events_df, reference_df, "key", "time", 10 * SECOND, reach=1
    ).collect()
    assert sorted((row.key, (row.time - NOON) // SECOND) for row in matched_rows) == [
        ("a", seconds) for seconds in range(-10, 20)
    ]
