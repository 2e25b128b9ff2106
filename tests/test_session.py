"""Concurrent steps yield their results in order, and a later failure does not discard them."""

import threading

import pytest

from nightledger.session import map_concurrently


def test_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=30)
    results = []

    def generate_inputs_then_fail():
        yield from range(4)
        raise ConnectionError("made-up failure")

    def run_step(number):
        barrier.wait()
        return 10 * number

    with pytest.raises(ConnectionError):
        results.extend(
            map_concurrently(spark, run_step, generate_inputs_then_fail(), at_once=2)
        )
    assert results == [0, 10, 20, 30]
