"""Boundary tests for the fraud rules."""

from datetime import date, timedelta

import pytest

from nightledger.fraud import queries
from nightledger.fraud.patterns import RuleThresholds
from tests.support import transaction

HOUR, SPAN = 3600, 1200
RESULT_CODES = {"r": "REJECT", "s": "SUCCESS", "?": None}


def make_terminal_visits(card, *visits):
    return [
        transaction(f"{card}{n}", seconds, card, terminal)
        for n, (terminal, seconds) in enumerate(visits)
    ]


def make_payment_attempts(card, results, offsets):
    return [
        transaction(f"{card}{n}", seconds, card, result=RESULT_CODES[result])
        for n, (result, seconds) in enumerate(zip(results, offsets, strict=True))
    ]


@pytest.mark.parametrize("limit", [{"rejects": 0}, {"city_gap": timedelta(0)}])
def test_thresholds_must_be_positive(limit):
    with pytest.raises(ValueError):
        RuleThresholds(**limit)
