"""Logistic regression models that train on transactions before a cutoff and score the rest.

Card and terminal history is target-encoded as a smoothed rate over the training rows. Training
rows use leave-one-out rates to prevent label leakage.
"""

from collections.abc import Sequence
from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.patterns import (
    DEFAULT_THRESHOLDS,
    IS_REJECT,
    IS_SUCCESS,
    with_pattern_flags,
)
from nightledger.functions.times import timestamp
from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.operators.temporal import Versions
from nightledger.storage.scratch import materialize

# Smoothing prior: each key's rate includes this many pseudo-rows at the overall rate.
_PRIOR_ROWS = 20
# Log-odds are clipped to this magnitude so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 15

_OWN_FEATURES = (
    "ln(1 + abs(double(amt)))",
    "hour(trans_date) < 6",
    "hour(trans_date) BETWEEN 2 AND 4",
    "hour(trans_date) IN (6, 22, 23)",
    "oper_type <=> 'WITHDRAW'",
    "oper_type <=> 'DEPOSIT'",
    "oper_type <=> 'REFUND'",
)


def predict_reject_probabilities(
    transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the rejection probability of each reject or success at or after ``cutoff``."""
    with_outcome = transactions.where(f"{IS_REJECT} OR {IS_SUCCESS}")
    dataset = _LabelledDataset(_with_label_and_split(with_outcome, IS_REJECT, cutoff))
    rows = dataset.with_history(dataset.rows, "terminal", ["terminal"])
    rows = dataset.with_history(rows, "card", ["card_num"])
    scored = dataset.fit_and_score(rows, [*_OWN_FEATURES, "terminal_odds", "card_odds"])
    return scored.toDF("trans_id", "rejected", "p_reject")


def compute_flags_without_leakage(
    transactions: DataFrame, cities: Versions, cutoff: datetime
) -> DataFrame:
    """Compute the pattern flags, using only pre-cutoff data for transactions before ``cutoff``."""
    is_before_cutoff = f"trans_date < {timestamp(cutoff)}"
    with_lookback = transactions.where(
        f"trans_date >= {timestamp(cutoff - DEFAULT_THRESHOLDS.longest)}"
    )
    scoring_rows = with_pattern_flags(with_lookback, cities).where(
        f"NOT {is_before_cutoff}"
    )
    return with_pattern_flags(transactions.where(is_before_cutoff), cities).unionByName(
        scoring_rows
    )


def predict_flag_probabilities(
    flagged: DataFrame, cities: Versions, cutoff: datetime
) -> DataFrame:
    """Predict the probability that a behaviour rule flags each transaction at or after ``cutoff``.

    ``flagged`` holds the pattern flags; ``cities`` must match at most one city per transaction.
    """
    with_city = cities.attach(flagged, "trans_date", "left")
    dataset = _LabelledDataset(
        materialize(
            _with_label_and_split(with_city, "two_cities OR amount_probing", cutoff)
        )
    )
    rows = dataset.with_history(dataset.rows, "card", ["card_num"])
    rows = dataset.with_history(rows, "visit", ["card_num", "city"])
    features = [
        *_OWN_FEATURES,
        IS_SUCCESS,
        "card_num IS NULL",
        "city IS NULL",
        "card_odds",
        "ln(1 + card_rows)",
        "ln((visit_rows + 1) / (card_rows + 2))",
        "visit_rows = 0 AND card_rows > 0",
    ]
    return dataset.fit_and_score(rows, features).toDF("trans_id", "flagged", "score")


def _with_label_and_split(
    rows: DataFrame, label_expr: str, cutoff: datetime
) -> DataFrame:
    is_training = f"trans_date < {timestamp(cutoff)}"
    return rows.selectExpr("*", f"{label_expr} AS label", f"{is_training} AS training")


class _LabelledDataset:
    """A dataset with a ``label`` column and a ``training`` flag that marks the training split."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._training = rows.where("training")
        self._positives, self._negatives = self._training.selectExpr(
            "count_if(label)", "count_if(NOT label)"
        ).first()
        self._rate = (self._positives + 1) / (self._positives + self._negatives + 2)

    def with_history(
        self, rows: DataFrame, prefix: str, keys: Sequence[str]
    ) -> DataFrame:
        """Add ``<prefix>_rows`` and ``<prefix>_odds``: the key's leave-one-out training count and log-odds."""
        totals = aggregate(
            self._training, keys, "count(*) AS _rows", "count_if(label) AS _hits"
        )
        row_count = "(coalesce(_rows, 0) - int(training))"
        positives = "(coalesce(_hits, 0) - int(training AND label))"
        prior_positives = _PRIOR_ROWS * self._rate
        prior_negatives = _PRIOR_ROWS * (1 - self._rate)
        return join_null_safe(rows, materialize(totals), keys, "left").selectExpr(
            "* EXCEPT (_rows, _hits)",
            f"{row_count} AS {prefix}_rows",
            f"ln(({positives} + {prior_positives}D) / ({row_count} - {positives} + {prior_negatives}D)) AS {prefix}_odds",
        )

    def fit_and_score(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Fit on the training split and return each other row's id, label and probability."""
        log_odds = self._fit(rows.where("training"), features)
        clipped = f"greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
        return rows.where("NOT training").selectExpr(
            "trans_id", "label", f"1 / (1 + exp(-{clipped}))"
        )

    def _fit(self, training_rows: DataFrame, features: Sequence[str]) -> str:
        """Fit the model and return its log-odds as SQL, or a constant if either class is absent."""
        if not (self._positives and self._negatives):
            return f"{log(self._rate / (1 - self._rate))}D"
        features_sql = ", ".join(f"double({feature})" for feature in features)
        columns = ("double(label) AS label", f"array({features_sql}) AS x")
        examples = materialize(training_rows.selectExpr(*columns))
        reg_param = 1 / (self._positives + self._negatives)
        estimator = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4)
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(F.col("x")))
        )
        terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
        return " + ".join(
            [f"{model.intercept}D", *(f"{w}D * double({x})" for w, x in terms)]
        )
