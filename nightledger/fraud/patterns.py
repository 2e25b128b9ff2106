"""The two behaviour rules, evaluated over each card's transactions ordered by time and id.

Both rules share one sort and a linear pass, with no self-joins or sliding window frames. Cards
with a large share of all rows are split into slices to limit skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame

from nightledger.functions.times import interval
from nightledger.functions.windows import forward_fill
from nightledger.operators.sequences import Sequences
from nightledger.operators.temporal import Versions

IS_REJECT = "oper_result <=> 'REJECT'"
IS_SUCCESS = "oper_result <=> 'SUCCESS'"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the two behaviour rules. Both durations are exclusive upper bounds."""

    city_gap: timedelta = timedelta(hours=1)
    probing_span: timedelta = timedelta(minutes=20)
    rejects: int = 3

    def __post_init__(self) -> None:
        if min(self.city_gap, self.probing_span) <= timedelta(0) or self.rejects < 1:
            raise ValueError(f"limits must be positive, got {self}")

    @property
    def longest(self) -> timedelta:
        """The maximum gap at which transactions can affect each other, rounded up to seconds."""
        return timedelta(
            seconds=ceil(max(self.city_gap, self.probing_span).total_seconds())
        )

    @property
    def two_cities(self) -> str:
        """SQL predicate on the signals: the card was used in another city within ``city_gap``."""
        return f"(city_gap < {interval(self.city_gap)}) IS TRUE"

    @property
    def amount_probing(self) -> str:
        """SQL predicate on the signals: a success follows ``rejects`` rejects within ``probing_span``."""
        return f"(trans_date - {self.first_reject} < {interval(self.probing_span)}) IS TRUE"

    @property
    def first_reject(self) -> str:
        """The name of the signal column holding the first reject's timestamp."""
        return f"first_of_{self.rejects}_rejects"


DEFAULT_THRESHOLDS = RuleThresholds()


def build_card_sequences(transactions: DataFrame) -> Sequences:
    """Build ordered per-card transaction sequences, splitting hot keys into slices."""
    return Sequences.measure(transactions, ["card_num"], ["trans_date", "trans_id"])


def with_signals(
    transactions: DataFrame,
    cities: Versions | None = None,
    run_lengths: Sequence[int] = (),
) -> DataFrame:
    """Add the signal columns that :class:`RuleThresholds` turns into flags.

    With ``cities``, ``city_gap`` is the time to the card's nearest transaction in another city.
    For each n in ``run_lengths``, a success that directly follows n rejects gets the first reject's
    timestamp in ``first_of_<n>_rejects``. All signals are null for transactions without a card.
    """

    def compute_signals(df: DataFrame, window: str) -> DataFrame:
        if cities is not None:
            df = _with_city_gap(df, window)
        return df.selectExpr(
            "*", *(_build_first_reject_expr(length, window) for length in run_lengths)
        )

    df = (
        transactions
        if cities is None
        else cities.attach(transactions, "trans_date", "left")
    )
    return build_card_sequences(transactions).scan(
        df,
        compute_signals,
        reach=max(run_lengths, default=1),
        per=[] if cities is None else ["city"],
    )


def with_pattern_flags(
    transactions: DataFrame,
    cities: Versions,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the flags ``two_cities`` and ``amount_probing``, computed with one shuffle by card."""
    signals = with_signals(transactions, cities, [thresholds.rejects])
    return signals.selectExpr(*transactions.columns, *_build_flag_exprs(thresholds))


def find_pattern_hits(
    transactions: DataFrame,
    sequences: Sequences,
    cities: Versions,
    thresholds: RuleThresholds,
    also: Column,
) -> DataFrame:
    """Return the rows of :func:`with_pattern_flags` that are flagged or satisfy ``also``.

    ``sequences`` comes from :func:`build_card_sequences`. A transaction with no neighbour within
    the time thresholds can neither form nor break a pattern, so unless it satisfies ``also`` it is
    dropped before the more expensive window functions.
    """

    def compute_signals(df: DataFrame, window: str) -> DataFrame:
        prev_time, next_time = (
            f"{func}(trans_date) OVER ({window})" for func in ("lag", "lead")
        )
        gaps = df.selectExpr(
            "*", f"least(trans_date - {prev_time}, {next_time} - trans_date) AS _gap"
        )
        candidates = gaps.where(
            f"_wanted OR _gap < {interval(thresholds.longest)}"
        ).drop("_gap")
        return _with_city_gap(candidates, window).selectExpr(
            "*", _build_first_reject_expr(thresholds.rejects, window)
        )

    with_city = cities.attach(
        transactions.withColumn("_wanted", also), "trans_date", "left"
    )
    return (
        sequences.scan(
            with_city, compute_signals, reach=thresholds.rejects, per=["city"]
        )
        .selectExpr(*transactions.columns, *_build_flag_exprs(thresholds), "_wanted")
        .where("_wanted OR two_cities OR amount_probing")
        .drop("_wanted")
    )


def two_city_hits(
    transactions: DataFrame,
    cities: Versions,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find transactions whose card was used in another city shortly before or after."""
    return (
        with_signals(transactions, cities).where(thresholds.two_cities).drop("city_gap")
    )


def probing_hits(
    transactions: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find successes that end a rapid run of rejects, adding the run's ``first_reject_dt``."""
    return (
        with_signals(transactions, run_lengths=[thresholds.rejects])
        .where(thresholds.amount_probing)
        .withColumnRenamed(thresholds.first_reject, "first_reject_dt")
    )


def _build_flag_exprs(thresholds: RuleThresholds) -> list[str]:
    return [
        f"{thresholds.two_cities} AS two_cities",
        f"{thresholds.amount_probing} AS amount_probing",
    ]


def _with_city_gap(df: DataFrame, window: str) -> DataFrame:
    """Add ``city_gap`` and deduplicate from one row per terminal version to one per transaction.

    The nearest rows in another city are those just before and after the current same-city run.
    """
    time_if_city_known = "IF(city IS NULL, NULL, trans_date)"
    prev_city_time = forward_fill("IF(_arrives, _previous_time, NULL)", window)
    next_city_time = (
        f"lead(IF(_arrives, trans_date, NULL)) IGNORE NULLS OVER ({window})"
    )
    gap = f"least(trans_date - {prev_city_time}, {next_city_time} - trans_date)"
    return (
        df.selectExpr(
            "*",
            f"lag(city) IGNORE NULLS OVER ({window}) <> city AS _arrives",
            f"lag({time_if_city_known}) IGNORE NULLS OVER ({window}) AS _previous_time",
            f"lag(trans_id) OVER ({window}) <=> trans_id AS _repeated",
        )
        .selectExpr(
            "*", f"IF(city IS NULL OR card_num IS NULL, NULL, {gap}) AS city_gap"
        )
        .where("NOT _repeated")
        .drop("city", "_arrives", "_previous_time", "_repeated")
    )


def _build_first_reject_expr(run_length: int, window: str) -> str:
    all_rejected = " AND ".join(
        f"lag({IS_REJECT}, {n}) OVER ({window})" for n in range(1, run_length + 1)
    )
    ends_run = f"card_num IS NOT NULL AND {IS_SUCCESS} AND {all_rejected}"
    first_reject_time = f"lag(trans_date, {run_length}) OVER ({window})"
    return f"IF({ends_run}, {first_reject_time}, NULL) AS {RuleThresholds(rejects=run_length).first_reject}"
