"""Point-in-time joins between events and the history versions valid at event time.

Each is an equi-join on the key with the validity period as a residual condition. Two kinds of skew
would slow it down. Each is handled with an extra join column that is 0 for all other keys:

- Version skew (``crowded``): a key has many versions, and each event would be compared with all of
  them. Its timeline is split into bins; a version is replicated to every bin it overlaps, and an
  event probes only one.
- Event skew (``hot``): a key has many events, which would all go to one task. They are salted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import MAX_TIMESTAMP, time_bucket, timestamp
from nightledger.operators.relational import (
    aggregate,
    with_pushdown_barrier,
    get_max_row_per_key,
    join_null_safe,
)
from nightledger.operators.sequences import Sequences, with_count_up_to
from nightledger.operators.sieve import bloom_prefilter
from nightledger.operators.skew import HotKeys
from nightledger.session import (
    get_version_threshold,
    get_hot_group_threshold,
    is_broadcastable,
)
from nightledger.storage.scratch import materialize

_IS_VALID_PERIOD = "effective_from <= effective_to"
_END_OF_TIME = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"
_MAX_SPLIT_POINTS_PER_KEY = 4095
_MAX_BROADCAST_SPLIT_POINTS = 1_000_000
_EVENT_SAMPLE_SIZE = 100_000


@dataclass(frozen=True)
class Versions:
    """An SCD2 history prepared for lookups: key, attributes, ``effective_from``, ``effective_to``.

    The key column must have the same name as in the events it is joined with. ``crowded`` holds the
    sorted split points (``_cuts``) of each key with version skew.
    """

    rows: DataFrame
    key: str
    crowded: DataFrame | None = None
    hot: HotKeys | None = None

    @classmethod
    def covering(cls, history_df: DataFrame, key: str) -> "Versions":
        """Build versions from the stored periods, both bounds inclusive; a null end never matches."""
        valid_df = history_df.where(f"{key} IS NOT NULL AND {_IS_VALID_PERIOD}")
        return cls(valid_df, key, _sample_split_points(valid_df, key))

    @classmethod
    def latest_begun(
        cls, history_df: DataFrame, key: str, attribute: str
    ) -> "Versions":
        """Build as-of versions, each valid until the next one starts, ignoring the stored end.

        Every timestamp from a key's first start onward matches exactly one version, regardless of
        gaps, overlaps or fractional seconds. Ties on start time keep the greatest attribute value.
        """

        def with_effective_to(df: DataFrame, window: str) -> DataFrame:
            end_expr = f"lead(effective_from) OVER ({window}) - INTERVAL 1 MICROSECOND"
            return df.selectExpr(
                "*", f"coalesce({end_expr}, {_END_OF_TIME}) AS effective_to"
            )

        deduplicated_df = get_max_row_per_key(
            history_df, [key, "effective_from"], [attribute]
        )
        sequences = Sequences.measure(history_df, [key], ["effective_from"])
        return cls.covering(
            materialize(sequences.scan(deduplicated_df, with_effective_to)), key
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Versions":
        """Filter versions or change their attributes; ``func`` must not modify keys or periods."""
        return replace(self, rows=func(self.rows))

    def distinct(self, *attributes: str) -> "Versions":
        """Select the key, ``attributes`` and validity period, then deduplicate."""
        columns = [self.key, *attributes, "effective_from", "effective_to"]
        return self.transform(lambda df: df.selectExpr(*columns).distinct())

    def hashed(self) -> "Versions":
        """Hint a shuffle hash join unless the versions can be broadcast.

        Use when events far outnumber versions: tasks hold only versions and do not sort events.
        """
        if is_broadcastable(self.rows):
            return self
        return self.transform(lambda df: df.hint("shuffle_hash"))

    def attach(
        self, events_df: DataFrame, time_col: str, how: str = "inner"
    ) -> DataFrame:
        """Join each event to every version of its key that is valid at ``time_col``.

        With ``how="left"``, unmatched events are kept with null attributes.
        """
        return self._matches(events_df, time_col, how).drop(
            "effective_from", "effective_to"
        )

    def intersect(self, periods_df: DataFrame) -> DataFrame:
        """Join each period to the overlapping versions of its key, clipped to their intersection."""
        periods_df = _swap_periods(periods_df.where(_IS_VALID_PERIOD))
        if self.crowded is None:
            pairs_df = join_null_safe(periods_df, self.rows, [self.key])
        else:
            # If two periods overlap, one contains the start of the other.
            later_starts_df = self._begun_within(periods_df).where(
                "effective_from > _from"
            )
            pairs_df = self._matches(periods_df, "_from", "inner").unionByName(
                later_starts_df
            )
        return pairs_df.selectExpr(
            "* EXCEPT (_from, _to, effective_from, effective_to)",
            "greatest(_from, effective_from) AS effective_from",
            "least(_to, effective_to) AS effective_to",
        ).where(_IS_VALID_PERIOD)

    def _begun_within(self, periods_df: DataFrame) -> DataFrame:
        """Match versions that start within a period, using a lookup with the sides swapped."""
        period_lookup = Versions.covering(_swap_periods(periods_df), self.key)
        return _swap_periods(
            period_lookup._matches(_swap_periods(self.rows), "_from", "inner")
        )

    def _matches(self, events_df: DataFrame, time_col: str, how: str) -> DataFrame:
        versions_df, extra_keys = self.rows, []
        if self.crowded is not None:
            events_df = self._with_cells(events_df, _cell=time_col)
            bin_ranges_df = self._with_cells(
                versions_df, _first="effective_from", _last="effective_to"
            )
            explode_bins = "explode(sequence(_first, _last)) AS _cell"
            versions_df = bin_ranges_df.selectExpr(
                "* EXCEPT (_first, _last)", explode_bins
            )
            extra_keys.append("_cell")
        if self.hot is not None:
            events_df = self.hot.deal(events_df, [time_col])
            versions_df = self.hot.repeat(versions_df)
            extra_keys.append("_salt")
        key_aliases = {name: f"_version_{name}" for name in (self.key, *extra_keys)}
        conditions = [f"{name} = {alias}" for name, alias in key_aliases.items()]
        conditions += [f"effective_from <= {time_col}", f"{time_col} <= effective_to"]
        join_condition = F.expr(" AND ".join(conditions))
        joined_df = events_df.join(
            versions_df.withColumnsRenamed(key_aliases), join_condition, how
        )
        return joined_df.drop(*extra_keys, *key_aliases.values())

    def _with_cells(self, df: DataFrame, **time_cols: str) -> DataFrame:
        """Add per-key time bin indexes; ``time_cols`` maps output names to timestamp columns."""
        binned_df = join_null_safe(df, self.crowded, [self.key], "left")
        for name, time_col in time_cols.items():
            binned_df = with_count_up_to(
                binned_df, name, "_cuts", time_col, _MAX_SPLIT_POINTS_PER_KEY
            )
        return with_pushdown_barrier(binned_df.drop("_cuts"))


def salt_lookup_chain(
    chain: Sequence[Versions], events_df: DataFrame, time_col: str
) -> list[Versions]:
    """Annotate each history in a chain of consecutive lookups with its hot keys.

    Hot keys are detected by joining a sample of ``events_df`` through the chain, so pass a cheap
    scan. Sampling is skipped if all histories are small enough for Spark to broadcast.
    """
    if all(is_broadcastable(versions.rows) for versions in chain):
        return list(chain)
    event_count = events_df.count()
    if event_count < get_hot_group_threshold(events_df.sparkSession):
        return list(chain)
    fraction = min(_EVENT_SAMPLE_SIZE / event_count, 1.0)
    salted_chain = []
    sample_df = events_df.select(chain[0].key, time_col).sample(fraction, seed=0)
    for versions in chain:
        sample_df = materialize(sample_df.select(versions.key, time_col))
        counts_df = aggregate(
            sample_df, [versions.key], f"count(*) / {fraction}D AS _rows"
        )
        hot_keys = HotKeys.from_sizes(counts_df, [versions.key], "_rows")
        salted_chain.append(
            replace(versions, hot=hot_keys) if hot_keys.hashes else versions
        )
        if len(salted_chain) < len(chain):
            candidates_df = bloom_prefilter(
                versions.rows, sample_df.select(versions.key)
            )
            sample_df = replace(versions, rows=candidates_df).attach(
                sample_df, time_col, "left"
            )
    return salted_chain


def filter_by_time_proximity(
    df: DataFrame,
    anchors_df: DataFrame,
    key: str,
    time_col: str,
    bucket_width: timedelta,
    reach: int,
) -> DataFrame:
    """Keep rows close in time to an anchor with the same ``key``, without a pairwise join.

    Time is divided into buckets of ``bucket_width``. ``spans_away`` is the distance in buckets to
    the nearest anchor, at most ``reach``. Extra columns of ``anchors_df`` are passed through, and
    a row is returned once per distinct combination of their values.
    """
    bucket_expr = time_bucket(time_col, ceil(bucket_width.total_seconds()))
    extra_columns = [name for name in anchors_df.columns if name not in (key, time_col)]
    anchor_buckets_df = anchors_df.selectExpr(
        key, *extra_columns, f"{bucket_expr} AS _marked"
    ).distinct()
    nearby_buckets_df = aggregate(
        anchor_buckets_df.selectExpr(
            "*", f"explode(sequence({-reach}, {reach})) AS _shift"
        ),
        [key, *extra_columns, "_marked + _shift AS _cell"],
        "min(abs(_shift)) AS spans_away",
    )
    bucketed_df = df.selectExpr("*", f"{bucket_expr} AS _cell")
    return join_null_safe(bucketed_df, nearby_buckets_df, [key, "_cell"]).drop("_cell")


def _swap_periods(df: DataFrame) -> DataFrame:
    """Swap the column names ``_from``/``_to`` and ``effective_from``/``effective_to``."""
    renames = {"_from": "effective_from", "_to": "effective_to"}
    renames |= {new: old for old, new in renames.items()}
    return df.toDF(*(renames.get(column, column) for column in df.columns))


def _sample_split_points(df: DataFrame, key: str) -> DataFrame | None:
    """Hash-sample start times, a few dozen versions apart, for any keys with version skew.

    An open version overlaps all later bins, so a key with many open versions gets proportionally
    fewer split points.
    """
    threshold = get_version_threshold(df.sparkSession)
    open_count_expr = f"count_if(effective_to >= {timestamp(MAX_TIMESTAMP)})"
    step_expr = f"greatest({threshold // 8 + 1}, 2 * count(*) DIV {_MAX_SPLIT_POINTS_PER_KEY}, {open_count_expr})"
    counts_df = aggregate(df, [key], "count(*) AS _versions", f"{step_expr} AS _step")
    skewed_keys_df = counts_df.where(f"_versions > {threshold}")
    if skewed_keys_df.isEmpty():
        return None
    sample_df = join_null_safe(df, skewed_keys_df, [key]).where(
        "xxhash64(effective_from) % _step = 0"
    )
    split_points_expr = f"slice(sort_array(collect_set(effective_from)), 1, {_MAX_SPLIT_POINTS_PER_KEY}) AS _cuts"
    split_points_df = materialize(aggregate(sample_df, [key], split_points_expr))
    num_points = split_points_df.selectExpr("sum(size(_cuts))").first()[0]
    if not num_points:
        return None
    return (
        F.broadcast(split_points_df)
        if num_points <= _MAX_BROADCAST_SPLIT_POINTS
        else split_points_df
    )
