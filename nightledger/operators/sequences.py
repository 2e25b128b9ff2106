"""Skew-tolerant window functions that avoid sending all rows of a hot key to a single task.

Hot keys and their split points are found by sampling. Each hot key is range-partitioned into
slices that are windowed separately, using the context they need from other slices: either a few
replicated boundary rows or a running-sum offset. Split points only balance the work and never
affect results. Other keys have one slice, and without hot keys the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.session import get_hot_group_threshold, get_shuffle_partitions
from nightledger.storage.scratch import materialize

# Approximate cap on slices per table, regardless of its size. This bounds the sample, the
# broadcast split points and the broadcast per-slice sums.
_MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20

WindowStep = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Cuts:
    """Hot keys and their sorted split points (``_cuts``), fixed for all subsequent jobs."""

    table: DataFrame
    most: int
    is_hot: str

    @classmethod
    def collect(cls, split_points_df: DataFrame, keys: Sequence[str]) -> "Cuts | None":
        """Collect the small ``split_points_df`` to the driver once; return None if it is empty."""
        key_hash = f"xxhash64({', '.join(keys)})"
        arrow_table = split_points_df.selectExpr("*", f"{key_hash} AS _hash").toArrow()
        if not arrow_table.num_rows:
            return None
        return cls(
            table=split_points_df.sparkSession.createDataFrame(
                arrow_table.drop_columns("_hash"), split_points_df.schema
            ),
            most=max(len(points) for points in arrow_table["_cuts"]),
            is_hot=f"{key_hash} IN ({', '.join(f'{value}L' for value in arrow_table['_hash'].to_pylist())})",
        )


@dataclass(frozen=True)
class Sequences:
    """A window specification: partitioned by ``keys``, sorted by ``order`` and split at ``cuts``.

    Create it with :meth:`measure` unless the row count per key is known to be bounded.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Cuts | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Sample ``df`` to detect hot keys and choose their split points.

        This triggers Spark jobs, so pass a cheap scan with the same distribution as the window input.
        """
        spark = df.sparkSession
        row_count = df.count()
        num_partitions = get_shuffle_partitions(spark)
        num_slices = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
        base_threshold = get_hot_group_threshold(spark)
        rows_per_slice = max(
            base_threshold // _SLICES_PER_PARTITION, row_count // num_slices + 1
        )
        hot_threshold = max(base_threshold, 2 * rows_per_slice)
        if row_count < hot_threshold:
            return cls(keys, order)

        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        partition_by = f"PARTITION BY {', '.join(keys)}"
        order_by = ", ".join(order)
        split_rows_df = (
            df.select(*keys, *order)
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .selectExpr(
                "*",
                f"row_number() OVER ({partition_by} ORDER BY {order_by}) AS _place",
                f"count(*) OVER ({partition_by}) AS _sampled",
            )
            .where(
                f"_sampled >= {samples_per_slice * hot_threshold // rows_per_slice} AND _place % {samples_per_slice} = 0"
            )
        )
        split_points_df = aggregate(
            split_rows_df, keys, f"sort_array(collect_set(struct({order_by}))) AS _cuts"
        )
        return cls(keys, order, Cuts.collect(split_points_df, keys))

    def scan(
        self,
        df: DataFrame,
        window_fn: WindowStep,
        reach: int = 1,
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``window_fn(df, window)``, where ``window`` is the SQL inside ``OVER (...)``.

        For each value of the ``per`` columns, which should have low cardinality, a row is guaranteed
        to see the nearest ``reach`` preceding and following rows. ``window_fn`` must not depend on
        any other rows and must pass unknown columns through. Rows with the same keys, order and
        ``per`` values must be exact duplicates, and count as one row.
        """
        if self.cuts is None:
            return window_fn(df, self._window())
        sliced_df = self._sliced(df).selectExpr("*", "_slice AS _home")
        padded_df = sliced_df.unionByName(self._lent(df, reach, per)).drop(
            "_last_slice"
        )
        windowed_df = window_fn(padded_df, self._window("_slice"))
        return windowed_df.where("_slice = _home").drop("_slice", "_home")

    def where(
        self, df: DataFrame, condition: str, per: Sequence[str] = ()
    ) -> DataFrame:
        """Filter by ``condition`` using :meth:`scan`, substituting its ``{window}`` placeholder."""

        def apply_filter(df: DataFrame, window: str) -> DataFrame:
            flagged_df = df.selectExpr(
                "*", f"{condition.format(window=window)} AS _keep"
            )
            return flagged_df.where("_keep").drop("_keep")

        return self.scan(df, apply_filter, per=per)

    def between_scans(self, df: DataFrame) -> DataFrame:
        """Materialize a scan's result if keys are sliced, as the next scan then reads it twice."""
        return df if self.cuts is None else materialize(df)

    def running_sums(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each of ``columns`` with its running sum per key, including the current row."""
        other_columns = [name for name in df.columns if name not in columns]
        running_frame = "ROWS UNBOUNDED PRECEDING"
        if self.cuts is None:
            sum_exprs = [
                f"sum({name}) OVER ({self._window()} {running_frame}) AS {name}"
                for name in columns
            ]
            return df.selectExpr(*other_columns, *sum_exprs)

        slice_keys = [*self.keys, "_slice"]
        totals_df = aggregate(
            self._hot(df), slice_keys, *(f"sum({name}) AS {name}" for name in columns)
        )
        preceding_window = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        offsets_df = totals_df.selectExpr(
            *slice_keys,
            *(
                f"sum({name}) OVER ({preceding_window}) AS _carried_{name}"
                for name in columns
            ),
        )
        window = f"{self._window('_slice')} {running_frame}"
        sum_exprs = [
            f"sum({name}) OVER ({window}) + coalesce(_carried_{name}, 0) AS {name}"
            for name in columns
        ]
        joined_df = join_null_safe(
            self._sliced(df), F.broadcast(offsets_df), slice_keys, "left"
        )
        return joined_df.selectExpr(*other_columns, *sum_exprs)

    def _window(self, *extra_keys: str) -> str:
        return f"PARTITION BY {', '.join([*self.keys, *extra_keys])} ORDER BY {', '.join(self.order)}"

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_slice`` index and the ``_last_slice`` index of its key."""
        joined_df = join_null_safe(df, F.broadcast(self.cuts.table), self.keys, "left")
        sort_key = f"struct({', '.join(self.order)})"
        sliced_df = with_count_up_to(
            joined_df, "_slice", "_cuts", sort_key, self.cuts.most
        )
        last_slice = "coalesce(array_size(_cuts), 0) AS _last_slice"
        return sliced_df.selectExpr("* EXCEPT (_cuts)", last_slice)

    def _hot(self, df: DataFrame) -> DataFrame:
        """Return hot-key rows with their slice indexes. Spark pushes the filter down to the scan."""
        return self._sliced(df.where(self.cuts.is_hot))

    def _lent(self, df: DataFrame, reach: int, per: Sequence[str]) -> DataFrame:
        """Replicate each slice's boundary rows to the other slices that need them."""
        slice_window = self._window("_slice", *per)
        unbounded_window = (
            f"{slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        boundary_df = (
            self._hot(df)
            .selectExpr("*", f"dense_rank() OVER ({slice_window}) AS _place")
            .selectExpr("*", f"max(_place) OVER ({unbounded_window}) AS _places")
            .where(f"_place <= {reach} OR _place > _places - {reach}")
            .drop("_place", "_places")
            .distinct()
        )
        key_window = self._window(*per)
        return (
            boundary_df.selectExpr(
                "* EXCEPT (_slice)",
                "_slice AS _home",
                f"coalesce(lag(_slice, {reach}) OVER ({key_window}), 0) AS _low",
                f"coalesce(lead(_slice, {reach}) OVER ({key_window}), _last_slice) AS _high",
            )
            .selectExpr(
                "* EXCEPT (_low, _high)", "explode(sequence(_low, _high)) AS _slice"
            )
            .where("_slice <> _home")
        )


def with_count_up_to(
    df: DataFrame, name: str, array: str, value: str, max_size: int
) -> DataFrame:
    """Add column ``name`` with the number of elements <= ``value`` in the sorted ``array``.

    Uses a binary search with one projection per step, for arrays of up to ``max_size`` elements.
    """
    df = df.selectExpr("*", f"0 AS {name}")
    for power in reversed(range(max_size.bit_length())):
        stride = 2**power
        next_count = f"IF(get({array}, {name} + {stride - 1}) <= {value}, {name} + {stride}, {name})"
        df = df.withColumn(name, F.expr(next_count))
    return df
