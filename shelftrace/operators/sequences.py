"""Skew-aware window functions over ordered groups that never send a whole skewed group to one task.

``SequenceWindow.fit`` detects skewed groups. If there are none, every operation uses an ordinary window partitioned
by the group keys. Otherwise skewed groups are range-partitioned into slices by their sort order. Windows then run
per slice, and values from other slices come from a summary with one row per slice. The result is the same
either way::

    timeline = SequenceWindow.fit(snapshots_df, ["product_id"], ["scraped_at"])
    timeline.scan(timeline.distinct(snapshots_df), last=previous("price_min"), low=before(F.min, "price_min"))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelftrace.operators.skew import SkewedGroups

# F.min, F.max or F.sum: an aggregate that can be reapplied to its own partial results.
AggregateFn = Callable[[Column | str], Column]

_SLICE = "_slice"
_BOUNDARIES_PER_SHARE = 32
_MAX_BOUNDARIES = 50_000
_ROWS_PER_TASK = 250_000
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_COMBINERS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
}


@dataclass(frozen=True)
class WindowExpression:
    """A window expression that can be evaluated per slice and combined across slices."""

    value: Column | str
    # Builds the window function from the value and the ascending and descending window specs.
    over: Callable[[Column | str, WindowSpec, WindowSpec], Column]
    # Builds the per-slice aggregate from the value and the sort key.
    summary: Callable[[Column | str, Column], Column]
    # Combines the result within the row's slice with the result over the slice summaries.
    combine: Callable[[Column, Column], Column]


def previous(*columns: str) -> WindowExpression:
    """Return a struct of the given columns from the previous row; null for the first row."""
    return WindowExpression(
        F.struct(*columns),
        lambda value, asc, desc: F.lag(value).over(asc),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> WindowExpression:
    """Return a struct of the given columns from the next row; null for the last row."""
    return WindowExpression(
        F.struct(*columns),
        lambda value, asc, desc: F.lead(value).over(asc),
        F.min_by,
        F.coalesce,
    )


def before(agg_fn: AggregateFn, value: Column | str) -> WindowExpression:
    """Aggregate over all preceding rows; null if they have no non-null value."""
    return WindowExpression(
        value,
        lambda value, asc, desc: agg_fn(value).over(
            asc.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, sort_key: agg_fn(value),
        _COMBINERS[agg_fn],
    )


def aggregate_following(agg_fn: AggregateFn, value: Column | str) -> WindowExpression:
    """Aggregate over all following rows. Uses descending order because a shrinking frame takes quadratic time."""
    preceding = before(agg_fn, value)
    return WindowExpression(
        value,
        lambda value, asc, desc: preceding.over(value, desc, asc),
        preceding.summary,
        preceding.combine,
    )


def aggregate_sequence(agg_fn: AggregateFn, value: Column | str) -> WindowExpression:
    """Aggregate over all rows in the group."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowExpression(
        value,
        lambda value, asc, desc: agg_fn(value).over(asc.rowsBetween(*unbounded_frame)),
        lambda value, sort_key: agg_fn(value),
        lambda within_slice, across_slices: F.coalesce(across_slices, within_slice),
    )


@dataclass(frozen=True)
class SequenceWindow:
    """A window partitioned by ``keys`` and sorted by the non-null ``order`` columns, with skewed groups sliced.

    A row's position is the combination of its ``keys`` and ``order`` values.
    """

    keys: Sequence[str]
    order: Sequence[str]
    heavy: SkewedGroups
    slice_no: Column | None = None
    has_pile: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> SequenceWindow:
        """Choose slice boundaries from ``df``. They are valid for any DataFrame with these columns, even derived ones.

        Boundaries are positions sampled at random from the skewed groups, several per ``row_limit`` rows. A position
        that is sampled many times is heavily duplicated and cannot be split by any boundary; this sets ``has_pile``.
        """
        skewed_groups = SkewedGroups.find(df, key_cols)
        if not skewed_groups:
            return cls(key_cols, order_cols, skewed_groups)
        positions_df = df.filter(skewed_groups.is_heavy).select(*key_cols, *order_cols)
        samples = (
            positions_df.sample(
                fraction=min(1.0, _BOUNDARIES_PER_SHARE / skewed_groups.row_limit),
                seed=1,
            )
            .groupBy(
                F.to_json(F.struct(*key_cols, *order_cols), _TIMESTAMP_OPTIONS).alias(
                    "position"
                )
            )
            .agg(F.count("*").alias("draws"))
            .orderBy(F.desc("draws"), F.xxhash64("position"))
            .limit(_MAX_BOUNDARIES)
            .collect()
        )
        boundaries_json = F.lit(
            "[" + ",".join(sample.position for sample in samples) + "]"
        )
        boundaries = F.sort_array(
            F.from_json(boundaries_json, ArrayType(positions_df.schema))
        )
        slice_no = F.when(
            skewed_groups.is_heavy,
            _bisect_right(F.struct(*key_cols, *order_cols), boundaries, len(samples)),
        )
        return cls(
            key_cols,
            order_cols,
            skewed_groups,
            slice_no,
            any(sample.draws >= _BOUNDARIES_PER_SHARE / 2 for sample in samples),
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per position, assuming rows at the same position are duplicates.

        Subsequent windows reuse this shuffle. Deduplication gets its own shuffle only when a position is heavily
        duplicated, in which case each task drops its local duplicates first.

        Large inputs get a partition count based on their row count. Spark would use the compressed size, which is
        a poor estimate of the memory a task needs for hash tables, sorts and windows.
        """
        num_partitions = int(self.heavy.total_rows // _ROWS_PER_TASK) + 1
        sliced_df = self._sliced(self.thinned(df))
        is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = (
            sliced_df.repartition(num_partitions, *self._parts)
            if is_large
            else sliced_df.repartition(*self._parts)
        )
        return (
            repartitioned_df
            if self.has_pile
            else repartitioned_df.dropDuplicates([*self._parts, *self.order])
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate only if a position is heavily duplicated. Use where leftover duplicates can't affect the result."""
        return df.dropDuplicates([*self.keys, *self.order]) if self.has_pile else df

    def scan(self, df: DataFrame, **expressions: WindowExpression) -> DataFrame:
        """Add one column per window expression. Positions must be unique. The output may include helper columns."""
        sliced_df = self._sliced(df)
        windows = _build_window_specs(self._parts, self.order)
        within_slice_df = sliced_df.withColumns(
            {
                name: expr.over(expr.value, *windows)
                for name, expr in expressions.items()
            }
        )
        if not self.heavy:
            return within_slice_df
        summaries_df = (
            sliced_df.filter(self.heavy.is_heavy)
            .groupBy(*self._parts)
            .agg(
                *(
                    expr.summary(expr.value, F.struct(*self.order)).alias(name)
                    for name, expr in expressions.items()
                )
            )
        )
        windows = _build_window_specs(self.keys, [_SLICE])
        across_slices_df = summaries_df.select(
            F.struct(*self._parts).alias("_part"),
            F.struct(
                *(
                    expr.over(name, *windows).alias(name)
                    for name, expr in expressions.items()
                )
            ).alias("_across"),
        )
        # Safe to broadcast: there is at most one summary per boundary plus one per skewed group, and fit caps both.
        joined_df = within_slice_df.join(
            F.broadcast(across_slices_df),
            F.struct(*self._parts) == F.col("_part"),
            "left",
        )
        combined_cols = {
            name: expr.combine(F.col(name), F.col("_across")[name])
            for name, expr in expressions.items()
        }
        return joined_df.withColumns(combined_cols).drop("_part", "_across")

    def runs(
        self,
        df: DataFrame,
        state_cols: Sequence[str],
        aggregations: Mapping[str, AggregateFn],
        with_next: Sequence[str] = (),
    ) -> DataFrame:
        """Collapse each run of consecutive rows with null-safe equal ``state_cols`` into one row (gaps and islands).

        Each output row has the keys, the state, the run's first position and the ``aggregations`` over the run.
        Each order or state column in ``with_next`` adds a ``next_<name>`` column from the following run.
        The output keeps the key and order columns of the input, so it can be passed to ``scan``.
        """
        (order_col,) = self.order
        window, _ = _build_window_specs(self._parts, self.order)
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, agg_fn in {order_col: F.min, **aggregations}.items()
        ]
        lead_cols = {f"next_{name}": F.lead(name).over(window) for name in with_next}
        slice_runs_df = self._collapse(
            self._sliced(df), state_cols, agg_exprs, may_continue=F.lit(True)
        )
        if not self.heavy:
            return slice_runs_df.withColumns(lead_cols)

        # Only a slice's first and last runs can cross a boundary, so move them to a null slice to be merged.
        is_first, is_last = (
            offset_fn(order_col).over(window).isNull() for offset_fn in (F.lag, F.lead)
        )
        regrouped_df = (
            slice_runs_df.withColumns(
                {**lead_cols, "_opens": is_first, "_closes": is_last}
            )
            .withColumn(
                _SLICE, F.when(~F.col("_opens") & ~F.col("_closes"), F.col(_SLICE))
            )
            .withColumns(
                {
                    name: F.when(F.col("_closes"), lead_cols[name]).otherwise(
                        F.col(name)
                    )
                    for name in lead_cols
                }
            )
        )
        agg_exprs += [F.max_by(name, order_col).alias(name) for name in lead_cols]
        return self._collapse(
            regrouped_df, state_cols, agg_exprs, may_continue=F.col("_opens")
        ).drop(_SLICE)

    def _collapse(
        self,
        df: DataFrame,
        state_cols: Sequence[str],
        agg_exprs: Sequence[Column],
        may_continue: Column,
    ) -> DataFrame:
        window, _ = _build_window_specs(self._parts, self.order)
        continues_run = may_continue & F.lag("_state").over(window).eqNullSafe(
            F.col("_state")
        )
        # Only the first row of a run keeps its state, so a running count of non-null states gives the run number.
        numbered_df = (
            df.withColumn("_state", F.struct(*state_cols))
            .withColumn("_state", F.when(~continues_run, F.col("_state")))
            .withColumn(
                "_run",
                F.count("_state").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
        )
        run_state = F.first("_state", ignorenulls=True).alias("_state")
        runs_df = numbered_df.groupBy(*self._parts, "_run").agg(run_state, *agg_exprs)
        return runs_df.select("*", "_state.*").drop("_run", "_state")

    @property
    def _parts(self) -> list[str]:
        return [*self.keys, _SLICE] if self.heavy else list(self.keys)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_SLICE, self.slice_no)
            if self.heavy and _SLICE not in df.columns
            else df
        )


def build_product_timeline(snapshots_df: DataFrame) -> SequenceWindow:
    """Fit a window over each product's snapshots, ordered by crawl time."""
    return SequenceWindow.fit(snapshots_df, ["product_id"], ["scraped_at"])


def _build_window_specs(
    key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    window = Window.partitionBy(*key_cols)
    return window.orderBy(*order_cols), window.orderBy(*map(F.desc, order_cols))


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""
    strides = F.lit([2**power for power in range(size.bit_length(), -1, -1)])

    def advance(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, rank + stride - 1) <= value, rank + stride
        ).otherwise(rank)

    return F.aggregate(strides, F.lit(0), advance)
