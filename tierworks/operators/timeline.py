"""Skew-tolerant window functions over the time-ordered rows of each key.

A window partitioned by key sorts a hot key in a single task. This module instead range-partitions hot keys into
slices at time quantiles. Each slice is its own window partition, and its results are merged with an aggregate
carried over from the preceding or following slices.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierworks.operators.frames import create_local_df
from tierworks.operators.skew import (
    HotKeys,
    find_hot_keys,
    sampling_fraction,
    compute_salt,
)
from tierworks.schemas import BIGINT, INT, columns

# Exclusive upper bound of the tie-breaking jitter, which lets a boundary fall between rows with the same timestamp.
_JITTER_RANGE = 1 << 20
_BOUNDARY_SCHEMA = columns(time=BIGINT, jitter=INT)


@dataclass(frozen=True)
class RunningAggregate:
    """A window function over the non-null ``value`` of a key's rows that can be combined across slices.

    ``fold`` reduces each slice to a partial aggregate, then reduces those of the preceding slices (the following
    ones if ``looks_ahead``) to a carry-over value. ``merge`` combines that value with the ``within_slice`` result.
    """

    value: Column
    within_slice: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce
    looks_ahead: bool = False


def lag_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the previous row's value. Values must increase with time, e.g. a time-first struct."""
    return RunningAggregate(value, F.lag(value), F.max)


def lead_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the next row's value. Values must increase with time."""
    return RunningAggregate(value, F.lead(value), F.min, looks_ahead=True)


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value. Values must increase with time."""
    return RunningAggregate(value, F.last(value, ignorenulls=True), F.max)


def position() -> RunningAggregate:
    """Build an aggregate for the 1-based row number."""
    return RunningAggregate(
        F.lit(1),
        F.row_number(),
        F.sum,
        lambda row_num, offset: row_num + F.coalesce(offset, F.lit(0)),
    )


class Timeline:
    """Slice boundaries sampled from ``df``, reusable for any DataFrame with the same ``key`` and bigint ``time``.

    The key column is scanned to detect hot keys unless ``hot_keys`` is provided.
    """

    def __init__(
        self, df: DataFrame, key: str, time: str, hot_keys: HotKeys | None = None
    ):
        self._key, self._time = key, time
        boundaries = _sample_range_boundaries(
            df, key, time, find_hot_keys(df, key) if hot_keys is None else hot_keys
        )
        self._most_cuts = max(map(len, boundaries.values()), default=0)
        schema = columns(df.select(key).schema, _cuts=ArrayType(_BOUNDARY_SCHEMA))
        self._cuts = (
            create_local_df(df.sparkSession, list(boundaries.items()), schema)
            if boundaries
            else None
        )

    def slice(self, df: DataFrame, jitter: Column | None = None) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries that precede the row, using binary search.

        Rows with the same timestamp can only be split across slices if ``jitter`` is given. Rows with a null key
        or time are assigned to separate slices by jitter and receive no carry-over values.
        """
        sliced_df = df.withColumns(
            {"_jitter": F.lit(0) if jitter is None else jitter, "_slice": F.lit(0)}
        )
        if self._cuts is not None:
            sliced_df = sliced_df.join(F.broadcast(self._cuts), self._key, "left")
            sort_key = F.struct(
                F.col(self._time).alias("time"), F.col("_jitter").alias("jitter")
            )
            for bit in reversed(range(self._most_cuts.bit_length())):
                candidate = F.col("_slice") + (1 << bit)
                past_boundary = F.get("_cuts", candidate - 1) < sort_key
                sliced_df = sliced_df.withColumn(
                    "_slice",
                    F.when(past_boundary, candidate).otherwise(F.col("_slice")),
                )
        slice_expr = f"if(`{self._key}` IS NULL OR `{self._time}` IS NULL, -1 - _jitter, _slice) AS _slice"
        return sliced_df.select(*df.columns, F.expr(slice_expr))

    def scan(
        self,
        sliced_df: DataFrame,
        then_by: Sequence[str] = (),
        **aggs: RunningAggregate,
    ) -> DataFrame:
        """Add a column for each running aggregate, ordering by time and then by the ``then_by`` columns.

        Consecutive scans share one shuffle and one sort.
        """
        slice_window = Window.partitionBy(self._key, "_slice").orderBy(
            self._time, *then_by
        )
        windowed = sliced_df.withColumns(
            {name: agg.within_slice.over(slice_window) for name, agg in aggs.items()}
        )
        if self._cuts is None:
            return windowed
        carry_df = F.broadcast(self._inheritance(sliced_df, aggs))
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        return (
            windowed.join(carry_df, [self._key, "_slice"], "left")
            .withColumns(merged_cols)
            .select(*windowed.columns)
        )

    def changes(
        self, df: DataFrame, state_cols: Sequence[str], precedence: str
    ) -> DataFrame:
        """Return the changes to each key's ``state_cols``, with new and old values in structs ``state`` and ``before``.

        A key's first record is a change with a null ``before``. Timestamp ties are broken by the highest
        ``precedence``, then the highest state. Keys and times must not be null. The result includes ``_slice``.
        """
        top_record = F.max(F.struct(precedence, F.struct(*state_cols).alias("state")))
        states = df.groupBy(self._key, self._time).agg(
            top_record["state"].alias("state")
        )
        lagged_df = self.scan(
            self.slice(states), earlier=lag_value(F.struct(self._time, "state"))
        )
        return (
            lagged_df.withColumn("before", F.col("earlier.state"))
            .drop("earlier")
            .where("NOT state <=> before")
        )

    def _inheritance(
        self, sliced_df: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the carry-over values for each slice of a hot key: one row per boundary, plus one per hot key."""
        values_df = sliced_df.select(
            self._key, "_slice", *(agg.value.alias(name) for name, agg in aggs.items())
        )
        non_null_df = values_df.where(
            " OR ".join(f"{name} IS NOT NULL" for name in aggs)
        )
        all_slices = self._cuts.select(
            self._key, F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_slice")
        )
        partial_aggs = (
            non_null_df.join(F.broadcast(self._cuts), self._key, "left_semi")
            .unionByName(all_slices, allowMissingColumns=True)
            .groupBy(self._key, "_slice")
            .agg(*(agg.fold(F.col(name)).alias(name) for name, agg in aggs.items()))
        )

        def build_carry_column(name: str, agg: RunningAggregate) -> Column:
            order = F.desc("_slice") if agg.looks_ahead else F.asc("_slice")
            window = (
                Window.partitionBy(self._key)
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return agg.fold(F.col(name)).over(window).alias(f"_carried_{name}")

        return partial_aggs.select(
            self._key, "_slice", *(build_carry_column(*item) for item in aggs.items())
        )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time: str, into: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, as the struct ``into``.

    Timestamp ties on the right are broken by the highest values of the remaining columns, in order. Null keys and
    times never match. Both sides are unioned into one timeline, which avoids a many-to-many join.
    """
    state = F.struct(time, *(name for name in right.columns if name not in (key, time)))
    deduplicated_right = (
        right.dropna(subset=[key, time])
        .groupBy(key, time)
        .agg(F.max(state).alias("_state"))
    )
    timeline = Timeline(
        left.select(key, time).union(right.select(key, time)), key, time
    )
    # Right rows have no jitter and sort first, so each precedes all left rows with the same timestamp.
    sliced_left = timeline.slice(left, compute_salt(left, _JITTER_RANGE)).withColumn(
        "_probe", F.lit(True)
    )
    sliced_right = timeline.slice(deduplicated_right).withColumn("_probe", F.lit(False))
    events = sliced_left.unionByName(sliced_right, allowMissingColumns=True)
    matched_df = timeline.scan(events, ["_probe"], **{into: latest(F.col("_state"))})
    return matched_df.where("_probe").select(*left.columns, into)


def _sample_range_boundaries(
    df: DataFrame, key: str, time: str, hot_keys: HotKeys
) -> dict[object, list[tuple[int, int]]]:
    """Return ascending (time, jitter) boundaries for each hot key, spaced about one split apart.

    Boundaries come from a fixed-size sample per split. They affect partition balance, never the results.
    """
    if not hot_keys.pieces:
        return {}
    fraction = sampling_fraction(hot_keys.piece_rows)
    sample = df.select(key, time).dropna().sample(fraction, seed=0)
    jittered = sample.withColumn("_jitter", (F.rand(seed=1) * _JITTER_RANGE).cast(INT))
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(time, "_jitter"))
    is_boundary = row_num % math.ceil(fraction * hot_keys.piece_rows) == 0
    boundaries = defaultdict(list)
    for key_value, timestamp, jitter, _ in sorted(
        jittered.withColumn("_is_cut", is_boundary).where("_is_cut").collect()
    ):
        boundaries[key_value].append((timestamp, jitter))
    return boundaries
