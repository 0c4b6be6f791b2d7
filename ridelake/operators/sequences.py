"""Skew-resistant next-event lookups and run detection (sessionization) over each key's events.

A window partitioned only by card or vehicle sends a hot key to a single task. These operators split
each key's events into short time slices and work in two stages. The first sorts each slice independently.
The second links adjacent slices using only their first and last rows. When linking, a task thus receives
at most two rows per time slice for a key, regardless of how many events the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelake.functions.time import HOUR_SECONDS, time_bucket
from ridelake.workspace import materialize

# Takes two consecutive events, each a struct of the ordering columns and the ``carry`` columns.
StepFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SequenceSpec:
    """How events are partitioned (``key``) and ordered (the non-null ``time`` column, then ``ties``)."""

    key: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()
    slice_seconds: int = HOUR_SECONDS

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)


def with_next_event(
    df: DataFrame, spec: SequenceSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``next``, a struct of the ordering and ``carry`` columns of the key's next event, or null if none."""
    event = F.struct(*spec.order, *carry)
    slice_window = Window.partitionBy(*spec.key, "_slice").orderBy(*spec.order)
    sliced = _with_time_slice(df, spec).withColumns(
        {"next": F.lead(event).over(slice_window), "_at_edge": _at_edge(slice_window)}
    )
    next_across_slices = F.lead(event).over(
        _slice_boundary_window(spec).orderBy(*spec.order)
    )
    return sliced.withColumn("next", F.coalesce("next", next_across_slices)).drop(
        "_slice", "_at_edge"
    )


def summarize_runs(
    df: DataFrame,
    spec: SequenceSpec,
    carry: Sequence[str],
    continues: StepFunction,
    totals: Mapping[str, StepFunction] | None = None,
) -> DataFrame:
    """Return one row per maximal run of events in which every consecutive pair satisfies ``continues``.

    The result has the key, the ``first`` and ``last`` event as structs, the number of ``events``, and
    each entry of ``totals`` summed over the run's consecutive pairs (null for a single-event run).
    """
    totals = totals or {}
    fragments = _aggregate_fragments(
        _assign_fragment_ids(df, spec, carry, continues), spec, totals
    )
    boundary_pair = F.col("_previous"), F.col("first")
    return (
        _assign_run_ids(fragments, spec, continues)
        .groupBy(*spec.key, "_inner_slice", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
            *(
                _null_safe_add(
                    F.sum(name),
                    F.sum(F.when(F.col("_continues"), step_fn(*boundary_pair))),
                ).alias(name)
                for name, step_fn in totals.items()
            ),
        )
        .drop("_inner_slice", "_run")
    )


def label_runs(
    df: DataFrame, spec: SequenceSpec, carry: Sequence[str], continues: StepFunction
) -> DataFrame:
    """Label each row with its run, as defined by :func:`summarize_runs`. The key must not be null.

    Adds ``run_start``, the run's first event, and ``previous``, the preceding event in the run.
    """
    fragment_key = [*spec.key, "_slice", "_piece"]
    previous_in_run = F.expr("CASE WHEN _continues THEN _previous END")
    events = materialize(_assign_fragment_ids(df, spec, carry, continues))
    run_window = Window.partitionBy(*spec.key, "_inner_slice", "_run")
    fragments = _assign_run_ids(
        _aggregate_fragments(events, spec, {}), spec, continues
    ).select(
        *fragment_key,
        F.min("first").over(run_window).alias("run_start"),
        previous_in_run.alias("_before_piece"),
    )
    previous = F.coalesce(previous_in_run, "_before_piece").alias("previous")
    return events.join(fragments, fragment_key).select(
        *df.columns, "run_start", previous
    )


def _with_time_slice(df: DataFrame, spec: SequenceSpec) -> DataFrame:
    return df.withColumn("_slice", time_bucket(spec.time, spec.slice_seconds))


def _at_edge(slice_window: WindowSpec) -> Column:
    return (
        F.lag("_slice").over(slice_window).isNull()
        | F.lead("_slice").over(slice_window).isNull()
    )


def _inner_slice() -> Column:
    """Return the slice id for interior rows, and null for boundary rows so that they share a window partition."""
    return F.expr("CASE WHEN NOT _at_edge THEN _slice END")


def _slice_boundary_window(spec: SequenceSpec) -> WindowSpec:
    return Window.partitionBy(*spec.key, _inner_slice())


def _cumulative_break_count(window: WindowSpec) -> Column:
    return F.expr("count_if(NOT _continues)").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _assign_fragment_ids(
    df: DataFrame, spec: SequenceSpec, carry: Sequence[str], continues: StepFunction
) -> DataFrame:
    """Assign fragment ids within each slice. A fragment is the part of a run that falls in one slice."""
    slice_window = Window.partitionBy(*spec.key, "_slice").orderBy(*spec.order)
    event = F.struct(*spec.order, *carry)
    return (
        _with_time_slice(df, spec)
        .withColumns(
            {
                "_previous": F.lag(event).over(slice_window),
                "_at_edge": _at_edge(slice_window),
            }
        )
        .withColumn("_event", event)
        .withColumn("_continues", _is_continuation(continues, "_previous", "_event"))
        .withColumn("_piece", _cumulative_break_count(slice_window))
    )


def _aggregate_fragments(
    events: DataFrame, spec: SequenceSpec, totals: Mapping[str, StepFunction]
) -> DataFrame:
    event_pair = F.col("_previous"), F.col("_event")
    return events.groupBy(*spec.key, "_slice", "_piece").agg(
        F.min("_event").alias("first"),
        F.max("_event").alias("last"),
        F.count("*").alias("events"),
        F.bool_or("_at_edge").alias("_at_edge"),
        *(
            F.sum(F.when(F.col("_continues"), step_fn(*event_pair))).alias(name)
            for name, step_fn in totals.items()
        ),
    )


def _assign_run_ids(
    fragments: DataFrame, spec: SequenceSpec, continues: StepFunction
) -> DataFrame:
    """Assign the same run id to fragments that continue across slice boundaries."""
    window = Window.partitionBy(*spec.key, "_inner_slice").orderBy("_slice", "_piece")
    crosses_boundary = F.lag("_slice").over(window) != F.col("_slice")
    return (
        fragments.withColumn("_inner_slice", _inner_slice())
        .withColumn("_previous", F.when(crosses_boundary, F.lag("last").over(window)))
        .withColumn("_continues", _is_continuation(continues, "_previous", "first"))
        .withColumn("_run", _cumulative_break_count(window))
    )


def _is_continuation(
    continues: StepFunction, previous_col: str, current_col: str
) -> Column:
    return F.col(previous_col).isNotNull() & continues(
        F.col(previous_col), F.col(current_col)
    ).eqNullSafe(True)
