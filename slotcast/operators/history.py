"""Lag and rolling features computed from the same slot on an entity's previous days.

The input is daily rows (see ``slotcast.operators.panel``) with contiguous dates, where a missing
day is a row with a null vector. A lag in days therefore equals a lag in rows, and all windows
share one partitioning and one sort, over at most 366 rows per entity and year.
"""

import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lit,
    size,
    try_divide,
    when,
)

from slotcast.functions import vectors
from slotcast.operators.panel import DateRange, at_slot, resample_date_range
from slotcast.settings import HISTORY_DAYS, PARK_GRID, SlotGrid

# Maximum expected delay of the readings relative to the weather data.
USUAL_DELAY = timedelta(days=14)


def _date_window(grid: SlotGrid) -> WindowSpec:
    return Window.partitionBy(grid.entity).orderBy("date")


def get_lookback_dates(dates: list[date], target_date: date) -> list[date]:
    """Return the subset of the sorted ``dates`` needed to compute features for ``target_date``.

    This covers the previous four weeks and, since means forward-fill gaps, the last date before them.
    """
    start_index = max(
        bisect_right(dates, target_date - timedelta(days=HISTORY_DAYS)) - 1, 0
    )
    return dates[start_index : bisect_left(dates, target_date)]


def build_recent_panel(
    readings: DataFrame, dates: list[date]
) -> tuple[DataFrame, list[date]]:
    """Return the rows and dates for the panel's latest date in sorted ``dates`` and its lookback.

    Older waits are never shuffled. The panel's end date is unknown until the readings are scanned,
    so the first scan assumes ``USUAL_DELAY`` and is repeated if the readings end earlier than that.
    """

    def get_scan_range(
        available_dates: list[date], max_delay: timedelta = timedelta()
    ) -> DateRange:
        if not available_dates:
            return None, None
        return (
            min(
                get_lookback_dates(available_dates, available_dates[-1] - max_delay),
                default=available_dates[0],
            ),
            available_dates[-1],
        )

    initial_range = get_scan_range(dates, USUAL_DELAY)
    days, (first_date, last_date) = resample_date_range(readings, initial_range)
    start, end = get_scan_range(
        [day for day in dates if first_date and first_date <= day <= last_date]
    )
    if start is None:
        return days.limit(0), []
    if start < initial_range[0]:
        days, _ = resample_date_range(readings, (start, end))
    required_dates = [day for day in dates if start <= day <= end]
    return days.filter(col("date").between(start, end)), required_dates


def previous_day_vector(
    grid: SlotGrid = PARK_GRID, until: date | None = None
) -> Column:
    """Return the latest non-null vector before the current date, ignoring dates after ``until``."""
    vector = when(col("date") <= until, col(grid.value)) if until else col(grid.value)
    preceding_window = _date_window(grid).rowsBetween(Window.unboundedPreceding, -1)
    return last(vector, ignorenulls=True).over(preceding_window)


def with_lags(days: DataFrame, *lags: int, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Add ``lag_<n>d``: the vector from exactly n days earlier, or null if that day is missing."""
    return days.withColumns(
        {f"lag_{n}d": lag(grid.value, n).over(_date_window(grid)) for n in lags}
    )


def _intraday_change(vector_col: str, minutes: int, grid: SlotGrid) -> Column:
    """Return the change since ``minutes`` earlier, or 0 if that is before the day's first slot."""
    if minutes < 1 or minutes % grid.step:
        raise ValueError("a slope must span a whole number of slots")
    return coalesce(
        at_slot(vector_col) - at_slot(vector_col, minutes // grid.step), lit(0.0)
    )


def slope(minutes: int, grid: SlotGrid = PARK_GRID) -> Column:
    """Return the intraday change per minute over the last ``minutes``, for ``explode_slots``."""
    return _intraday_change(grid.value, minutes, grid) / minutes


@dataclass(frozen=True)
class TrailingMeans:
    """Per-slot rolling means over several ``spans`` of days, excluding the current day.

    ``attach`` adds each span's sums to the daily rows; ``mean`` and ``trend`` return columns to
    pass to ``explode_slots``. Days are pre-aggregated into periods that evenly divide all spans,
    and each span sums whole periods, so a 28-day mean adds little cost to the 7-day mean.

    By default, each date in the span, including the current one, contributes the latest non-missing
    day before it. After a gap, the mean therefore includes one older day instead of becoming null.
    With ``strict``, only the dates immediately before the current day are included.
    """

    spans: tuple[int, ...] = (7, HISTORY_DAYS)
    strict: bool = False
    grid: SlotGrid = PARK_GRID

    def _name(self, kind: str, span: int) -> str:
        return f"{'strict' if self.strict else 'bridged'}_{kind}_{span}d"

    def attach(self, days: DataFrame, present: Column | None = None) -> DataFrame:
        """Add rolling sums and counts. ``present`` marks dates to include despite a null vector."""
        window = _date_window(self.grid)
        period = math.gcd(*self.spans)
        if self.strict:
            previous_vector = lag(self.grid.value).over(window)
        else:
            has_vector = col(self.grid.value).isNotNull()
            is_included = has_vector if present is None else has_vector | present
            previous_vector = when(is_included, previous_day_vector(self.grid))
        members = col("members")
        period_totals = (
            days.withColumn("members", previous_vector)
            .withColumn(
                "members", collect_list(members).over(window.rowsBetween(1 - period, 0))
            )
            .withColumns(
                {
                    "period_sum": vectors.elementwise_sum(members),
                    "period_days": size(members),
                }
            )
        )

        def get_period_columns(name: str, span: int) -> list[Column]:
            offsets = range(period, span, period)
            return [col(name), *(lag(name, offset).over(window) for offset in offsets)]

        span_totals = {}
        for span in self.spans:
            sums, counts = get_period_columns("period_sum", span), get_period_columns(
                "period_days", span
            )
            span_totals[self._name("sum", span)] = vectors.elementwise_sum(
                array_compact(array(*sums))
            )
            span_totals[self._name("days", span)] = sum(
                coalesce(n, lit(0.0)) for n in counts
            )
        return period_totals.withColumns(span_totals).drop(
            "members", "period_sum", "period_days"
        )

    def mean(self, span: int) -> Column:
        """Return the slot's mean over ``span`` days, or null if no day contributes a value."""
        return try_divide(at_slot(self._name("sum", span)), self._name("days", span))

    def trend(self, minutes: int, span: int) -> Column:
        """Return the slot's mean ``slope`` over ``span`` days, computed from the slope of their sum."""
        change = _intraday_change(self._name("sum", span), minutes, self.grid)
        return try_divide(change, col(self._name("days", span)) * minutes)
