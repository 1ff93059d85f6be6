"""Default forecasting settings: slots, opening hours, features, splits and search budgets."""

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal, NamedTuple
from zoneinfo import ZoneInfo

MINUTES_PER_DAY = 1440

# Model features, in the order used by scalers, coefficients and networks.
FEATURES = (
    "is_weekday",
    "is_closed",
    "max_temp",
    "avg_temp",
    "lag_1d",
    "avg_7d",
    "lag_7d",
    "lag_28d",
    "trend_1h_28d",
    "trend_3h_28d",
    "day_sin",
    "day_cos",
    "time_sin",
    "time_cos",
)

# Maximum lookback of any feature, in panel days.
HISTORY_DAYS = 28
# Dates up to and including this one only provide history and produce no feature rows.
WARM_UP_UNTIL = date(2023, 2, 1)
# A date-based split trains on the first date and this many days after it.
TRAIN_DAYS = 587
# Fraction of rows used for training in a chronological split.
TRAIN_SHARE = 0.8
# Error tolerances in minutes. Scorecards report the fraction of predictions within each.
TOLERANCES = (5, 10, 15, 20)
# The reading recorded when a page shows a non-numeric value.
MISSING_VALUE_SENTINEL = -9.0
# Decimal places that a forecast's sine and cosine features are rounded to.
FORECAST_DIGITS = 5
# Time series forecast horizon, in slots.
FORECAST_STEPS = 288
SEED = 42


@dataclass(frozen=True)
class SlotGrid:
    """A panel's entity column, value column and daily time slots (both bounds inclusive)."""

    entity: str = "ride"
    value: str = "wait"
    step: int = 5
    first_minute: int = 8 * 60 + 5
    last_minute: int = 19 * 60 + 55

    def __post_init__(self) -> None:
        if self.step < 1 or MINUTES_PER_DAY % self.step:
            raise ValueError("step must divide the day into whole slots")
        if self.first_minute % self.step or self.last_minute % self.step:
            raise ValueError("the first and last minute must be multiples of step")
        if not 0 <= self.first_minute <= self.last_minute < MINUTES_PER_DAY:
            raise ValueError(
                "the first and last minute must lie in order within one day"
            )

    @property
    def slots(self) -> int:
        """The number of slots in a day."""
        return (self.last_minute - self.first_minute) // self.step + 1


@dataclass(frozen=True)
class LiveHours:
    """The window for valid live readings, in minutes of the parks' local day (bounds exclusive)."""

    zone: str = "Europe/Paris"
    opens: int = 9 * 60
    closes: int = 23 * 60
    step: int = 5

    @property
    def grid(self) -> SlotGrid:
        """The grid of slots strictly between opening and closing time."""
        first_slot = self.opens // self.step + 1
        last_slot = (self.closes - 1) // self.step
        return SlotGrid(
            step=self.step,
            first_minute=first_slot * self.step,
            last_minute=last_slot * self.step,
        )

    def last_closed_day(self, now: datetime) -> date:
        """Return the latest local date whose closing time is at or before ``now``."""
        return (
            now.astimezone(ZoneInfo(self.zone)) - timedelta(minutes=self.closes)
        ).date()


@dataclass(frozen=True)
class TargetDay:
    """A day to forecast, with its expected temperatures."""

    day: date = date(2025, 4, 23)
    max_temp: float = 39.0
    avg_temp: float = 37.0


class Rung(NamedTuple):
    """A successive halving round that trains the top ``trials`` trials up to ``epochs`` epochs."""

    trials: int
    epochs: int


@dataclass(frozen=True)
class SearchBudget:
    """The number of trials and epochs per trial in a network hyperparameter search.

    By default the best trial is selected by test error, which optimistically biases metrics
    computed on the same test set. Selecting by ``validation_mae`` keeps the test set held out.

    By default every trial runs all epochs. ``halving`` enables successive halving: with a factor
    of 3, only the top third advance at each rung, to three times the epochs (Jamieson and
    Talwalkar, 2016). This is much cheaper, but can prune a trial that converges slowly.
    """

    trials: int = 30
    epochs: int = 50
    judged_by: Literal["test_mae", "validation_mae"] = "test_mae"
    halving: int = 1

    def __post_init__(self) -> None:
        if self.trials < 2 or self.epochs < 1:
            raise ValueError("a search needs at least two trials of at least one epoch")
        if self.halving < 1:
            raise ValueError("halving must be at least 1, which keeps every trial")

    @property
    def rungs(self) -> list[Rung]:
        """The halving schedule. The first rung runs all trials and the last reaches all epochs."""
        factors = [1]
        while factors[-1] < factors[-1] * self.halving <= min(self.trials, self.epochs):
            factors.append(factors[-1] * self.halving)
        return [
            Rung(
                math.ceil(self.trials / trial_divisor),
                math.ceil(self.epochs / epoch_divisor),
            )
            for trial_divisor, epoch_divisor in zip(
                factors, reversed(factors), strict=True
            )
        ]


PARK_GRID = SlotGrid()
LIVE_HOURS = LiveHours()
TARGET_DAY = TargetDay()
FULL_BUDGET = SearchBudget()
HALVING_BUDGET = SearchBudget(halving=3)
