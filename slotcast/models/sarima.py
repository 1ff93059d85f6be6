"""Fit seasonal ARIMA (p,d,q)(P,D,Q,s) per ride by conditional sum of squares (Box and Jenkins).

Each series holds one ride's waits in time order, excluding overnight hours. With B as the backshift
operator, z is the series differenced by (1 - B)^d (1 - B^s)^D, and the residuals e satisfy

    (1 - ar(B)) (1 - seasonal_ar(B^s)) z = (1 + ma(B)) (1 + seasonal_ma(B^s)) e

Each of the four terms is a polynomial c1 x + c2 x^2 + ... of the given order, and presample values
of z and e are 0. Each residual depends on all earlier ones, so a series is fitted in a single task.
The task receives the series as daily vectors, about 0.4 MB per ride and year.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    date_add,
    date_sub,
    exp,
    lit,
    log,
    posexplode,
    row_number,
    size,
)

from slotcast.functions.times import at_minute, to_calendar_date
from slotcast.functions.vectors import slot_minute
from slotcast.models.groups import (
    Record,
    fit_groups,
    replicate_rows,
    get_replica_count,
    to_matrix,
    to_vector,
)
from slotcast.operators.horizon import seasonal_naive, with_step_times
from slotcast.operators.panel import get_date_range
from slotcast.operators.scorecards import join_actuals, compute_scorecard
from slotcast.runtime import repartition_for_compute
from slotcast.settings import FORECAST_STEPS, PARK_GRID, TRAIN_SHARE, SlotGrid

SEASON = 144
COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
# Nominal coverage of a prediction interval.
LEVEL = 0.95

_MOST_STEPS = 500
# Stop optimizing when the relative decrease in the sum of squares falls below this tolerance.
_SETTLED = 1e-7
# At the iteration limit, accept the fit if no perturbation improves it by more than this fraction.
_CONVERGED = 1e-3
_NUDGE = 0.01


@dataclass(frozen=True)
class Orders:
    """A model's polynomial degrees, differencing orders and seasonal period in rows."""

    p: int = 1
    d: int = 0
    q: int = 1
    seasonal_p: int = 1
    seasonal_d: int = 1
    seasonal_q: int = 1
    season: int = SEASON

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.season < 1:
            raise ValueError(
                "orders cannot be negative, and a season needs at least one slot"
            )

    def __str__(self) -> str:
        return "({},{},{})({},{},{},{})".format(*astuple(self))

    @classmethod
    def parse(cls, text: str) -> "Orders":
        """Parse orders from a string such as ``(1,0,1)(1,1,1,144)``."""
        pattern = r"\((\d+),(\d+),(\d+)\)\((\d+),(\d+),(\d+),(\d+)\)"
        if not (match := re.fullmatch(pattern, "".join(text.split()))):
            raise ValueError(f"{text!r} is not of the form (p,d,q)(P,D,Q,s)")
        return cls(*map(int, match.groups()))

    @property
    def degrees(self) -> tuple[int, int, int, int]:
        """The number of coefficients of each kind in ``COEFFICIENTS``."""
        return self.p, self.q, self.seasonal_p, self.seasonal_q

    @property
    def names(self) -> list[str]:
        """The column name of each coefficient: ``ar``, ``ar_2`` and so on."""
        return [
            kind if lag == 1 else f"{kind}_{lag}"
            for kind, degree in zip(COEFFICIENTS, self.degrees, strict=True)
            for lag in range(1, degree + 1)
        ]

    @property
    def differences(self) -> list[int]:
        """The lag of each differencing pass. Differencing shortens a series by their sum."""
        return [1] * self.d + [self.season] * self.seasonal_d

    def split(self, coefficients: np.ndarray) -> list[np.ndarray]:
        """Split the coefficients by kind, lowest lag first."""
        return np.split(coefficients, np.cumsum(self.degrees[:-1]))


DEFAULT_ORDERS = Orders()


def _shift(series: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(series)
    shifted[lag:] = series[:-lag]
    return shifted


def _apply_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, lag: int
) -> np.ndarray:
    """Apply the lag polynomial 1 + c1 B^lag + c2 B^2lag + ... to the series."""
    result = series.copy()
    for power, coefficient in enumerate(coefficients, 1):
        result[power * lag :] += coefficient * series[: -power * lag]
    return result


def _invert_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, lag: int
) -> np.ndarray:
    """Invert ``_apply_lag_polynomial`` in a few vectorized passes.

    1 / f(x) = f(-x) / (f(x) f(-x)), where the denominator is a polynomial of the same degree in
    x^2. Each pass therefore doubles the lag, until the denominator has no effect on the series.
    """
    signs = (-1.0) ** np.arange(1, len(coefficients) + 1)
    while lag < len(series) and np.abs(coefficients).max(initial=0) > 1e-17:
        series = _apply_lag_polynomial(series, signs * coefficients, lag)
        coefficients = np.convolve([1, *coefficients], [1, *signs * coefficients])[2::2]
        lag *= 2
    return series


def _expand_polynomials(
    *factors: tuple[Sequence[float], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply lag polynomials and return the lags and coefficients, excluding the leading 1."""
    polynomials = (
        np.kron([1.0, *coefficients], np.eye(1, lag)[0])
        for coefficients, lag in factors
    )
    product = reduce(np.convolve, polynomials, np.ones(1))
    lags = np.flatnonzero(product)[1:]
    return lags, product[lags]


@dataclass(frozen=True)
class _Candidate:
    """A set of coefficients evaluated on one differenced series."""

    z: np.ndarray
    orders: Orders
    coefficients: np.ndarray
    smoothed: np.ndarray
    residuals: np.ndarray
    sigma2: float

    @classmethod
    def of(
        cls, z: np.ndarray, orders: Orders, coefficients: np.ndarray
    ) -> "_Candidate":
        ar, ma, seasonal_ar, seasonal_ma = orders.split(coefficients)
        with np.errstate(over="ignore", invalid="ignore"):
            smoothed = _invert_lag_polynomial(
                _invert_lag_polynomial(z, ma, 1), seasonal_ma, orders.season
            )
            residuals = _apply_lag_polynomial(
                _apply_lag_polynomial(smoothed, -ar, 1), -seasonal_ar, orders.season
            )
            sigma2 = np.nan_to_num(
                residuals @ residuals / len(z), nan=np.inf, posinf=np.inf
            )
        return cls(z, orders, coefficients, smoothed, residuals, float(sigma2))

    def moved(self, step: np.ndarray) -> "_Candidate":
        return self.of(self.z, self.orders, self.coefficients + step)

    def jacobian(self) -> np.ndarray:
        """Return the partial derivative of each residual with respect to each coefficient."""
        ar, ma, seasonal_ar, seasonal_ma = self.orders.split(self.coefficients)
        season = self.orders.season
        derivative_terms = (
            (_apply_lag_polynomial(self.smoothed, -seasonal_ar, season), 1),
            (_invert_lag_polynomial(self.residuals, ma, 1), 1),
            (_apply_lag_polynomial(self.smoothed, -ar, 1), season),
            (_invert_lag_polynomial(self.residuals, seasonal_ma, season), season),
        )
        rows = [
            _shift(series, power * lag)
            for (series, lag), degree in zip(
                derivative_terms, self.orders.degrees, strict=True
            )
            for power in range(1, degree + 1)
        ]
        return -np.reshape(rows, (len(rows), len(self.z)))

    def improved(self) -> "_Candidate":
        """Take a Gauss-Newton step, damped until it lowers the sum of squares (Marquardt, 1963)."""
        jacobian = self.jacobian()
        hessian = jacobian @ jacobian.T
        gradient = jacobian @ self.residuals
        if 0 < hessian.trace() < np.inf:
            for damping in hessian.trace() * np.logspace(-7, 1, 5):
                damped_hessian = hessian + damping * np.eye(len(gradient))
                trial = self.moved(-np.linalg.solve(damped_hessian, gradient))
                if trial.sigma2 < self.sigma2:
                    return trial
        return self

    def nudged(self) -> "_Candidate":
        """Return the best of this candidate and its single-coefficient perturbations."""
        perturbations = _NUDGE * np.eye(len(self.coefficients))
        return min(
            [self, *map(self.moved, [*perturbations, *-perturbations])],
            key=lambda trial: trial.sigma2,
        )

    def summary(self) -> Record:
        coefficients_by_name = dict(
            zip(self.orders.names, self.coefficients, strict=True)
        )
        naive_mse = self.z @ self.z / len(self.z)
        return {
            "n_obs": len(self.z),
            "naive_mse": naive_mse,
            **coefficients_by_name,
            "sigma2": self.sigma2,
        }


def _difference(waits: np.ndarray, orders: Orders) -> np.ndarray:
    return reduce(
        lambda series, lag: series[lag:] - series[:-lag], orders.differences, waits
    )


def _fit(waits: np.ndarray, orders: Orders) -> _Candidate:
    """Optimize from zero coefficients until no damped step or perturbation improves the fit."""
    best = _Candidate.of(
        _difference(waits, orders), orders, np.zeros(sum(orders.degrees))
    )
    for _ in range(_MOST_STEPS):
        threshold = best.sigma2 * (1 - _SETTLED)
        best = best.improved()
        if best.sigma2 >= threshold:
            best = best.nudged()
        if best.sigma2 >= threshold:
            return best
    if best.nudged().sigma2 < best.sigma2 * (1 - _CONVERGED):
        raise ArithmeticError(
            f"a seasonal ARIMA fit did not converge in {_MOST_STEPS} steps"
        )
    return best


def _forecast(waits: np.ndarray, fit: _Candidate, steps: int) -> np.ndarray:
    """Forecast recursively with future residuals set to 0, and invert the differencing."""
    ar, ma, seasonal_ar, seasonal_ma = fit.orders.split(fit.coefficients)
    ar_lags, ar_weights = _expand_polynomials(
        (-ar, 1), (-seasonal_ar, fit.orders.season)
    )
    ma_lags, ma_weights = _expand_polynomials((ma, 1), (seasonal_ma, fit.orders.season))
    diff_lags, diff_weights = _expand_polynomials(
        *(([-1.0], lag) for lag in fit.orders.differences)
    )
    padding = (max([0, *ar_lags, *ma_lags]), steps)
    z, residuals, level = (
        np.pad(series, padding) for series in (fit.z, fit.residuals, waits)
    )
    for t in range(-steps, 0):
        z[t] = ma_weights @ residuals[t - ma_lags] - ar_weights @ z[t - ar_lags]
        level[t] = z[t] - diff_weights @ level[t - diff_lags]
    return level[len(level) - steps :]


def _impulse_responses(fit: _Candidate, steps: int) -> np.ndarray:
    """Return the response of the series to a unit residual, starting at lag 0."""
    ar, ma, seasonal_ar, seasonal_ma = fit.orders.split(fit.coefficients)
    response = _apply_lag_polynomial(
        _apply_lag_polynomial(np.eye(1, steps)[0], ma, 1),
        seasonal_ma,
        fit.orders.season,
    )
    response = _invert_lag_polynomial(
        _invert_lag_polynomial(response, -ar, 1), -seasonal_ar, fit.orders.season
    )
    for lag in fit.orders.differences:
        response = _invert_lag_polynomial(response, -np.ones(1), lag)
    return response


def _forecast_standard_errors(fit: _Candidate, steps: int) -> np.ndarray:
    """Return the forecast standard error at each step, ignoring parameter uncertainty."""
    return np.sqrt(fit.sigma2 * np.cumsum(_impulse_responses(fit, steps) ** 2))


def _rolling_forecasts(
    waits: np.ndarray, fit: _Candidate, days: int, slots: int
) -> np.ndarray:
    """Return day-ahead forecasts for the last ``days`` days, one row per day.

    A forecast error is the sum of the impulse responses to the residuals since the forecast origin.
    One residual pass and one matrix product therefore replace a ``_forecast`` call per day.
    """
    full_fit = _Candidate.of(
        _difference(waits, fit.orders), fit.orders, fit.coefficients
    )
    lags = np.arange(slots) - np.arange(slots)[:, None]
    response_matrix = np.triu(_impulse_responses(fit, slots)[lags])
    errors = full_fit.residuals[-days * slots :].reshape(days, slots) @ response_matrix
    return waits[-days * slots :].reshape(days, slots) - errors


def _extract_series(days: pa.Table, grid: SlotGrid) -> tuple[np.ndarray, Record]:
    """Return an entity's values in time order and a record with its ``last_date``."""
    dates = to_vector(days, "date")
    values = to_matrix(days, grid.value, grid.slots)[np.argsort(dates)].ravel()
    return values, {"last_date": dates.max().item()}


def _fit_per_series(
    panel: DataFrame,
    orders: Orders,
    grid: SlotGrid,
    compute_extras: Callable[[np.ndarray, _Candidate], Record],
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Fit each series that is non-empty after differencing and add the ``compute_extras`` fields."""

    def fit_group(days: pa.Table) -> Iterator[Record]:
        waits, metadata = _extract_series(days, grid)
        if len(waits) > sum(orders.differences):
            fitted = _fit(waits, orders)
            yield metadata | fitted.summary() | compute_extras(waits, fitted)

    days = repartition_for_compute(
        panel.select(grid.entity, "date", grid.value), grid.entity
    )
    summary_fields = (
        f"{name} double" for name in ("naive_mse", *orders.names, "sigma2")
    )
    schema = ", ".join(
        ["last_date date", "n_obs bigint", *summary_fields, *extra_fields]
    )
    return fit_groups(days, [grid.entity], fit_group, schema)


def fit_sarima(
    panel: DataFrame, orders: Orders = DEFAULT_ORDERS, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Fit each series and return its coefficients, mean squared residual and mean square of z."""
    return _fit_per_series(panel, orders, grid, lambda *_: {}).drop("last_date")


def fit_with_forecasts(
    panel: DataFrame,
    steps: int = FORECAST_STEPS,
    orders: Orders = DEFAULT_ORDERS,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """Return the ``fit_sarima`` output plus ``last_date`` and the mean ``forecasts`` after it."""

    def compute_forecasts(waits: np.ndarray, fit: _Candidate) -> Record:
        return {"forecasts": _forecast(waits, fit, steps)}

    return _fit_per_series(
        panel, orders, grid, compute_forecasts, ["forecasts array<double>"]
    )


def _apply_per_candidate(
    panel: DataFrame,
    candidates: Sequence[Orders],
    n_series: int,
    grid: SlotGrid,
    evaluate: Callable[[np.ndarray, Orders], Iterator[Record]],
    result_schema: str,
) -> DataFrame:
    """Run ``evaluate`` per series and candidate, adding ``orders`` and ``last_date`` to each record.

    Each series is shuffled once, unless ``n_series`` is small enough that it is worth replicating
    the series to distribute the candidates across cores.
    """
    n_replicas = get_replica_count(panel.sparkSession, n_series, len(candidates))

    def fit_group(days: pa.Table) -> Iterator[Record]:
        waits, metadata = _extract_series(days, grid)
        for orders in candidates[days["lane"][0].as_py() :: n_replicas]:
            for record in evaluate(waits, orders):
                yield {"orders": str(orders)} | metadata | record

    group_keys = [grid.entity, "lane"]
    days = replicate_rows(panel.select(grid.entity, "date", grid.value), n_replicas)
    schema = f"orders string, last_date date, {result_schema}"
    return fit_groups(
        repartition_for_compute(days, *group_keys), group_keys, fit_group, schema
    ).drop("lane")


def fit_candidates(
    panel: DataFrame,
    candidates: Sequence[Orders],
    n_series: int,
    steps: int = FORECAST_STEPS,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """Like ``fit_with_forecasts``, with one row per candidate that a series is long enough to fit.

    Each kind of coefficient is returned as an array, lowest lag first.
    """

    def fit_candidate(waits: np.ndarray, orders: Orders) -> Iterator[Record]:
        if len(waits) > sum(orders.differences):
            fitted = _fit(waits, orders)
            coefficients_by_kind = dict(
                zip(COEFFICIENTS, orders.split(fitted.coefficients), strict=True)
            )
            yield fitted.summary() | coefficients_by_kind | {
                "forecasts": _forecast(waits, fitted, steps)
            }

    array_fields = ", ".join(
        f"{name} array<double>" for name in (*COEFFICIENTS, "forecasts")
    )
    result_schema = f"n_obs bigint, naive_mse double, sigma2 double, {array_fields}"
    return _apply_per_candidate(
        panel, candidates, n_series, grid, fit_candidate, result_schema
    )


def backtest_candidates(
    panel: DataFrame,
    candidates: Sequence[Orders],
    n_series: int,
    train_share: float = TRAIN_SHARE,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """Backtest each candidate on a chronological train/test split of each series.

    Each test day is forecast from all waits through the previous day, without refitting. Returns
    one row per slot with its ``actual``, ``prediction`` and ``standard_error``. Candidates with no
    training data left after differencing produce no rows.
    """
    if not 0 < train_share < 1:
        raise ValueError("the share of days to fit on must lie between 0 and 1")

    def backtest_candidate(waits: np.ndarray, orders: Orders) -> Iterator[Record]:
        days = waits.reshape(-1, grid.slots)
        train, test = np.split(days, [int(len(days) * train_share)])
        if train.size > sum(orders.differences):
            fit = _fit(train.ravel(), orders)
            yield {
                "actual": test.ravel(),
                "prediction": _rolling_forecasts(waits, fit, *test.shape).ravel(),
                "standard_errors": _forecast_standard_errors(fit, grid.slots),
            }

    result_schema = (
        "actual array<double>, prediction array<double>, standard_errors array<double>"
    )
    series = _apply_per_candidate(
        panel, candidates, n_series, grid, backtest_candidate, result_schema
    )
    n_days = (size("actual") / grid.slots).cast("int")
    slots = series.withColumn("first_date", date_sub("last_date", n_days - 1)).select(
        grid.entity,
        "orders",
        "first_date",
        "standard_errors",
        posexplode(arrays_zip("actual", "prediction")).alias("place", "pair"),
    )
    day_offset = (col("place") / grid.slots).cast("int")
    slot = col("place") % grid.slots
    ts = at_minute(date_add("first_date", day_offset), slot_minute(slot, grid)).alias(
        "ts"
    )
    standard_error = col("standard_errors")[slot].alias("standard_error")
    return slots.select(grid.entity, "orders", ts, "pair.*", standard_error)


def flag_best_fit(
    fits: DataFrame, candidates: Sequence[Orders], grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Add ``is_best`` for each entity's lowest AIC per observation. Candidate order breaks ties."""
    n_coefficients = sum(map(size, COEFFICIENTS))
    criterion = col("sigma2") * exp(2 * n_coefficients / col("n_obs"))
    candidate_position = array_position(lit(list(map(str, candidates))), col("orders"))
    rank_window = Window.partitionBy(grid.entity).orderBy(criterion, candidate_position)
    return fits.withColumn("is_best", row_number().over(rank_window) == 1)


def explode_forecasts(fitted: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Explode ``fit_with_forecasts`` into one row per ``step``, with timestamps and ``forecast``."""
    exploded = fitted.select("*", posexplode("forecasts").alias("place", "forecast"))
    timestamped = with_step_times(exploded.withColumn("step", col("place") + 1), grid)
    return timestamped.drop("forecasts", "place")


def forecast_sarima(
    panel: DataFrame,
    steps: int = FORECAST_STEPS,
    orders: Orders = DEFAULT_ORDERS,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """Return each series' mean forecast for the next ``steps`` slots, with its coefficients."""
    return explode_forecasts(
        fit_with_forecasts(panel, steps, orders, grid), grid
    ).select(grid.entity, "step", "ts", "open_ts", *orders.names, "forecast")


def with_prediction_interval(
    df: DataFrame, mean_col: str, level: float = LEVEL
) -> DataFrame:
    """Add Gaussian ``lower`` and ``upper`` bounds around ``mean_col`` using ``standard_error``."""
    if not 0 < level < 1:
        raise ValueError("the level of an interval must lie between 0 and 1")
    margin = NormalDist().inv_cdf((1 + level) / 2) * col("standard_error")
    return df.withColumns(
        {"lower": col(mean_col) - margin, "upper": col(mean_col) + margin}
    )


def forecast_intervals(
    panel: DataFrame,
    steps: int = FORECAST_STEPS,
    orders: Orders = DEFAULT_ORDERS,
    level: float = LEVEL,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """Forecast each series with standard errors and prediction intervals, without clipping at 0."""

    def compute_forecasts(waits: np.ndarray, fit: _Candidate) -> Record:
        return {
            "forecasts": _forecast(waits, fit, steps),
            "spreads": _forecast_standard_errors(fit, steps),
        }

    extra_fields = ["forecasts array<double>", "spreads array<double>"]
    forecasts = explode_forecasts(
        _fit_per_series(panel, orders, grid, compute_forecasts, extra_fields), grid
    ).select(
        grid.entity,
        "step",
        "ts",
        "open_ts",
        "forecast",
        col("spreads")[col("step") - 1].alias("standard_error"),
    )
    return with_prediction_interval(forecasts, "forecast", level)


def score_holdout(
    panel: DataFrame,
    days: int = 2,
    orders: Orders = DEFAULT_ORDERS,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """Score SARIMA and the seasonal naive baseline on a holdout of the last ``days`` days."""
    train_panel = panel.filter(
        col("date") <= date_sub(lit(get_date_range(panel)[1]).cast("date"), days)
    )
    steps = days * grid.slots
    forecasts_by_model = {
        "sarima": forecast_sarima(train_panel, steps, orders, grid).withColumn(
            "ts", col("open_ts")
        ),
        "seasonal_naive": seasonal_naive(train_panel, steps, grid),
    }
    prediction = col("forecast").alias("prediction")
    sarima_df, naive_df = (
        df.select(grid.entity, lit(name).alias("model"), "ts", prediction)
        for name, df in forecasts_by_model.items()
    )
    forecasts = sarima_df.union(naive_df).withColumn(
        "date", to_calendar_date(col("ts"))
    )
    return compute_scorecard(
        join_actuals(forecasts, panel, grid), [grid.entity, "model"]
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _compute_diagnostics(_: np.ndarray, fit: _Candidate) -> Record:
    """Compute standard errors and residual tests. Undefined statistics are left null."""
    n, jacobian = len(fit.z), fit.jacobian()
    hessian = jacobian @ jacobian.T
    centred = fit.residuals - fit.residuals.mean()
    subset_size = max(1, round(n / 3))
    with np.errstate(all="ignore"):
        standardized = centred / centred.std()
        skew = np.mean(standardized**3)
        kurtosis = np.mean(standardized**4)
        ljung_box = (
            n * (n + 2) * (standardized[1:] @ standardized[:-1] / n) ** 2 / (n - 1)
        )
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        variance_ratio = np.sum(fit.residuals[-subset_size:] ** 2) / np.sum(
            fit.residuals[:subset_size] ** 2
        )
        diagnostics = {
            "ljung_box": ljung_box,
            "ljung_box_p": _two_sided_p_value(np.sqrt(ljung_box)),
            "jarque_bera": jarque_bera,
            "jarque_bera_p": np.exp(-jarque_bera / 2),
            "heteroskedasticity": variance_ratio,
            "heteroskedasticity_p": _two_sided_p_value(
                np.log(variance_ratio) * np.sqrt(subset_size) / 2
            ),
            "skew": skew,
            "kurtosis": kurtosis,
        }
        names = fit.orders.names
        is_finite = np.isfinite(hessian).all()
        if names and is_finite and np.linalg.matrix_rank(hessian) == len(names):
            std_errors = np.sqrt(fit.sigma2 * np.linalg.inv(hessian).diagonal())
            for name, value, std_error in zip(
                names, fit.coefficients, std_errors, strict=True
            ):
                diagnostics |= {
                    f"{name}_se": std_error,
                    f"{name}_p": _two_sided_p_value(value / std_error),
                }
    return {name: value for name, value in diagnostics.items() if np.isfinite(value)}


def sarima_statistics(
    panel: DataFrame, orders: Orders = DEFAULT_ORDERS, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Return the ``fit_sarima`` output with in-sample diagnostics.

    The log-likelihood is Gaussian and conditional on zero presample values. The information
    criteria count the coefficients and the variance as parameters. Ljung-Box tests residual
    autocorrelation at lag 1, Jarque-Bera tests normality, and ``heteroskedasticity`` is the ratio
    of the residual sums of squares in the last and first thirds. All p-values are asymptotic.
    """
    tests = ("ljung_box", "jarque_bera", "heteroskedasticity")
    names = [
        *(f"{name}_{suffix}" for name in orders.names for suffix in ("se", "p")),
        *(name for test in tests for name in (test, f"{test}_p")),
        "skew",
        "kurtosis",
    ]
    extra_fields = [f"{name} double" for name in names]
    n = col("n_obs")
    n_params = len(orders.names) + 1
    log_likelihood = -n / 2 * (log(2 * math.pi * col("sigma2")) + 1)
    criteria = {
        "log_likelihood": log_likelihood,
        "aic": 2 * n_params - 2 * log_likelihood,
        "bic": n_params * log(n) - 2 * log_likelihood,
        "hqic": 2 * n_params * log(log(n)) - 2 * log_likelihood,
    }
    fitted = _fit_per_series(panel, orders, grid, _compute_diagnostics, extra_fields)
    return fitted.drop("last_date").withColumns(criteria)
