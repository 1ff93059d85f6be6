"""Fit and store seasonal ARIMA models and forecasts, by season length or by candidate orders."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    avg,
    col,
    lit,
    row_number,
)

from slotcast.functions.metrics import error_metrics
from slotcast.models import sarima
from slotcast.models.sarima import Orders
from slotcast.operators.panel import to_days
from slotcast.runtime import materialize, run_concurrently
from slotcast.settings import FORECAST_STEPS
from slotcast.sources.warehouse import Warehouse

# The default model, two models with daily seasonality, and a seasonal naive baseline.
CANDIDATES = (
    "(1,0,1)(1,1,1,144)",
    "(2,0,1)(2,1,0,143)",
    "(0,1,2)(0,1,1,143)",
    "(0,0,0)(0,1,0,143)",
)

_FIT = ("n_obs", "naive_mse", *sarima.COEFFICIENTS, "sigma2")


def load_stored_series(store: Warehouse) -> DataFrame:
    """Load the waits from the stored feature table as one row per ride and day."""
    return to_days(store.read_features())


def forecast_from_store(
    store: Warehouse,
    season: int = sarima.SEASON,
    steps: int = FORECAST_STEPS,
    series: DataFrame | None = None,
) -> DataFrame:
    """Fit each ride's stored wait series and forecast ``steps`` ahead; save and return both.

    Nights and missing dates are skipped, so a season of 143 slots is one day. Rides with at most
    ``season`` rows are not fitted. Only previous results for the same season are overwritten.
    To share input across seasons, pass a materialized ``load_stored_series`` result as ``series``.
    """
    series = load_stored_series(store) if series is None else series
    fitted = sarima.fit_with_forecasts(series, steps, Orders(season=season))
    saved_fits = store.save(f"sarima/fits/season={season}", fitted)
    columns = ["step", "ts", "open_ts", *_FIT, "forecast"]
    forecasts = sarima.explode_forecasts(saved_fits).select("ride", *columns)
    saved_forecasts = store.save(f"sarima/forecasts/season={season}", forecasts)
    return saved_forecasts.select("ride", lit(season).alias("season"), *columns)


def _parse_candidate_orders(candidates: Sequence[str]) -> list[Orders]:
    if not candidates:
        raise ValueError("name at least one set of orders")
    return list(dict.fromkeys(map(Orders.parse, candidates)))


def choose_orders(
    store: Warehouse,
    panel: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Fit and forecast each ride of a dense panel with every candidate, and flag its best fit.

    Fits and forecasts are partitioned by orders, and only the candidates' partitions are
    overwritten. A ride gets no row for a candidate whose differencing leaves no observations.
    """
    candidate_orders = _parse_candidate_orders(candidates)
    panel = materialize(panel)
    [n_rides] = panel.agg(approx_count_distinct("ride")).first()
    fitted = materialize(sarima.fit_candidates(panel, candidate_orders, n_rides, steps))

    def save_candidate(orders: Orders) -> DataFrame:
        candidate_fits = fitted.filter(col("orders") == str(orders)).drop("orders")
        saved_fits = store.save(f"sarima_orders/fits/orders={orders}", candidate_fits)
        forecasts = sarima.explode_forecasts(saved_fits).select(
            "ride", "step", "ts", "open_ts", "forecast"
        )
        store.save(f"sarima_orders/forecasts/orders={orders}", forecasts)
        return saved_fits.withColumn("orders", lit(str(orders)))

    fit_dfs = run_concurrently(
        store.spark, *(partial(save_candidate, orders) for orders in candidate_orders)
    )
    flagged_fits = sarima.flag_best_fit(
        reduce(DataFrame.union, fit_dfs), candidate_orders
    )
    store.save(
        "sarima_orders/best", flagged_fits.filter("is_best").select("ride", "orders")
    )
    return flagged_fits.select(
        "ride", "orders", *_FIT, "is_best", col("forecasts").alias("forecast")
    )


def backtest_orders(
    store: Warehouse,
    panel: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    level: float = sarima.LEVEL,
) -> DataFrame:
    """Backtest candidate orders with day-ahead forecasts on the last 20% of each ride's days.

    ``choose_orders`` uses in-sample, one-step-ahead error, a poor proxy for day-ahead accuracy.
    Here ``is_best`` flags the lowest ``mae``, with ties going to the first candidate listed.
    ``coverage`` is the fraction of actual waits inside the prediction intervals at ``level``, and
    ``mean_width`` is the average interval width.
    """
    candidate_orders = _parse_candidate_orders(candidates)
    panel = materialize(panel)
    [n_rides] = panel.agg(approx_count_distinct("ride")).first()
    predictions = sarima.backtest_candidates(panel, candidate_orders, n_rides)
    lower, upper = col("lower"), col("upper")
    scores = (
        sarima.with_prediction_interval(predictions, "prediction", level)
        .groupBy("ride", "orders")
        .agg(
            *error_metrics("n", "mae", "rmse", "bias"),
            avg(col("actual").between(lower, upper).cast("double")).alias("coverage"),
            avg(upper - lower).alias("mean_width"),
        )
    )
    candidate_position = array_position(
        lit(list(map(str, candidate_orders))), col("orders")
    )
    is_best = (
        row_number().over(Window.partitionBy("ride").orderBy("mae", candidate_position))
        == 1
    )
    return store.save_scorecard(
        "sarima_backtest", scores.withColumn("is_best", is_best)
    )
