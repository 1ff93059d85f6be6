"""Tests that compare day-ahead backtests and prediction intervals against the reference SARIMA."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slotcast.cli import main
from slotcast.models import sarima
from slotcast.models.sarima import Orders
from slotcast.plans.seasonal import CANDIDATES, backtest_orders
from slotcast.queries import forecasting, forecasting_sql
from tests.awkward_park import OWL
from tests.comparing import assert_rows_equal, run_sql
from tests.test_sarima import TWELVE_SLOT_GRID
from tests.test_sarima_orders import create_panel_df, run_reference_sarima

SEASONAL_NAIVE_ORDERS = "(0,0,0)(0,1,0,143)"
TRUE_COEFFICIENTS = {
    "(2,0,1)(2,1,0,12)": ([0.5, -0.3], [0.4], [0.3, -0.2], []),
    "(1,1,1)(1,1,1,5)": ([0.3], [0.4], [0.2], [-0.5]),
    "(0,0,3)(0,0,0,1)": ([], [0.9, 0.5, -0.1], [], []),
}


def simulate_series(text: str, n_days: int) -> list[float]:
    orders = Orders.parse(text)
    initial_values = [0.0] * sum(orders.differences)
    shocks = np.random.default_rng(4).normal(
        scale=2, size=n_days * 12 - len(initial_values)
    )
    return (
        initial_values
        + run_reference_sarima(
            initial_values, orders, TRUE_COEFFICIENTS[text], shocks.tolist()
        )[2]
    )


@pytest.mark.parametrize("text", TRUE_COEFFICIENTS)
def test_backtest_forecasts_each_day_without_lookahead(spark, text):
    orders = Orders.parse(text)
    series = simulate_series(text, 40)
    backtest_df = sarima.backtest_candidates(
        create_panel_df(spark, series, 12), [orders], 1, grid=TWELVE_SLOT_GRID
    )
    result = backtest_df.toPandas().sort_values("ts")
    coefficients = orders.split(
        sarima._fit(np.array(series[: 32 * 12]), orders).coefficients
    )
    expected = [
        run_reference_sarima(series[: day * 12], orders, coefficients, [0] * 12)[2]
        for day in range(32, 40)
    ]
    np.testing.assert_allclose(result.prediction, np.ravel(expected), atol=1e-7)
    assert result.actual.tolist() == series[32 * 12 :] and result.ts.is_unique
    assert [str(ts.date()) for ts in result.ts.iloc[[0, -1]]] == [
        "2020-02-02",
        "2020-02-09",
    ]


@pytest.mark.parametrize("text", TRUE_COEFFICIENTS)
def test_interval_width_follows_impulse_response(spark, text):
    orders = Orders.parse(text)
    series = simulate_series(text, 40)
    intervals_df = sarima.forecast_intervals(
        create_panel_df(spark, series, 12), 30, orders, 0.9, TWELVE_SLOT_GRID
    )
    result = intervals_df.toPandas().sort_values("step")
    fit = sarima._fit(np.array(series), orders)
    baseline, shocked = (
        np.array(
            run_reference_sarima(
                series, orders, orders.split(fit.coefficients), shocks
            )[2]
        )
        for shocks in ([0] * 30, [1] + [0] * 29)
    )
    half_width = 1.6448536269514722 * np.sqrt(
        fit.sigma2 * np.cumsum((shocked - baseline) ** 2)
    )
    expected = np.column_stack([baseline - half_width, baseline, baseline + half_width])
    np.testing.assert_allclose(
        result[["lower", "forecast", "upper"]], expected, atol=1e-6
    )


@pytest.mark.parametrize("text", TRUE_COEFFICIENTS)
def test_intervals_achieve_nominal_coverage_with_true_orders(spark, text):
    panel = create_panel_df(spark, simulate_series(text, 1500), 12)
    backtest_df = sarima.backtest_candidates(
        panel, [Orders.parse(text)], 1, 0.4, TWELVE_SLOT_GRID
    )
    result = sarima.with_prediction_interval(backtest_df, "prediction", 0.9).toPandas()
    assert result.actual.between(result.lower, result.upper).mean() == pytest.approx(
        0.9, abs=0.025
    )


def test_seasonal_naive_scores_match_sql_and_best_candidate_is_flagged(
    spark, awkward_tables
):
    scores_df = forecasting.backtest_sarima_orders(spark, awkward_tables)
    naive_df = scores_df.where(col("orders") == SEASONAL_NAIVE_ORDERS).drop(
        "orders", "is_best"
    )
    assert_rows_equal(
        naive_df, run_sql(awkward_tables, forecasting_sql.SEASONAL_NAIVE_BACKTEST)
    )
    scores = scores_df.toPandas()
    best = scores[scores.is_best].set_index("ride")
    assert len(scores) == 4 * 4 and best.orders[OWL] == CANDIDATES[0]
    assert best.mae.to_dict() == scores.groupby("ride").mae.min().to_dict()


def test_cli_skips_orders_with_insufficient_history(spark, store):
    panel = create_panel_df(spark, [5.0] * 143 + [7.0] * 143, 143)
    store.panel.overwrite(
        panel.withColumn("live_wait", lit(None).cast("array<double>"))
    )
    main(
        [
            "sarima-backtest",
            "--store",
            store.root,
            "--orders",
            SEASONAL_NAIVE_ORDERS,
            "(0,1,0)(0,0,0,1)",
        ]
    )
    path = f"{store.root}/scorecards/sarima_backtest/all_rides"
    [row] = spark.read.csv(path, header=True).collect()
    assert (row.orders, row.n, row.mae, row.coverage) == (
        "(0,1,0)(0,0,0,1)",
        "143",
        "2.0",
        "0.0",
    )
    assert backtest_orders(store, panel.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="level"):
        backtest_orders(store, panel, level=1)
