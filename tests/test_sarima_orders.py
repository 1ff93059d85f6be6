"""Tests that compare SARIMA of arbitrary orders against a term-by-term reference implementation."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from slotcast.models import sarima
from slotcast.models.sarima import COEFFICIENTS, Orders
from slotcast.plans.seasonal import CANDIDATES, choose_orders
from slotcast.queries import forecasting, forecasting_sql, panel_sql
from tests.awkward_park import LOOP, OWL
from tests.comparing import run_sql
from tests.test_sarima import TWELVE_SLOT_GRID


def run_reference_sarima(
    waits: list, orders: Orders, polynomials, shocks=()
) -> tuple[list, list, list]:
    """Return the differenced series, residuals and future values generated by the given shocks."""
    ar, ma, seasonal_ar, seasonal_ma = (
        list(map(float, coefs)) for coefs in polynomials
    )

    def expand_lag_terms(
        nonseasonal: list, seasonal: list, sign: int
    ) -> list[tuple[int, float]]:
        nonseasonal, seasonal = (
            [(0, 1), *enumerate((sign * c for c in coefs), 1)]
            for coefs in (nonseasonal, seasonal)
        )
        return [
            (i + j * orders.season, a * b)
            for (i, a), (j, b) in product(nonseasonal, seasonal)
        ][1:]

    ar_terms = expand_lag_terms(ar, seasonal_ar, -1)
    ma_terms = expand_lag_terms(ma, seasonal_ma, 1)
    lags = [1] * orders.d + [orders.season] * orders.seasonal_d
    levels = [list(waits)]
    for lag in lags:
        levels.append(
            [current - lagged for current, lagged in zip(levels[-1][lag:], levels[-1])]
        )
    z, e, n_obs = levels[-1], [], len(levels[-1])

    def predict(t: int) -> float:
        ma_component = sum(
            [weight * e[t - lag] for lag, weight in ma_terms if lag <= t]
        )
        return ma_component - sum(
            [weight * z[t - lag] for lag, weight in ar_terms if lag <= t]
        )

    for t in range(n_obs):
        e.append(z[t] - predict(t))
    for shock in shocks:
        z.append(predict(len(z)) + shock)
        e.append(shock)
        for depth in reversed(range(len(lags))):
            levels[depth].append(levels[depth][-lags[depth]] + levels[depth + 1][-1])
    return z[:n_obs], e[:n_obs], levels[0][len(waits) :]


def create_panel_df(spark, series: list[float], slots_per_day: int):
    daily_waits = enumerate(np.reshape(series, (-1, slots_per_day)).tolist())
    rows = [
        ("A", date(2020, 1, 1) + timedelta(days=offset), waits)
        for offset, waits in daily_waits
    ]
    return spark.createDataFrame(rows, "ride string, date date, wait array<double>")


@pytest.mark.parametrize(
    ("text", "planted"),
    [
        ("(2,0,1)(2,1,0,12)", ([0.5, -0.3], [0.4], [0.3, -0.2], [])),
        ("(0,1,2)(0,1,2,12)", ([], [-0.5, 0.3], [], [-0.4, 0.2])),
        ("(3,2,0)(0,0,1,2)", ([0.3, -0.2, 0.4], [], [], [0.6])),
        ("(0,0,3)(0,0,0,1)", ([], [0.9, 0.5, -0.1], [], [])),
    ],
)
def test_fit_recovers_true_coefficients_and_forecast_matches_reference(text, planted):
    orders = Orders.parse(text)
    shocks = np.random.default_rng(1).normal(size=12_000)
    initial_values = [0.0] * sum(orders.differences)
    series = (
        initial_values
        + run_reference_sarima(initial_values, orders, planted, shocks)[2]
    )
    fit = sarima._fit(np.array(series), orders)
    np.testing.assert_allclose(fit.coefficients, np.concatenate(planted), atol=0.04)
    _, residuals, forecast = run_reference_sarima(
        series, orders, orders.split(fit.coefficients), [0] * 40
    )
    np.testing.assert_allclose(fit.residuals, residuals, atol=1e-8)
    np.testing.assert_allclose(
        sarima._forecast(np.array(series), fit, 40), forecast, atol=1e-8
    )


def test_statistics_include_every_coefficient_for_given_orders(spark):
    panel = create_panel_df(
        spark, np.random.default_rng(2).normal(size=600).tolist(), 12
    )
    for text, names in (
        ("(2,0,0)(0,0,1,12)", "ar ar_2 seasonal_ma"),
        ("(0,1,0)(0,0,0,1)", ""),
    ):
        fit = (
            sarima.sarima_statistics(panel, Orders.parse(text), TWELVE_SLOT_GRID)
            .first()
            .asDict()
        )
        assert [
            name[:-3] for name in fit if name.endswith("_se") and fit[name]
        ] == names.split()
        assert fit["aic"] == 2 * (len(names.split()) + 1) - 2 * fit["log_likelihood"]


def test_each_candidate_converges_and_best_is_flagged(spark, awkward_tables):
    fits = forecasting.choose_sarima_orders(spark, awkward_tables).toPandas()
    sql = (
        f"SELECT wait FROM ({panel_sql.DENSE_PANEL}) WHERE ride = '{LOOP}' ORDER BY ts"
    )
    waits = run_sql(awkward_tables, sql)["wait"].to_pylist()
    criteria = {}
    for _, row in fits[fits.ride == LOOP].iterrows():
        orders = Orders.parse(row.orders)
        coefficients = list(row[list(COEFFICIENTS)])
        assert tuple(map(len, coefficients)) == orders.degrees
        z, residuals, forecast = run_reference_sarima(
            waits, orders, coefficients, [0] * 288
        )
        mean_squares = np.mean(np.square(z)), np.mean(np.square(residuals))
        assert (row.n_obs, row.naive_mse, row.sigma2) == pytest.approx(
            (len(z), *mean_squares)
        )
        np.testing.assert_allclose(row.forecast, forecast, atol=1e-7)
        for delta, direction in product((0.01, -0.01), np.eye(sum(orders.degrees))):
            perturbed = orders.split(np.concatenate(coefficients) + delta * direction)
            assert (
                np.mean(np.square(run_reference_sarima(waits, orders, perturbed)[1]))
                > 0.999 * row.sigma2
            )
        criteria[row.orders] = row.sigma2 * np.exp(2 * sum(orders.degrees) / len(z))

    best = fits[fits.is_best].set_index("ride").orders
    assert len(fits) == 4 * 4 and len(best) == 4
    assert (best[LOOP], best[OWL]) == (min(criteria, key=criteria.get), CANDIDATES[0])
    expected_naive = run_sql(
        awkward_tables, forecasting_sql.SEASONAL_NAIVE_FORECAST
    ).sort_by("step")
    actual_naive = (
        fits[fits.orders == "(0,0,0)(0,1,0,143)"].set_index("ride").forecast.map(list)
    )
    assert (
        actual_naive.to_dict()
        == expected_naive.to_pandas().groupby("ride").forecast.agg(list).to_dict()
    )


def test_results_are_stored_by_orders_when_history_is_sufficient(spark, store):
    panel = create_panel_df(
        spark, np.random.default_rng(3).normal(size=143).tolist(), 143
    )
    choose_orders(store, panel, ["(1,0,0)(0,0,0,1)"], steps=2)
    candidates = [
        "(0,0,0)(0,1,0,143)",
        "(2, 0, 2) (1, 1, 1, 142)",
        "(2,0,2)(1,1,1,142)",
    ]
    [row] = choose_orders(store, panel, candidates, steps=3).collect()
    assert (row.orders, row.n_obs, row.is_best) == (candidates[2], 1, True)
    row_counts = (
        spark.read.parquet(f"{store.root}/sarima_orders/forecasts")
        .groupBy("orders")
        .count()
    )
    assert dict(row_counts.collect()) == {"(1,0,0)(0,0,0,1)": 2, candidates[2]: 3}


@pytest.mark.parametrize(
    "text", ["", "(1,0,1)", "(1,0,-1)(0,0,0,1)", "(1,0,1)(1,1,1,0)"]
)
def test_parse_rejects_malformed_orders(text):
    with pytest.raises(ValueError):
        Orders.parse(text)
