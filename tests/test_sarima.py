"""Tests that compare SARIMA fits against a row-by-row reference implementation."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from slotcast.models import sarima
from slotcast.models.sarima import Orders
from slotcast.plans.seasonal import forecast_from_store
from slotcast.queries import forecasting, panel_sql, training
from slotcast.settings import SlotGrid
from tests.awkward_park import LOOP, OWL
from tests.comparing import run_sql

TRUE_COEFFICIENTS = (0.6, 0.3, -0.2, -0.5)
TWELVE_SLOT_GRID = SlotGrid(first_minute=600, last_minute=655)
DAILY_ORDERS = Orders(season=12)


def predict_one_step(z: list, e: list, coefficients, season: int) -> float:
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    ar_component = (
        ar * z[-1] + seasonal_ar * z[-season] - ar * seasonal_ar * z[-season - 1]
    )
    return (
        ar_component
        + ma * e[-1]
        + seasonal_ma * e[-season]
        + ma * seasonal_ma * e[-season - 1]
    )


def run_reference_sarima(
    waits: list, coefficients, season: int, shocks=()
) -> tuple[list, list]:
    """Return the in-sample residuals and the future values generated by the given shocks."""
    z = [0.0] * (season + 1)
    e = [0.0] * (season + 1)
    level = list(waits)
    for current, lagged in zip(waits[season:], waits, strict=False):
        e.append(current - lagged - predict_one_step(z, e, coefficients, season))
        z.append(current - lagged)
    residuals = e[season + 1 :]
    for shock in shocks:
        z.append(predict_one_step(z, e, coefficients, season) + shock)
        e.append(shock)
        level.append(level[-season] + z[-1])
    return residuals, level[len(waits) :]


def get_coefficients(row) -> list[float]:
    return [float(row[name]) for name in sarima.COEFFICIENTS]


@pytest.fixture(scope="module")
def loop_waits(awkward_tables) -> list[float]:
    sql = (
        f"SELECT wait FROM ({panel_sql.DENSE_PANEL}) WHERE ride = '{LOOP}' ORDER BY ts"
    )
    return run_sql(awkward_tables, sql)["wait"].to_pylist()


def test_fit_converges(spark, awkward_tables, loop_waits):
    fits = {
        row.ride: row
        for row in training.fit_sarima_by_ride(spark, awkward_tables).collect()
    }
    assert get_coefficients(fits[OWL]) == [0, 0, 0, 0]

    def compute_sigma2(perturbation: np.ndarray) -> float:
        perturbed = (get_coefficients(fits[LOOP]) + perturbation).tolist()
        return np.mean(np.square(run_reference_sarima(loop_waits, perturbed, 144)[0]))

    assert fits[LOOP].n_obs == len(loop_waits) - 144
    assert (
        fits[LOOP].naive_mse
        > fits[LOOP].sigma2
        == pytest.approx(compute_sigma2(np.zeros(4)))
    )
    perturbations = 0.01 * np.vstack([np.eye(4), -np.eye(4)])
    assert min(map(compute_sigma2, perturbations)) > 0.999 * fits[LOOP].sigma2


def test_forecast_matches_reference(spark, awkward_tables, loop_waits):
    forecasts = (
        forecasting.sarima_forecast(spark, awkward_tables)
        .toPandas()
        .sort_values("step")
    )
    assert forecasts[forecasts.ride == OWL].forecast.tolist() == [0] * 288
    loop_df = forecasts[forecasts.ride == LOOP].set_index("step")
    _, expected = run_reference_sarima(
        loop_waits, get_coefficients(loop_df.loc[1]), 144, [0.0] * 288
    )
    np.testing.assert_allclose(loop_df.forecast, expected, atol=1e-8)
    assert list(loop_df.ts[[1, 288]]) == [
        datetime(2025, 4, 26, 20),
        datetime(2025, 4, 27, 19, 55),
    ]
    opening_times = [datetime(2025, 4, day, 8, 5) for day in (27, 28, 29)]
    assert list(loop_df.open_ts[[1, 144, 287]]) == opening_times


def test_holdout_is_scored_without_leakage(spark):
    waits = np.random.default_rng(5).normal(20, 3, (30, 12))
    rows = [("A", date(2020, 1, day + 1), waits[day].tolist()) for day in range(30)]
    panel = spark.createDataFrame(rows, "ride string, date date, wait array<double>")
    scores_df = sarima.score_holdout(panel, 2, DAILY_ORDERS, TWELVE_SLOT_GRID)
    scores = {row.model: row for row in scores_df.collect()}
    fit = sarima.fit_sarima(
        panel.where("day(date) <= 28"), DAILY_ORDERS, TWELVE_SLOT_GRID
    ).first()
    _, forecast = run_reference_sarima(
        waits[:28].ravel().tolist(), get_coefficients(fit), 12, [0.0] * 24
    )
    assert scores["sarima"].mae == pytest.approx(
        np.abs(forecast - waits[28:].ravel()).mean()
    )
    assert scores["seasonal_naive"].mae == pytest.approx(
        np.abs(waits[27] - waits[28:]).mean()
    )
    assert scores["sarima"].n == scores["seasonal_naive"].n == 24


def test_fit_recovers_true_coefficients_within_four_standard_errors(spark):
    shocks = np.random.default_rng(3).normal(0, 2, 6000).tolist()
    series = [0.0] * 12 + run_reference_sarima(
        [0.0] * 12, TRUE_COEFFICIENTS, 12, shocks
    )[1]
    rows = [
        ("planted", date(2020, 1, 1) + timedelta(days=offset), waits)
        for offset, waits in enumerate(np.reshape(series, (-1, 12)).tolist())
    ]
    rows += [("flat", day, [5.0] * 12) for _, day, _ in rows[:3]] + [
        ("too short", *rows[1][1:])
    ]
    panel = spark.createDataFrame(
        rows[::-1], "ride string, date date, wait array<double>"
    )
    flat_fit, fit = (
        sarima.sarima_statistics(panel, DAILY_ORDERS, TWELVE_SLOT_GRID)
        .orderBy("ride")
        .collect()
    )

    assert (
        flat_fit.sigma2,
        flat_fit.log_likelihood,
        flat_fit.ar_se,
        flat_fit.ljung_box,
    ) == (0, None, None, None)
    for name, true_value in zip(sarima.COEFFICIENTS, TRUE_COEFFICIENTS, strict=True):
        assert abs(fit[name] - true_value) < 4 * fit[f"{name}_se"] < 0.1
        assert fit[f"{name}_p"] < 1e-6
    residuals = np.array(run_reference_sarima(series, get_coefficients(fit), 12)[0])
    density = np.exp(-(residuals**2) / (2 * fit.sigma2)) / np.sqrt(
        2 * np.pi * fit.sigma2
    )
    assert fit.log_likelihood == pytest.approx(np.log(density).sum())
    assert 10 - 2 * fit.log_likelihood == fit.aic < fit.hqic < fit.bic
    assert min(fit.ljung_box_p, fit.jarque_bera_p, fit.heteroskedasticity_p) > 0.01


def compute_residual_diagnostics(residuals: np.ndarray) -> dict:
    """Compute diagnostics with all coefficients set to 0, so the residuals equal the input."""
    return sarima._compute_diagnostics(
        residuals, sarima._Candidate.of(residuals, DAILY_ORDERS, np.zeros(4))
    )


@pytest.mark.parametrize(
    ("test", "spoil"),
    [
        ("ljung_box", lambda noise: noise + 0.3 * np.roll(noise, 1)),
        ("jarque_bera", lambda noise: noise + 0.15 * noise**2),
        ("heteroskedasticity", lambda noise: noise * np.linspace(1, 1.3, len(noise))),
    ],
)
def test_each_residual_diagnostic_detects_only_its_target_violation(test, spoil):
    diagnostics = compute_residual_diagnostics(
        spoil(np.random.default_rng(3).normal(size=6000))
    )
    test_names = ("ljung_box", "jarque_bera", "heteroskedasticity")
    assert [name for name in test_names if diagnostics[f"{name}_p"] < 1e-4] == [test]


def test_residual_diagnostics_match_hand_computed_values():
    diagnostics = compute_residual_diagnostics(np.array([1.0, 1, 1, 1, 1, 7]))
    skew = 20 / 5**1.5
    kurtosis = 105 / 25
    lag1_autocorr = -1 / 30
    assert (diagnostics["skew"], diagnostics["kurtosis"]) == pytest.approx(
        (skew, kurtosis)
    )
    assert diagnostics["jarque_bera"] == pytest.approx(
        skew**2 + (kurtosis - 3) ** 2 / 4
    )
    assert diagnostics["ljung_box"] == pytest.approx(6 * 8 * lag1_autocorr**2 / 5)
    assert diagnostics["heteroskedasticity"] == pytest.approx(50 / 2)


def test_fit_raises_when_iteration_limit_is_reached(monkeypatch):
    monkeypatch.setattr(sarima, "_MOST_STEPS", 1)
    shocks = np.random.default_rng(3).normal(0, 2, 600).tolist()
    with pytest.raises(ArithmeticError, match="converge"):
        sarima._fit(
            np.array(
                run_reference_sarima([0.0] * 12, TRUE_COEFFICIENTS, 12, shocks)[1]
            ),
            DAILY_ORDERS,
        )


def test_forecast_from_store_partitions_output_by_season(
    store, stored_features, expected_features
):
    store.features.overwrite(stored_features)
    forecast_from_store(store, season=144, steps=2)
    forecast_from_store(store, season=143, steps=5)
    forecasts = forecast_from_store(store, season=143).toPandas().sort_values("step")
    waits = expected_features[expected_features.ride == LOOP].wait.tolist()
    loop_df = forecasts[forecasts.ride == LOOP]
    residuals, expected = run_reference_sarima(
        waits, get_coefficients(loop_df.iloc[0]), 143, [0.0] * 288
    )
    np.testing.assert_allclose(loop_df.forecast, expected, atol=1e-8)
    np.testing.assert_allclose(loop_df.sigma2, np.mean(np.square(residuals)))
    row_counts = (
        store.spark.read.parquet(f"{store.root}/sarima/forecasts")
        .groupBy("season")
        .count()
    )
    assert dict(row_counts.collect()) == {143: 4 * 288, 144: 4 * 2}
