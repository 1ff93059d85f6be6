"""Test empty input handling in jobs that compute input statistics up front."""

from functools import partial

import pytest

from slotcast.queries import evaluation, forecasting, ingest, live, panel, training
from slotcast.settings import SearchBudget
from slotcast.sources.inputs import SCHEMAS
from tests.awkward_park import write_rows


@pytest.mark.parametrize(
    "query",
    [
        ingest.order_ride_readings,
        panel.refresh_feature_table,
        training.split_by_fraction,
        training.fit_pooled_ridge,
        partial(
            forecasting.predict_with_pooled_network,
            budget=SearchBudget(trials=2, epochs=1),
        ),
        training.train_on_chosen_features,
        training.run_full_tuning_study,
        training.run_halving_study,
        training.train_pooled_forest,
        forecasting.choose_sarima_orders,
        forecasting.backtest_sarima_orders,
        forecasting.sarima_forecast_intervals,
        forecasting.export_day_forecast_csv,
        forecasting.forecast_week_ahead,
        forecasting.readings_to_forecast_workflow,
        evaluation.forecast_scorecard,
        evaluation.latest_day_baselines,
        live.monitor_live_waits,
        live.close_monitored_days,
        live.fill_panel_from_live_archive,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for table in SCHEMAS:
        write_rows(tmp_path / f"{table}.parquet", table, [])
    assert query(spark, str(tmp_path)).collect() == []
