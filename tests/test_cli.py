"""End-to-end CLI tests, from CSV ingestion to forecasting."""

from datetime import date

import pytest

from slotcast.cli import main
from slotcast.queries import evaluation, forecasting, live_sql
from slotcast.sources.inputs import table_path
from slotcast.streaming.monitor import Monitor
from slotcast.streaming.views import DailySummary
from tests.awkward_park import days
from tests.comparing import assert_rows_equal, run_sql


def test_pipeline_runs_from_csv_to_forecast(spark, store, tmp_path, awkward_tables):
    dates = days(date(2025, 1, 1), date(2025, 2, 10))
    readings = [f"{day} 10:01,Alpha: Loop,{5 * day.isoweekday()}" for day in dates]
    weather = [f"40,{day:%d/%m/%Y},50" for day in dates]
    for name, lines in (("old", readings[:-1]), ("new", readings[-1:])):
        (tmp_path / name).mkdir()
        text = "\n".join(["Date/Time,Ride,Wait Time", *lines])
        (tmp_path / name / "download.csv").write_text(text)
    (tmp_path / "city weather.csv").write_text(
        "\n".join(["Avg Temp,Date,Max Temp", *weather])
    )

    def run_cli(command: str, *args: object) -> None:
        main([command, "--store", store.root, *map(str, args)])

    run_cli(
        "features",
        "--readings",
        tmp_path / "old",
        "--weather",
        tmp_path / "city weather.csv",
    )
    run_cli(
        "refresh",
        "--readings",
        tmp_path / "new",
        "--weather",
        tmp_path / "city weather.csv",
    )
    run_cli("import-models", "--saves", f"{awkward_tables}/ride_models.parquet")
    run_cli("predict", "--models", "imported", "--day", "2025-02-11", "--max-temp", 55)

    [row_10am] = store.predictions.read().filter("minute_of_day = 600").collect()
    assert (row_10am.max_temp, row_10am.lag_1d, row_10am.lag_28d, row_10am.avg_7d) == (
        55,
        5,
        10,
        20,
    )
    assert row_10am.prediction is not None and row_10am.actual is None

    run_cli(
        "export-day",
        "--models",
        "imported",
        "--day",
        "2025-02-10",
        "--output",
        tmp_path / "out",
    )
    assert len(list((tmp_path / "out").glob("*_20250210.csv/_SUCCESS"))) == 2
    run_cli("sarima", "--season", 143, "--steps", 3)
    assert store.load("sarima/forecasts/season=143").count() == 3
    run_cli("sarima-orders", "--orders", "(0,0,0)(0,1,0,143)", "(0,0,0)(0,1,0,1001)")
    assert store.load("sarima_orders/best").collect() == [
        ("Alpha: Loop", "(0,0,0)(0,1,0,1001)")
    ]
    run_cli("study", "--trials", 2, "--epochs", 1, "--train-days", 33)
    assert store.trials.read().count() == 2
    run_cli("train-forest", "--max-depth", 1, "--min-leaf", 1, "--train-days", 33)
    run_cli("predict", "--models", "forest", "--day", "2025-02-10")
    assert (
        spark.read.parquet(f"{store.root}/pooled_forest_predictions").dropna().count()
        == 143
    )
    run_cli(
        "compare", "--features", "lag_7d", "--max-depth", 2, "--before", "2025-02-10"
    )
    run_cli("predict", "--models", "preferred", "--day", "2025-02-10")
    [chart] = (
        spark.read.parquet(f"{store.root}/charts")
        .filter("date = '2025-02-10'")
        .collect()
    )
    assert chart.predictions == pytest.approx(chart.actuals, abs=1e-9)


def test_jobs_on_persistent_store_match_queries(spark, store, tmp_path, awkward_tables):
    def run_cli(command: str, *args: str, **tables: str) -> None:
        path_args = [
            f"--{flag}={table_path(awkward_tables, name)}"
            for flag, name in tables.items()
        ]
        main([command, "--store", store.root, *args, *path_args])

    def read_scorecard(name: str, reference_df):
        return spark.read.csv(
            f"{store.root}/scorecards/{name}/all_rides",
            reference_df.schema,
            header=True,
            escape='"',
        )

    run_cli("features", readings="wait_readings", weather="daily_weather")
    run_cli("import-models", saves="ride_models")
    run_cli("publish", issued="issued_forecasts")

    run_cli("score")
    scores_df = evaluation.forecast_scorecard(spark, awkward_tables)
    assert_rows_equal(read_scorecard("forecasts", scores_df), scores_df.toArrow())

    run_cli("backtest", "--models=imported", bulletins="weather_forecasts")
    backtest_df = forecasting.rolling_day_ahead_backtest(spark, awkward_tables)
    assert_rows_equal(read_scorecard("backtest", backtest_df), backtest_df.toArrow())

    run_cli(
        "predict-ahead", "--models=imported", "--days=1", bulletins="weather_forecasts"
    )
    forecast_df = store.load("days_ahead").drop("days_ahead")
    next_day_df = forecasting.forecast_next_day(spark, awkward_tables)
    assert_rows_equal(forecast_df, next_day_df.select(forecast_df.columns).toArrow())

    live_tables = {"snapshots": "page_snapshots", "watch-list": "watch_list"}
    run_cli(
        "monitor",
        "--more-to-come",
        "--close-by-clock",
        f"--day-files={tmp_path}/days",
        **live_tables,
    )
    assert (tmp_path / "days" / "wait_time_2025-04-22.csv").is_file()
    outbox_df = Monitor(spark, f"{store.root}/monitor").outbox()
    assert_rows_equal(outbox_df, run_sql(awkward_tables, live_sql.MONITOR_LIVE_WAITS))

    run_cli("live-views", **live_tables)
    summary_df = DailySummary(spark, f"{store.root}/live_views").read()
    assert_rows_equal(
        summary_df, run_sql(awkward_tables, live_sql.STREAM_DAILY_RIDE_SUMMARY)
    )


def test_rejects_table_missing_required_columns(store, awkward_tables):
    with pytest.raises(ValueError, match="lacks the columns"):
        main(
            [
                "publish",
                "--store",
                store.root,
                "--issued",
                f"{awkward_tables}/watch_list.parquet",
            ]
        )
