"""Queries that evaluate forecasts and thresholds against observed waits."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import features, panel, scorecards, watch_list
from slotcast.plans import publishing
from slotcast.queries.dataset import Dataset

BY_MODEL = ("ride", "model")


def _load_forecast_pairs(dataset: Dataset) -> DataFrame:
    """Join the latest forecasts to their actuals, resampling only the forecast date range."""
    date_range = panel.get_date_range(
        scorecards.normalize_forecasts(dataset.table("issued_forecasts"))
    )
    actuals = panel.resample(dataset.readings(), within=date_range)
    return scorecards.join_actuals(dataset.forecasts(), actuals)


def publish_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the latest prediction per ride, model and slot, partitioned by date."""
    dataset = Dataset(spark, data_dir)
    publishing.publish_forecasts(dataset.store, dataset.table("issued_forecasts"))
    return dataset.store.forecasts.read()


def pair_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current prediction with its actual wait, which is null until observed."""
    return _load_forecast_pairs(Dataset(spark, data_dir)).select(
        *BY_MODEL, "ts", "prediction", "actual", "error"
    )


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the error and accuracy metrics per ride and model."""
    dataset = Dataset(spark, data_dir)
    scores = scorecards.compute_scorecard(
        _load_forecast_pairs(dataset), BY_MODEL, "mape_standard"
    )
    return dataset.store.save_scorecard("forecasts", scores, per_ride=True)


def slot_averaged_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the time-of-day metrics, averaged per ride and model."""
    dataset = Dataset(spark, data_dir)
    scores = scorecards.compute_slot_averaged_scorecard(
        _load_forecast_pairs(dataset), BY_MODEL
    )
    return dataset.store.save_scorecard("forecasts_by_slot", scores)


def preferred_model_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's most accurate model and its margin over the runner-up."""
    scores = scorecards.compute_scorecard(
        _load_forecast_pairs(Dataset(spark, data_dir)), BY_MODEL
    )
    return scorecards.select_best_models(scores)


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted waits for each ride's daily chart."""
    return scorecards.build_comparison_series(
        _load_forecast_pairs(Dataset(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute error, by hour of day."""
    return scorecards.error_quantiles(_load_forecast_pairs(Dataset(spark, data_dir)))


def latest_day_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lag (one day, one week, four weeks) and weekly mean baselines on the latest day."""
    dataset = Dataset(spark, data_dir)
    return scorecards.score_baselines(
        features.build_latest_feature_rows(dataset.readings(), dataset.weather())
    )


def rides_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three watched rides with the shortest predicted waits per park, model and slot."""
    dataset = Dataset(spark, data_dir)
    return watch_list.rank_rides_by_wait(dataset.forecasts(), dataset.watched_pages())


def replay_thresholds_on_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each watched ride's threshold would have raised an alert, by hour of day."""
    dataset = Dataset(spark, data_dir)
    return watch_list.backtest_thresholds(dataset.readings(), dataset.watched_pages())
