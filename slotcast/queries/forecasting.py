"""Queries that maintain the model store and forecast from stored models or the series alone."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.models import forest, registry, sarima
from slotcast.operators import horizon, target_day, weather
from slotcast.plans import (
    comparison,
    pooling,
    prediction,
    publishing,
    seasonal,
    workflow,
)
from slotcast.queries.dataset import Dataset
from slotcast.runtime import materialize, run_concurrently
from slotcast.settings import (
    FEATURES,
    FULL_BUDGET,
    PARK_GRID,
    TARGET_DAY,
    SearchBudget,
    TargetDay,
)
from slotcast.sources.warehouse import Warehouse


def _load_current_models(data: Dataset) -> DataFrame:
    return registry.get_latest_models(
        registry.get_valid_models(data.table("ride_models"))
    )


def store_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved models, then store and return the latest valid model per label."""
    data = Dataset(spark, data_dir)
    publishing.store_models(data.store, data.table("ride_models"))
    return data.store.models.read()


def match_rides_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rides to their models, flagging missing models and label collisions."""
    data = Dataset(spark, data_dir)
    rides = materialize(data.readings().select("ride").distinct())
    return registry.join_rides_to_models(rides, data.table("ride_models"))


def day_ahead_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather forecast issued before each day, with its errors."""
    data = Dataset(spark, data_dir)
    return weather.with_forecast_errors(data.outlook(), data.weather())


def scaffold_target_day(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Build template rows for the target day by copying the latest preceding day."""
    return target_day.build_day_template(
        Dataset(spark, data_dir).recent_history(target.day), target.day
    )


def target_day_features(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Store and return the target day's features, built from history and expected weather."""
    data = Dataset(spark, data_dir)
    table = data.store.day_features
    history = data.recent_history(target.day)
    table.replace_partitions(target_day.build_day_inputs(history, target.day, target))
    return table.read([target.day]).drop("date")


def _prepare_model_store(data: Dataset) -> Warehouse:
    store = data.store
    models = data.table("ride_models")
    run_concurrently(
        data.spark, data.store_features, lambda: publishing.store_models(store, models)
    )
    return store


def _predict_day(data: Dataset, target: TargetDay) -> DataFrame:
    store = _prepare_model_store(data)
    return prediction.predict_day(store, store.models.read(), target)


def _filter_with_actuals(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("actual").isNotNull()).drop("date")


def predict_target_day(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Forecast the target day from stored features and models, paired with actual waits."""
    return _filter_with_actuals(_predict_day(Dataset(spark, data_dir), target))


def export_day_forecast_csv(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Export a day's features and predictions as two dated CSV outputs, and read them back."""
    store = _prepare_model_store(Dataset(spark, data_dir))
    return prediction.export_day(
        store, store.models.read(), target, f"{store.root}/exports"
    )


def target_day_chart_series(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Save each ride's target-day chart and return its actual and predicted series."""
    data = Dataset(spark, data_dir)
    return prediction.save_charts(data.store, _predict_day(data, target), target.day)


def predict_with_preferred_models(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Compare three regressors per ride on earlier days, and forecast a day with the best."""
    store = Dataset(spark, data_dir).store_features()
    comparison.compare_by_ride(store, before=target.day)
    return prediction.predict_day_with_preferred(store, target)


def predict_with_slot_models(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Forecast each slot of a day with three regressors trained only on that slot's history."""
    store = Dataset(spark, data_dir).store_features()
    with comparison.Families.new(store, comparison.BY_SLOT) as families:
        families.fit(store.features_before(target.day), forest.SLOT_FOREST)
    return _filter_with_actuals(prediction.predict_day_by_slot(store, target))


def predict_with_pooled_network(
    spark: SparkSession,
    data_dir: str,
    target: TargetDay = TARGET_DAY,
    budget: SearchBudget = FULL_BUDGET,
) -> DataFrame:
    """Train one network for all rides on earlier days, reload it, and forecast a day with it."""
    store = Dataset(spark, data_dir).store_features()
    pooling.train_pooled_network(store, store.features_before(target.day), budget)
    return _filter_with_actuals(prediction.predict_day_with_pooled(store, target))


def predict_with_pooled_forest(
    spark: SparkSession, data_dir: str, target: TargetDay = TARGET_DAY
) -> DataFrame:
    """Train one forest for all rides on earlier days, reload it, and forecast a day with it."""
    store = Dataset(spark, data_dir).store_features()
    pooling.train_pooled_forest(store, store.features_before(target.day))
    return _filter_with_actuals(prediction.predict_day_with_forest(store, target))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day from recent history, the latest weather forecast and saved models."""
    data = Dataset(spark, data_dir)
    history = data.recent_history()
    models = _load_current_models(data)
    return prediction.predict_next_day(
        data.store, history, models, data.outlook()
    ).select(
        "ride",
        "ts",
        "is_closed",
        *weather.TEMPERATURE_COLUMNS,
        "model_id",
        "prediction",
    )


def forecast_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days recursively, using each day's predictions as history for the next."""
    data = Dataset(spark, data_dir)
    history = data.recent_history()
    models = _load_current_models(data)
    return prediction.predict_days_ahead(history, models, data.outlook())


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each ride's saved scaler and model to its full feature history."""
    data = Dataset(spark, data_dir)
    features = data.features().select(
        "ride", "ts", col("wait").alias("actual"), *FEATURES
    )
    assignments = materialize(
        prediction.assign_models(features, _load_current_models(data))
    )
    prediction.report_rides_without_model(data.store, assignments)
    scored = prediction.apply_models(features, assignments)
    return scored.select("ride", "ts", "model_id", "actual", "prediction")


def rolling_day_ahead_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-ahead forecast error for every past day using point-in-time inputs."""
    data = Dataset(spark, data_dir)
    return prediction.backtest(
        data.history(), _load_current_models(data), data.outlook()
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each ride's last day as a naive baseline for the seasonal models."""
    return horizon.seasonal_naive(Dataset(spark, data_dir).panel())


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 288 steps of each ride's wait series with SARIMA."""
    return sarima.forecast_sarima(Dataset(spark, data_dir).panel())


def sarima_forecast_from_store(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int] = (sarima.SEASON, PARK_GRID.slots),
) -> DataFrame:
    """Fit SARIMA and forecast from the stored feature table for each seasonal period."""
    store = Dataset(spark, data_dir).store_features()
    series = materialize(seasonal.load_stored_series(store))
    forecast = partial(seasonal.forecast_from_store, store, series=series)
    jobs = (partial(forecast, season) for season in set(seasons))
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def choose_sarima_orders(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = seasonal.CANDIDATES
) -> DataFrame:
    """Fit and forecast each ride with every candidate SARIMA order, and flag the best."""
    data = Dataset(spark, data_dir)
    return seasonal.choose_orders(data.store, data.panel(), candidates)


def backtest_sarima_orders(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = seasonal.CANDIDATES
) -> DataFrame:
    """Evaluate each candidate order's day-ahead forecasts on each ride's holdout days."""
    data = Dataset(spark, data_dir)
    return seasonal.backtest_orders(data.store, data.panel(), candidates)


def sarima_forecast_intervals(
    spark: SparkSession, data_dir: str, orders: sarima.Orders = sarima.DEFAULT_ORDERS
) -> DataFrame:
    """Return each ride's 288-step SARIMA forecast with 95% prediction intervals."""
    return sarima.forecast_intervals(Dataset(spark, data_dir).panel(), orders=orders)


def readings_to_forecast_workflow(
    spark: SparkSession,
    data_dir: str,
    target: TargetDay = TARGET_DAY,
    budget: SearchBudget = FULL_BUDGET,
) -> DataFrame:
    """Build the features, train the networks and forecast a past day with them, in one run."""
    data = Dataset(spark, data_dir)
    raw_readings = data.table("wait_readings")
    raw_weather = data.table("daily_weather")
    forecast = workflow.run_workflow(
        data.store, raw_readings, raw_weather, target, budget
    )
    return forecast.filter(col("actual").isNotNull())
