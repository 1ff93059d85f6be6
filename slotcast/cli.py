"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.models import forest, sarima
from slotcast.models.pooled_forest import POOLED_FOREST
from slotcast.operators.panel import fill_missing_slots, with_live_waits
from slotcast.operators.scorecards import compute_scorecard
from slotcast.operators.target_day import History
from slotcast.operators.watch_list import watched_pages
from slotcast.operators.weather import get_day_ahead_forecast
from slotcast.plans import (
    backfilling,
    comparison,
    pooling,
    prediction,
    processing,
    publishing,
    refreshing,
    seasonal,
    selection,
    training,
    workflow,
)
from slotcast.runtime import get_or_create_session
from slotcast.settings import (
    FEATURES,
    FORECAST_STEPS,
    FULL_BUDGET,
    TARGET_DAY,
    TRAIN_DAYS,
    WARM_UP_UNTIL,
    SearchBudget,
    TargetDay,
)
from slotcast.sources import csv_files
from slotcast.sources.inputs import read_table
from slotcast.sources.warehouse import TUNED_NETWORKS, Warehouse
from slotcast.streaming import views
from slotcast.streaming.downloads import DownloadSlotsJob
from slotcast.streaming.monitor import DEFAULT_CHANNEL, Monitor, wall_clock
from slotcast.streaming.polls import read_snapshots

Options = argparse.Namespace


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_downloads(spark: SparkSession, options: Options) -> DataFrame:
    if _is_parquet(options.readings):
        return read_table(spark, options.readings, "wait_readings")
    return csv_files.read_downloads(spark, options.readings)


def _read_weather(spark: SparkSession, options: Options) -> DataFrame:
    if _is_parquet(options.weather):
        return read_table(spark, options.weather, "daily_weather")
    return csv_files.read_weather_file(spark, options.weather)


def _build_target_day(options: Options) -> TargetDay:
    return TargetDay(options.day, options.max_temp, options.avg_temp)


def _build_tuning_budget(options: Options) -> SearchBudget:
    return SearchBudget(
        options.trials, options.epochs, options.judged_by, options.halving
    )


def _load_models(store: Warehouse, options: Options) -> DataFrame:
    if options.models not in ("trained", "imported"):
        raise ValueError(
            f"only the command predict can use the {options.models} models"
        )
    return (
        store.models.read()
        if options.models == "imported"
        else store.current_networks()
    )


def _load_panel(store: Warehouse) -> DataFrame:
    if not store.panel.is_complete():
        raise FileNotFoundError(f"no finished panel at {store.panel.path}")
    return fill_missing_slots(with_live_waits(store.panel.read()))


def _read_weather_forecast(spark: SparkSession, options: Options) -> DataFrame:
    return get_day_ahead_forecast(
        read_table(spark, options.bulletins, "weather_forecasts")
    )


def _build_features(store: Warehouse, options: Options) -> None:
    """Build the panel and the feature table from readings and weather."""
    inputs = _read_downloads(store.spark, options), _read_weather(store.spark, options)
    processing.build_features(store, *inputs, options.warm_up_until, keep_panel=True)


def _refresh_features(store: Warehouse, options: Options) -> None:
    """Merge new readings into the panel and update the affected features."""
    inputs = _read_downloads(store.spark, options), _read_weather(store.spark, options)
    refreshing.refresh_features(store, *inputs, options.warm_up_until)


def _backfill_from_archive(store: Warehouse, _: Options) -> DataFrame:
    """Backfill panel slots missing from the downloads using the monitor's archive."""
    archive = Monitor(store.spark, f"{store.root}/monitor").archive
    return backfilling.backfill_from_archive(store, archive.read())


def _export_features(store: Warehouse, _: Options) -> DataFrame:
    """Write the feature table as CSV."""
    return processing.summarize_feature_coverage(
        processing.export_features(store, store.read_features())
    )


def _train(store: Warehouse, options: Options) -> DataFrame:
    """Tune, save and evaluate a neural network for each ride."""
    return training.train_networks(
        store,
        _build_tuning_budget(options),
        options.train_days,
        feature_names=options.features,
    )


def _train_with_trial_report(store: Warehouse, options: Options) -> DataFrame:
    """Run train and report the hyperparameters and errors of every trial."""
    budget = _build_tuning_budget(options)
    trials = training.run_tuning_study(
        store, budget, options.train_days, options.features
    )
    return store.save_scorecard("trials", trials)


def _train_pooled(store: Warehouse, options: Options) -> DataFrame:
    """Tune, save and evaluate a single neural network for all rides."""
    features = store.features_before(options.before)
    return pooling.train_pooled_network(
        store, features, _build_tuning_budget(options), options.train_days
    )


def _train_forest(store: Warehouse, options: Options) -> DataFrame:
    """Train, save and evaluate a single random forest for all rides."""
    overrides = {"max_depth": options.max_depth, "min_leaf": options.min_leaf}
    forest_config = replace(
        POOLED_FOREST,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    features = store.features_before(options.before)
    predictions = pooling.train_pooled_forest(
        store, features, forest_config, options.train_days
    )
    return store.save_scorecard(
        pooling.FOREST_OF_ALL, compute_scorecard(predictions, ["ride"], "baseline_mse")
    )


def _compare_regressors(store: Warehouse, options: Options) -> DataFrame:
    """Compare linear, ridge and random forest regressors."""
    compare = (
        comparison.compare_by_slot if options.by_slot else comparison.compare_by_ride
    )
    defaults = forest.SLOT_FOREST if options.by_slot else forest.RIDE_FOREST
    forest_config = replace(
        defaults,
        max_depth=options.max_depth,
        min_leaf=options.min_leaf or defaults.min_leaf,
    )
    return compare(store, forest_config, options.features, options.before)


def _train_all(store: Warehouse, options: Options) -> DataFrame:
    """Run compare and train on the same features and write a combined scorecard."""
    budget = _build_tuning_budget(options)
    return selection.train_on_features(
        store, options.features, budget, options.train_days
    )


def _forecast_sarima(store: Warehouse, options: Options) -> DataFrame:
    """Fit a seasonal ARIMA model to each ride's stored wait times and forecast its next slots."""
    return seasonal.forecast_from_store(store, options.season, options.steps)


def _compare_sarima_orders(store: Warehouse, options: Options) -> DataFrame:
    """Fit candidate seasonal ARIMA orders to each ride's panel and flag the best."""
    return seasonal.choose_orders(
        store, _load_panel(store), options.orders, options.steps
    )


def _backtest_sarima(store: Warehouse, options: Options) -> DataFrame:
    """Backtest each seasonal ARIMA order's day-ahead forecasts and intervals on held-out days."""
    return seasonal.backtest_orders(
        store, _load_panel(store), options.orders, options.level
    )


def _roll_back(store: Warehouse, options: Options) -> None:
    """Roll back a model set so that forecasts use its previous version."""
    store.roll_back_models(options.name)


def _import_models(store: Warehouse, options: Options) -> None:
    """Validate externally trained models and store the latest for each ride label."""
    publishing.store_models(
        store, read_table(store.spark, options.saves, "ride_models")
    )


def _predict(store: Warehouse, options: Options) -> DataFrame:
    """Forecast one day and save its chart data."""
    target = _build_target_day(options)
    if options.models == "slots":
        return prediction.predict_day_by_slot(store, target)
    if options.models == "preferred":
        predictions = prediction.predict_day_with_preferred(store, target)
    elif options.models == "pooled":
        predictions = prediction.predict_day_with_pooled(store, target)
    elif options.models == "forest":
        predictions = prediction.predict_day_with_forest(store, target)
    else:
        predictions = prediction.predict_day(
            store, _load_models(store, options), target
        )
    prediction.save_charts(store, predictions, target.day)
    return predictions.select("ride", "ts", "prediction", "actual")


def _export_day(store: Warehouse, options: Options) -> None:
    """Forecast one day and write its features and predictions as dated CSV outputs."""
    prediction.export_day(
        store, _load_models(store, options), _build_target_day(options), options.output
    )


def _predict_ahead(store: Warehouse, options: Options) -> DataFrame:
    """Forecast beyond the last date in the feature table using weather forecasts."""
    inputs = _load_models(store, options), _read_weather_forecast(store.spark, options)
    forecasts = prediction.predict_days_ahead(
        prediction.latest_history(store), *inputs, options.days
    )
    return store.save("days_ahead", forecasts)


def _backtest(store: Warehouse, options: Options) -> DataFrame:
    """Backtest the day-ahead forecast on every historical day and save the errors."""
    history = History.of_features(store.read_features())
    errors = prediction.backtest(
        history,
        _load_models(store, options),
        _read_weather_forecast(store.spark, options),
    )
    return store.save_scorecard("backtest", errors)


def _publish(store: Warehouse, options: Options) -> None:
    """Merge a log of issued forecasts into the current forecasts table."""
    issued_forecasts = read_table(store.spark, options.issued, "issued_forecasts")
    publishing.publish_forecasts(store, issued_forecasts)


def _score(store: Warehouse, _: Options) -> DataFrame:
    """Score the published forecasts against the panel."""
    return publishing.score_forecasts(store)


def _run_workflow(store: Warehouse, options: Options) -> DataFrame:
    """Build features, train the networks and forecast one day, resuming any interrupted run."""
    inputs = _read_downloads(store.spark, options), _read_weather(store.spark, options)
    return workflow.run_workflow(
        store,
        *inputs,
        _build_target_day(options),
        _build_tuning_budget(options),
        options.train_days,
        not options.afresh,
    )


def _monitor(store: Warehouse, options: Options) -> DataFrame:
    """Archive live readings and write short-queue alerts and end-of-day notices to the outbox."""
    spark = store.spark
    monitor = Monitor(
        spark, f"{store.root}/monitor", options.channel, day_folder=options.day_files
    )
    watch_list = read_table(spark, options.watch_list, "watch_list")
    snapshots = read_snapshots(spark, options.snapshots)
    clock = wall_clock if options.close_by_clock else None
    monitor.run(snapshots, watch_list, options.every, not options.more_to_come, clock)
    return monitor.outbox()


def _update_live_views(store: Warehouse, options: Options) -> DataFrame:
    """Maintain live views of latest waits, slot readings, daily summaries and forecast errors."""
    spark = store.spark
    views_dir = f"{store.root}/live_views"
    pages = watched_pages(read_table(spark, options.watch_list, "watch_list"))
    latest_waits = views.LatestWaits(spark, views_dir, pages)
    live_views = [
        latest_waits,
        views.SlotReadings(spark, views_dir),
        views.DailySummary(spark, views_dir),
        views.ForecastErrors(spark, views_dir, store.forecasts),
    ]
    snapshots = read_snapshots(spark, options.snapshots)
    views.maintain_views(snapshots, views_dir, live_views, every=options.every)
    return latest_waits.read()


def _stream_downloads(store: Warehouse, options: Options) -> None:
    """Stream downloads from the landing directory and keep the maximum wait time per slot."""
    job = DownloadSlotsJob(store.spark, f"{store.root}/download_slots")
    job.run(options.landing, every=options.every)


_OPTIONS = {
    "store": {"required": True, "help": "the folder of the stored tables"},
    "readings": {
        "required": True,
        "help": "a folder of download*.csv files, or a .parquet table",
    },
    "weather": {
        "required": True,
        "help": "a CSV file of daily weather, or a .parquet table",
    },
    "landing": {
        "required": True,
        "help": "the folder in which download*.csv files land",
    },
    "snapshots": {
        "required": True,
        "help": "the folder in which fetched pages land as Parquet",
    },
    "watch-list": {"required": True, "help": "the Parquet table of watched pages"},
    "saves": {"required": True, "help": "the Parquet table of saved models"},
    "issued": {"required": True, "help": "the Parquet table of issued forecasts"},
    "bulletins": {"required": True, "help": "the Parquet table of weather forecasts"},
    "output": {"required": True, "help": "the folder for the CSV outputs"},
    "days": {"type": int, "default": 7},
    "season": {
        "type": int,
        "default": sarima.SEASON,
        "help": "in slots; a day has 143",
    },
    "orders": {
        "nargs": "+",
        "default": seasonal.CANDIDATES,
        "help": "each as '(p,d,q)(P,D,Q,s)'",
    },
    "steps": {"type": int, "default": FORECAST_STEPS},
    "level": {
        "type": float,
        "default": sarima.LEVEL,
        "help": "of the prediction intervals",
    },
    "name": {"default": TUNED_NETWORKS, "help": "a folder within the store's models"},
    "features": {
        "nargs": "+",
        "choices": FEATURES,
        "default": FEATURES,
        "metavar": "FEATURE",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "use only earlier days, to forecast this one",
    },
    "max-depth": {
        "type": int,
        "help": "cut the trees at this depth; by default they have none",
    },
    "min-leaf": {"type": int, "help": "the fewest rows in a leaf"},
    "warm-up-until": {"type": date.fromisoformat, "default": WARM_UP_UNTIL},
    "train-days": {"type": int, "default": TRAIN_DAYS},
    "trials": {"type": int, "default": FULL_BUDGET.trials},
    "epochs": {"type": int, "default": FULL_BUDGET.epochs},
    "judged-by": {
        "choices": ["test_mae", "validation_mae"],
        "default": FULL_BUDGET.judged_by,
    },
    "halving": {
        "type": int,
        "default": 1,
        "help": "of so many trials of a ride, let one go on",
    },
    "day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day to forecast",
    },
    "max-temp": {"type": float, "default": TARGET_DAY.max_temp},
    "avg-temp": {"type": float, "default": TARGET_DAY.avg_temp},
    "models": {
        "choices": ["trained", "pooled", "forest", "preferred", "slots", "imported"],
        "default": "trained",
        "help": "from train, train-pooled, train-forest, compare (--by-slot) or import-models",
    },
    "afresh": {"action": "store_true", "help": "do not resume a stopped run"},
    "channel": {"default": DEFAULT_CHANNEL},
    "every": {
        "help": "keep running, with a micro-batch this often, such as '5 minutes'"
    },
    "by-slot": {"action": "store_true", "help": "fit each time of day on its own"},
    "day-files": {"help": "a folder that gets one CSV file for each closed day"},
    "close-by-clock": {
        "action": "store_true",
        "help": "close a day even if no later poll comes",
    },
    "more-to-come": {
        "action": "store_true",
        "help": "do not close the last day when input ends",
    },
}
_TUNING_OPTIONS = ("trials", "epochs", "judged-by", "halving", "train-days")
_TARGET_DAY_OPTIONS = ("day", "max-temp", "avg-temp")
_DAY_CLOSE_OPTIONS = ("more-to-come", "day-files", "close-by-clock")
_COMMANDS = {
    "features": (_build_features, "readings", "weather", "warm-up-until"),
    "refresh": (_refresh_features, "readings", "weather", "warm-up-until"),
    "fill-from-archive": (_backfill_from_archive,),
    "export": (_export_features,),
    "train": (_train, *_TUNING_OPTIONS, "features"),
    "study": (_train_with_trial_report, *_TUNING_OPTIONS, "features"),
    "train-pooled": (_train_pooled, *_TUNING_OPTIONS, "before"),
    "train-forest": (_train_forest, "train-days", "before", "max-depth", "min-leaf"),
    "compare": (
        _compare_regressors,
        "by-slot",
        "features",
        "before",
        "max-depth",
        "min-leaf",
    ),
    "train-all": (_train_all, *_TUNING_OPTIONS, "features"),
    "sarima": (_forecast_sarima, "season", "steps"),
    "sarima-orders": (_compare_sarima_orders, "orders", "steps"),
    "sarima-backtest": (_backtest_sarima, "orders", "level"),
    "roll-back": (_roll_back, "name"),
    "import-models": (_import_models, "saves"),
    "predict": (_predict, *_TARGET_DAY_OPTIONS, "models"),
    "export-day": (_export_day, *_TARGET_DAY_OPTIONS, "models", "output"),
    "predict-ahead": (_predict_ahead, "bulletins", "days", "models"),
    "backtest": (_backtest, "bulletins", "models"),
    "publish": (_publish, "issued"),
    "score": (_score,),
    "workflow": (
        _run_workflow,
        "readings",
        "weather",
        *_TARGET_DAY_OPTIONS,
        *_TUNING_OPTIONS,
        "afresh",
    ),
    "monitor": (
        _monitor,
        "snapshots",
        "watch-list",
        "channel",
        "every",
        *_DAY_CLOSE_OPTIONS,
    ),
    "live-views": (_update_live_views, "snapshots", "watch-list", "every"),
    "follow-downloads": (_stream_downloads, "landing", "every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotcast", description="Queue-time forecasting jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("store", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result, if any."""
    options = _build_parser().parse_args(argv)
    result = options.job(
        Warehouse(get_or_create_session(), options.store.rstrip("/")), options
    )
    if result is not None:
        result.show(truncate=40)
