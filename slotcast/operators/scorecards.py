"""Evaluate issued forecasts against actuals: pairs, scorecards, rankings and chart series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    hour,
    lead,
    row_number,
    sort_array,
    struct,
    translate,
    when,
)

from slotcast.functions import times, vectors
from slotcast.functions.metrics import SCORECARD_METRICS, error_metrics
from slotcast.functions.names import ride_label
from slotcast.functions.numbers import finite_or_null
from slotcast.operators.ordering import get_latest_per_key
from slotcast.operators.summaries import compute_quantiles
from slotcast.settings import PARK_GRID, SlotGrid

BASELINES = ("lag_1d", "lag_7d", "lag_28d", "avg_7d")


def normalize_forecasts(forecast_log_df: DataFrame) -> DataFrame:
    """Derive ``ts`` and ``date`` for the forecast log and set non-finite predictions to null."""
    return forecast_log_df.select(
        "ride",
        "model",
        col("slot_time").alias("ts"),
        times.to_calendar_date(col("slot_time")).alias("date"),
        "forecast_id",
        "issued_at",
        finite_or_null(col("prediction")).alias("prediction"),
    )


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest forecast per ride, model and slot, even if its prediction is null."""
    return get_latest_per_key(
        forecasts_df, ["ride", "model", "ts", "date"], ["issued_at", "forecast_id"]
    )


def join_actuals(
    forecasts_df: DataFrame, panel_df: DataFrame, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Add ``actual`` and ``error``, which are null where the panel has no matching slot.

    Forecasts are joined to the panel's day rows, then index into the day vector by slot. The
    optimizer cannot estimate the vectors' size, so a sort-merge hint prevents a broadcast.
    """
    ts = col("ts")
    is_on_grid = ts == times.floor_to_slot(ts, grid.step)
    slot = when(is_on_grid, vectors.slot_index(times.minute_of_day(ts), grid))
    return (
        forecasts_df.join(panel_df.hint("merge"), [grid.entity, "date"], "left")
        .select(*forecasts_df.columns, get(grid.value, slot).alias("actual"))
        .withColumn("error", col("prediction") - col("actual"))
    )


def filter_scored_pairs(pairs_df: DataFrame) -> DataFrame:
    """Keep rows where both ``prediction`` and ``actual`` are non-null."""
    return pairs_df.filter(col("prediction").isNotNull() & col("actual").isNotNull())


def compute_scorecard(
    pairs_df: DataFrame, group_cols: Sequence[str], *extra_metrics: str
) -> DataFrame:
    """Compute ``n``, the nine scorecard metrics and any extras for each group with scored pairs."""
    return (
        filter_scored_pairs(pairs_df)
        .groupBy(*group_cols)
        .agg(*error_metrics("n", *SCORECARD_METRICS, *extra_metrics))
    )


def compute_slot_averaged_scorecard(
    pairs_df: DataFrame, group_cols: Sequence[str], *extra_metrics: str
) -> DataFrame:
    """Score each time of day separately, then take the unweighted mean of every metric."""
    slotted_df = pairs_df.withColumn("minute_of_day", times.minute_of_day(col("ts")))
    mean_aggs = [avg(name).alias(name) for name in (*SCORECARD_METRICS, *extra_metrics)]
    slot_scores_df = compute_scorecard(
        slotted_df, [*group_cols, "minute_of_day"], *extra_metrics
    )
    return slot_scores_df.groupBy(*group_cols).agg(
        count("*").alias("n_slots"), *mean_aggs
    )


def select_best_models(scores_df: DataFrame) -> DataFrame:
    """Return the model with the lowest MAE for each ride, along with the runner-up.

    MAE is compared to six decimal places so that floating-point noise cannot break a tie.
    """
    ride_window = Window.partitionBy("ride")
    rank_window = ride_window.orderBy(F.round("mae", 6), "model")
    ranked_df = scores_df.select(
        "ride",
        "model",
        "mae",
        "n",
        lead("model").over(rank_window).alias("runner_up"),
        lead("mae").over(rank_window).alias("runner_up_mae"),
        count("*").over(ride_window).alias("n_models"),
        row_number().over(rank_window).alias("place"),
    )
    return ranked_df.filter(col("place") == 1).drop("place")


def build_comparison_series(
    pairs_df: DataFrame, group_cols: Sequence[str] = ("ride", "model")
) -> DataFrame:
    """Collect the time-ordered series for each daily chart, with at most one point per slot."""
    point = struct(
        times.minute_of_day(col("ts")).alias("minute"), "actual", "prediction"
    )
    points = sort_array(collect_list(point)).alias("points")
    date_suffix = translate(col("date").cast("string"), "-", "")
    return (
        filter_scored_pairs(pairs_df)
        .groupBy(*group_cols, "date")
        .agg(points)
        .select(
            *group_cols,
            "date",
            concat_ws("_", ride_label(col("ride")), date_suffix).alias("chart_name"),
            col("points.minute").alias("minutes"),
            col("points.actual").alias("actuals"),
            col("points.prediction").alias("predictions"),
        )
    )


def error_quantiles(pairs_df: DataFrame) -> DataFrame:
    """Compute the p50, p90, p95 and maximum absolute error per model and hour of day."""
    abs_errors_df = filter_scored_pairs(pairs_df).withColumns(
        {"hour": hour("ts"), "miss": F.abs("error")}
    )
    quantiles_df = compute_quantiles(
        abs_errors_df, ["model", "hour"], "miss", [50, 90, 95]
    )
    return quantiles_df.withColumnRenamed("largest", "max_error")


def score_baselines(
    features_df: DataFrame, baselines: Sequence[str] = BASELINES
) -> DataFrame:
    """Compute error metrics per ride and date, using each history feature as a naive forecast."""
    pairs_df = features_df.withColumnRenamed("wait", "actual").unpivot(
        ["ride", "date", "actual"], list(baselines), "baseline", "prediction"
    )
    return pairs_df.groupBy("ride", "baseline", "date").agg(
        *error_metrics("n", "mae", "mse", "rmse")
    )
