"""Deduplicate observed and forecast weather to one row per date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, datediff, struct, when

from slotcast.functions.numbers import finite_or_null, is_finite
from slotcast.functions.times import parse_date
from slotcast.operators.ordering import get_latest_per_key

TEMPERATURE_COLUMNS = ("max_temp", "avg_temp")


def flag_date_conflicts(raw_weather: DataFrame) -> DataFrame:
    """Return one row per parseable date, with ``conflict`` set if its temperatures disagree."""
    temperatures = struct(
        *[finite_or_null(col(name)).alias(name) for name in TEMPERATURE_COLUMNS]
    )
    return (
        raw_weather.select(
            parse_date(col("weather_date")).alias("date"), temperatures.alias("given")
        )
        .filter(col("date").isNotNull())
        .groupBy("date")
        .agg(F.min("given").alias("lowest"), F.max("given").alias("highest"))
        .select("date", "lowest.*", (col("lowest") != col("highest")).alias("conflict"))
    )


def daily_weather(raw_weather: DataFrame) -> DataFrame:
    """Return the temperatures for each date that has no conflicting records."""
    return flag_date_conflicts(raw_weather).filter(~col("conflict")).drop("conflict")


def get_rejected_weather(raw_weather: DataFrame) -> DataFrame:
    """Return the records that ``daily_weather`` excludes, each with its ``reason``."""
    conflicts = (
        flag_date_conflicts(raw_weather).filter("conflict").select("date", "conflict")
    )
    with_date = raw_weather.withColumn("date", parse_date(col("weather_date")))
    reason = when(col("date").isNull(), "bad_date").when(col("conflict"), "conflict")
    if "reason" in raw_weather.columns:
        reason = coalesce("reason", reason)
    with_reason = join_daily(with_date, conflicts, "left").withColumn("reason", reason)
    return with_reason.filter(col("reason").isNotNull()).drop("date", "conflict")


def join_daily(df: DataFrame, daily_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow table with one row per ``date``. At 366 rows a year it is safe to broadcast."""
    return df.join(broadcast(daily_df), "date", how)


def get_day_ahead_forecast(bulletins: DataFrame) -> DataFrame:
    """Return the latest complete forecast issued before each target date."""
    valid_bulletins = bulletins.filter(
        (col("issued_on") < col("target_date"))
        & is_finite(col("max_temp"))
        & is_finite(col("avg_temp"))
    )
    return get_latest_per_key(
        valid_bulletins, ["target_date"], ["issued_on", "bulletin_id"]
    ).select(
        col("target_date").alias("date"),
        "bulletin_id",
        datediff("target_date", "issued_on").alias("lead_days"),
        *TEMPERATURE_COLUMNS,
    )


def with_forecast_errors(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Add an error column (forecast minus observed) for each temperature."""
    observed = weather.select("date", struct(*TEMPERATURE_COLUMNS).alias("observed"))
    errors = {
        f"{name}_error": col(name) - col(f"observed.{name}")
        for name in TEMPERATURE_COLUMNS
    }
    return join_daily(forecasts, observed, "left").withColumns(errors).drop("observed")
