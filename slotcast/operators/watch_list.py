"""The watched ride pages, and what their thresholds say about forecasts and history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, try_divide

from slotcast.functions.names import ride_slug, extract_park_from_url, url_ride
from slotcast.functions.numbers import finite_or_null
from slotcast.functions.waits import is_short
from slotcast.operators.panel import assemble_days, to_blocks, explode_slots
from slotcast.runtime import materialize, with_join_hint
from slotcast.settings import LIVE_HOURS, LiveHours


def watched_pages(entries: DataFrame) -> DataFrame:
    """One row per address. Where it is listed more than once, the largest threshold stands."""
    url = col("url")
    pages = entries.groupBy("url").agg(
        F.max(finite_or_null(col("threshold"))).alias("threshold"),
        count("*").alias("n_entries"),
    )
    return pages.select(
        "url",
        extract_park_from_url(url).alias("park"),
        url_ride(url).alias("ride"),
        "threshold",
        url.endswith("/").alias("well_formed"),
        "n_entries",
    )


def join_by_name(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``url``, ``park`` and ``threshold`` of the pages that watch each row's named ride."""
    watched = pages.filter("well_formed").select(
        "url", "park", "threshold", col("ride").alias("slug")
    )
    named = rows.withColumn("slug", ride_slug(col("ride")))
    return named.join(with_join_hint(watched), "slug").drop("slug")


def rank_rides_by_wait(
    forecasts: DataFrame, pages: DataFrame, places: int = 3
) -> DataFrame:
    """For each park, model and slot, the watched rides with the shortest predicted queues.

    Spark keeps only the leading ``places`` rows of a group on the map side, so a park with many
    rides sends no more to its ranking than a small one.
    """
    short = is_short(col("prediction"), col("threshold"))
    ranking = Window.partitionBy("park", "model", "ts").orderBy(
        "prediction", "ride", "url"
    )
    return (
        join_by_name(forecasts, pages)
        .filter(col("park").isNotNull() & short)
        .withColumn("place", row_number().over(ranking))
        .filter(col("place") <= places)
        .select(
            "park", "model", "ts", "place", "ride", "url", "prediction", "threshold"
        )
    )


def backtest_thresholds(
    readings: DataFrame, pages: DataFrame, hours: LiveHours = LIVE_HOURS
) -> DataFrame:
    """How often each page's threshold would have alerted on past slots, by hour of day.

    A slot counts if it has a reading, and its wait is the largest of them.
    """
    days = assemble_days(materialize(to_blocks(readings, hours.grid)), hours.grid)
    wait = col("wait")
    keys = ["url", "ride", "hour", "threshold"]
    per_date = (
        explode_slots(join_by_name(days, pages), hours.grid)
        .filter(wait.isNotNull())
        .withColumn("hour", (col("minute_of_day") / 60).cast("int"))
        .groupBy(*keys, "date")
        .agg(
            count("*").alias("slots"),
            count_if(wait > 0).alias("open"),
            count_if(is_short(wait, col("threshold"))).alias("alerts"),
        )
    )
    return per_date.groupBy(*keys).agg(
        F.sum("slots").alias("n_slots"),
        F.sum("open").alias("n_open"),
        F.sum("alerts").alias("n_alerts"),
        count_if(col("alerts") > 0).alias("n_alert_dates"),
        try_divide(F.sum("alerts"), F.sum("open")).alias("alert_share"),
    )
