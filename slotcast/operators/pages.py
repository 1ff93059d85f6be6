"""Parse fetched ride pages into live readings and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    lit,
    lower,
    size,
    when,
)

from slotcast.functions import times
from slotcast.functions.markup import extract_item_texts
from slotcast.functions.names import url_ride
from slotcast.functions.numbers import parse_number, plain_decimal
from slotcast.functions.waits import is_short
from slotcast.runtime import join_lookup
from slotcast.settings import LIVE_HOURS, MISSING_VALUE_SENTINEL, LiveHours

# HTML selectors for the current wait and the daily average, which appear in that order.
CONTAINER_ID = "wait-menu"
NUMBER_CLASS = "data-number"

# Message templates for threshold alerts and close notices.
ALERT_TEXT = "SLACK: %s wait time (%s min) is below threshold"
NOTICE_TEXT = "saved wait time file for %s"

# Possible poll outcomes, in evaluation order.
OUTCOMES = (
    "no_response",
    "bad_status",
    "not_html",
    "unreadable",
    "no_number",
    "numeric",
)
READABLE = ("no_number", "numeric")


def _fetch_failure_reason() -> Column:
    """Return the reason a fetch failed, or null if it returned an HTML page."""
    status = col("status")
    is_html = coalesce(lower("content_type").contains("html"), lit(False))
    return (
        when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .when(~is_html, "not_html")
    )


def parse_polls(snapshots_df: DataFrame, hours: LiveHours = LIVE_HOURS) -> DataFrame:
    """Parse each page into ``wait``, ``daily_average`` and ``outcome``, and add the local time.

    Parsing runs before any shuffle, so raw HTML is never sent between executors.
    """
    failure_reason = _fetch_failure_reason()
    texts = extract_item_texts(
        when(failure_reason.isNull(), col("html")), CONTAINER_ID, NUMBER_CLASS, 2
    )
    is_readable = size("texts") == 2
    wait, daily_average = (
        when(
            is_readable,
            coalesce(parse_number(get("texts", i)), lit(MISSING_VALUE_SENTINEL)),
        )
        for i in range(2)
    )
    outcome = failure_reason.when(~is_readable, "unreadable").when(
        wait == MISSING_VALUE_SENTINEL, "no_number"
    )
    local_ts = times.to_local_time(col("polled_at"), hours.zone)
    return snapshots_df.withColumn("texts", texts).select(
        "snapshot_id",
        "url",
        url_ride(col("url")).alias("ride"),
        "polled_at",
        times.to_calendar_date(local_ts).alias("date"),
        local_ts.alias("local_ts"),
        outcome.otherwise("numeric").alias("outcome"),
        wait.alias("wait"),
        daily_average.alias("daily_average"),
    )


def parse_page_readings(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per successfully fetched page; ``parse_ok`` means both fields were found."""
    polls_df = parse_polls(snapshots_df.filter(_fetch_failure_reason().isNull()))
    return (
        polls_df.withColumn("parse_ok", col("outcome").isin(*READABLE))
        .select(
            "snapshot_id",
            "url",
            "ride",
            "polled_at",
            "parse_ok",
            "wait",
            "daily_average",
        )
        .distinct()
    )


def summarize_fetch_health(polls_df: DataFrame) -> DataFrame:
    """Count deliveries, distinct polls and polls by outcome for each URL and local date."""
    deliveries_df = polls_df.groupBy("url", "date", "snapshot_id", "outcome").count()
    return deliveries_df.groupBy("url", "date").agg(
        F.sum("count").alias("n_deliveries"),
        count("*").alias("n_snapshots"),
        *[
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ],
    )


def get_live_readings(polls_df: DataFrame, hours: LiveHours = LIVE_HOURS) -> DataFrame:
    """Return readable polls within opening hours, with the slot start time as ``ts``."""
    local_ts = col("local_ts")
    is_live = col("outcome").isin(*READABLE) & times.is_within_hours(
        local_ts, hours.opens, hours.closes
    )
    return polls_df.filter(is_live).withColumn(
        "ts", times.floor_to_slot(local_ts, hours.step)
    )


def with_thresholds(
    readings_df: DataFrame, pages_df: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Add each page's ``threshold`` (null for unmonitored pages) and the ``is_short`` flag.

    ``is_small`` indicates whether ``pages_df`` is small enough to broadcast; None means unknown.
    """
    joined_df = join_lookup(
        readings_df,
        pages_df.select("url", "threshold"),
        "url",
        "left",
        is_small=is_small,
    )
    return joined_df.withColumn("is_short", is_short(col("wait"), col("threshold")))


def build_threshold_alerts(
    readings_df: DataFrame, pages_df: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Return readings with a short wait, adding the alert message as ``text``."""
    text = format_string(
        ALERT_TEXT, coalesce("ride", lit("")), plain_decimal(col("wait"))
    )
    return (
        with_thresholds(readings_df, pages_df, is_small)
        .filter("is_short")
        .withColumn("text", text)
    )


def build_close_notices(
    dates_df: DataFrame, hours: LiveHours = LIVE_HOURS
) -> DataFrame:
    """Return the closing timestamp and notice message for each local ``date``."""
    closing_ts = times.at_minute(col("date"), lit(hours.closes))
    return dates_df.select(
        "date",
        times.to_instant(closing_ts, hours.zone).alias("closed_at"),
        format_string(NOTICE_TEXT, col("date").cast("string")).alias("text"),
    )
