"""DuckDB SQL equivalents of the panel queries, computed on one row per slot."""

from slotcast.queries.ingest_sql import (
    CLEAN_READINGS,
    CYCLES,
    DATED_WEATHER,
    INGEST_DOWNLOAD_FILES,
    LOAD_WEATHER,
)
from slotcast.settings import FEATURES

COMPLETE = f"({' AND '.join(f'{name} IS NOT NULL' for name in FEATURES)})"
HISTORY_FEATURES = "lag_1d, avg_7d, lag_7d, lag_28d, trend_1h_28d, trend_3h_28d"


def _panel_sql(readings: str) -> str:
    return f"""
WITH readings AS ({readings}),
slots AS (
    SELECT unnest(range(day + INTERVAL 485 MINUTE, day + INTERVAL 20 HOUR, INTERVAL 5 MINUTE)) AS ts
    FROM (SELECT unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY)) AS day
          FROM readings)
), grid AS (
    SELECT ride, unnest((SELECT list(ts) FROM slots)) AS ts
    FROM (SELECT DISTINCT ride FROM readings)
)
SELECT ride, ts, max(coalesce(wait, 0)) AS wait
FROM grid LEFT JOIN readings USING (ride, ts) GROUP BY ride, ts"""


def _with_weather_sql(panel: str) -> str:
    return f"""
SELECT ride, ts, date, wait, (isodow(ts) <= 5)::INT AS is_weekday, (wait = 0)::INT AS is_closed,
       max_temp, avg_temp
FROM ({panel}) JOIN ({LOAD_WEATHER}) ON date = ts::DATE"""


def _with_slopes_sql(slots: str) -> str:
    return f"""
SELECT *, coalesce((wait - lag(wait, 12) OVER in_day) / 60, 0) AS slope_1h,
       coalesce((wait - lag(wait, 36) OVER in_day) / 180, 0) AS slope_3h
FROM ({slots}) WINDOW in_day AS (PARTITION BY ride, ts::DATE ORDER BY ts)"""


def _trailing_window_sql(start_days_ago: int, end_days_ago: int) -> str:
    frame = f"INTERVAL {start_days_ago} DAY PRECEDING AND INTERVAL {end_days_ago} DAY PRECEDING"
    return f"(series RANGE BETWEEN {frame})"


def with_history_sql(slots: str) -> str:
    """Return SQL adding lags, means and trends to a relation of ``ride``, ``ts`` and ``wait``."""
    return f"""
SELECT *, max(wait) OVER {_trailing_window_sql(1, 1)} AS lag_1d, max(wait) OVER {_trailing_window_sql(7, 7)} AS lag_7d,
       max(wait) OVER {_trailing_window_sql(28, 28)} AS lag_28d,
       avg(wait_before) OVER {_trailing_window_sql(6, 0)} AS avg_7d,
       avg(wait) OVER {_trailing_window_sql(7, 1)} AS avg_7d_strict,
       avg(slope_1h_before) OVER {_trailing_window_sql(27, 0)} AS trend_1h_28d,
       avg(slope_3h_before) OVER {_trailing_window_sql(27, 0)} AS trend_3h_28d
FROM (
    SELECT *, lag(wait) OVER earlier AS wait_before, lag(slope_1h) OVER earlier AS slope_1h_before,
           lag(slope_3h) OVER earlier AS slope_3h_before
    FROM ({_with_slopes_sql(slots)}) WINDOW earlier AS (PARTITION BY ride, ts::TIME ORDER BY ts)
) WINDOW series AS (PARTITION BY ride, ts::TIME ORDER BY ts)"""


def _features_sql(readings: str) -> str:
    return f"""
SELECT ride, ts, date, wait, is_weekday, is_closed, max_temp, avg_temp, {HISTORY_FEATURES}, {CYCLES}
FROM ({with_history_sql(_with_weather_sql(_panel_sql(readings)))}) WHERE date > DATE '2023-02-01'"""


DENSE_PANEL = _panel_sql(CLEAN_READINGS)

PANEL_WITH_WEATHER = _with_weather_sql(DENSE_PANEL)

DAYS_WITHOUT_WEATHER = f"""
SELECT day AS date,
       CASE WHEN day IN (SELECT date FROM ({DATED_WEATHER})) THEN 'conflict' ELSE 'missing' END
           AS reason,
       count(*) AS n_rows, count(*) FILTER (wait <> 0) AS n_nonzero,
       count(DISTINCT ride) FILTER (wait <> 0) AS n_rides
FROM (SELECT *, ts::DATE AS day FROM ({DENSE_PANEL}))
WHERE day NOT IN (SELECT date FROM ({LOAD_WEATHER})) GROUP BY day"""

CLOSURE_SPELLS = f"""
WITH numbered AS (
    SELECT *, ts::DATE AS date,
           count(*) FILTER (wait <> 0) OVER (PARTITION BY ride, ts::DATE ORDER BY ts) AS spell
    FROM ({DENSE_PANEL})
)
SELECT ride, min(ts) AS start_ts, max(ts) AS end_ts, date, count(*) AS n_slots,
       count(reported) AS n_reported,
       min(ts::TIME) > TIME '08:05' AND max(ts::TIME) < TIME '19:55' AS interrupts_day
FROM numbered
LEFT JOIN (SELECT DISTINCT ride, ts, 1 AS reported FROM ({CLEAN_READINGS}) WHERE wait = 0)
    USING (ride, ts)
WHERE wait = 0 GROUP BY ride, date, spell"""

DAILY_WAITS_WITH_WEATHER = f"""
SELECT days.*, max_temp, avg_temp
FROM (
    SELECT ride, ts::DATE AS date, count(*) FILTER (wait > 0) AS n_open,
           count(*) FILTER (wait = 0) AS n_closed, avg(wait) FILTER (wait > 0) AS mean_wait,
           max(wait) FILTER (wait > 0) AS peak_wait,
           first(ts ORDER BY wait DESC, ts) FILTER (wait > 0) AS peak_ts,
           min(wait) FILTER (wait > 0) AS shortest_wait,
           first(ts ORDER BY wait, ts) FILTER (wait > 0) AS shortest_ts
    FROM ({DENSE_PANEL}) GROUP BY ALL
) AS days LEFT JOIN ({LOAD_WEATHER}) USING (date)"""

_HISTORY = with_history_sql(PANEL_WITH_WEATHER)

SAME_SLOT_LAGS = f"SELECT ride, ts, wait, lag_1d, lag_7d, lag_28d FROM ({_HISTORY})"

TRAILING_WEEK_MEAN = f"SELECT ride, ts, avg_7d, avg_7d_strict FROM ({_HISTORY})"

INTRADAY_SLOPES = _with_slopes_sql(DENSE_PANEL)

SLOPE_TRENDS = f"SELECT ride, ts, trend_1h_28d, trend_3h_28d FROM ({_HISTORY})"

EVENT_PANEL_FEATURES = """
WITH rounded AS (
    SELECT user_id, CASE WHEN isfinite(value) THEN value ELSE 0 END AS value,
           make_timestamp(
               round_even(epoch(date_trunc('second', ts)) / 3600, 0)::BIGINT * 3600000000) AS ts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), grid AS (
    SELECT user_id, unnest(
        (SELECT range(min(ts::DATE), max(ts::DATE) + 1, INTERVAL 1 HOUR) FROM rounded)) AS ts
    FROM (SELECT DISTINCT user_id FROM rounded)
)
SELECT *, lag(value) OVER series AS lag_1d, lag(value, 7) OVER series AS lag_7d,
       avg(value) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS avg_7d
FROM (SELECT user_id, ts, coalesce(max(value), 0) AS value
      FROM grid LEFT JOIN rounded USING (user_id, ts) GROUP BY ALL)
WINDOW series AS (PARTITION BY user_id, hour(ts) ORDER BY ts)"""

BUILD_FEATURE_TABLE = _features_sql(CLEAN_READINGS)

EXPORT_AND_RELOAD_FEATURES = f"""
SELECT ride, count(*) AS n_rows, count(*) FILTER {COMPLETE} AS n_complete, min(ts) AS first_ts,
       max(ts) AS last_ts, (max(date) - min(date))::INT AS period_days, avg(wait) AS mean_wait,
       avg(avg_7d) AS mean_avg_7d
FROM ({BUILD_FEATURE_TABLE}) GROUP BY ride"""

_ALL_READINGS = f"({CLEAN_READINGS}) UNION ALL ({INGEST_DOWNLOAD_FILES})"

MERGE_DOWNLOADS_INTO_PANEL = f"""
SELECT ride, ts, CASE WHEN old.wait IS NULL THEN 'insert' ELSE 'update' END AS change,
       old.wait AS old_wait, merged.wait
FROM ({_panel_sql(_ALL_READINGS)}) AS merged LEFT JOIN ({DENSE_PANEL}) AS old USING (ride, ts)
WHERE merged.wait IS DISTINCT FROM old.wait"""

REFRESH_FEATURE_TABLE = _features_sql(_ALL_READINGS)
