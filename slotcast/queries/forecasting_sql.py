"""Model selection and forecast inputs in DuckDB SQL. Predictions are tested against NumPy."""

from slotcast.queries.ingest_sql import CLEAN_READINGS, LOAD_WEATHER, ROUNDED_CYCLES
from slotcast.queries.panel_sql import (
    BUILD_FEATURE_TABLE,
    DENSE_PANEL,
    HISTORY_FEATURES,
    with_history_sql,
)

RIDE_LABEL = "replace(replace(ride, ':', ''), ' ', '_')"

STORE_CURRENT_MODELS = """
SELECT ride_label, model_id, model, saved_at, scale_min, scale_max, shape, weights
FROM ride_models
WHERE len(scale_min) = 14 AND len(scale_max) = 14 AND shape[1] = 14 AND shape[-1] = 1
  AND len(list_filter(shape, lambda width: width > 0)) = len(shape)
  AND len(weights)
      = list_sum([(shape[i]::HUGEINT + 1) * shape[i + 1] FOR i IN range(1, len(shape))])
  AND len(list_filter(scale_min || scale_max || weights, lambda x: isfinite(x))) = 28 + len(weights)
QUALIFY row_number() OVER (PARTITION BY ride_label ORDER BY saved_at DESC, model_id DESC) = 1"""

MATCH_RIDES_TO_MODELS = f"""
SELECT ride, ride_label, model_id, model,
       CASE WHEN model_id IS NOT NULL THEN 'ready'
            WHEN ride_label IN (SELECT ride_label FROM ride_models) THEN 'unusable'
            ELSE 'missing' END AS state,
       count(*) OVER (PARTITION BY ride_label) AS n_rides_with_label
FROM (SELECT DISTINCT ride, {RIDE_LABEL} AS ride_label FROM ({CLEAN_READINGS}))
LEFT JOIN ({STORE_CURRENT_MODELS}) USING (ride_label)"""

DAY_AHEAD_WEATHER = f"""
SELECT target_date AS date, bulletin_id, (target_date - issued_on)::INT AS lead_days,
       expected.max_temp, expected.avg_temp, expected.max_temp - seen.max_temp AS max_temp_error,
       expected.avg_temp - seen.avg_temp AS avg_temp_error
FROM weather_forecasts AS expected LEFT JOIN ({LOAD_WEATHER}) AS seen ON seen.date = target_date
WHERE issued_on < target_date AND isfinite(expected.max_temp) AND isfinite(expected.avg_temp)
QUALIFY row_number()
    OVER (PARTITION BY target_date ORDER BY issued_on DESC, bulletin_id DESC) = 1"""

_TARGET = "DATE '2025-04-23'"

_SCAFFOLD = f"""
WITH history AS (SELECT ride, ts, date, wait FROM ({BUILD_FEATURE_TABLE}) WHERE date < {_TARGET}),
scaffold AS (
    SELECT ride, {_TARGET} + ts::TIME AS ts, date AS source_date, wait,
           (isodow({_TARGET}) <= 5)::INT AS is_weekday, (wait = 0)::INT AS is_closed
    FROM history WHERE date = (SELECT max(date) FROM history)
)"""

SCAFFOLD_TARGET_DAY = f"{_SCAFFOLD} SELECT * FROM scaffold"

_EXTENDED = (
    "SELECT ride, ts, wait FROM history UNION ALL SELECT ride, ts, wait FROM scaffold"
)

TARGET_DAY_FEATURES = f"""{_SCAFFOLD}
SELECT ride, ts, (isodow(ts) <= 5)::INT AS is_weekday, (wait = 0)::INT AS is_closed,
       39::DOUBLE AS max_temp, 37::DOUBLE AS avg_temp, {HISTORY_FEATURES}, {ROUNDED_CYCLES}
FROM ({with_history_sql(_EXTENDED)}) WHERE ts::DATE = {_TARGET}"""

SEASONAL_NAIVE_FORECAST = f"""
WITH panel AS (
    SELECT *, abs(wait - lag(wait, 143) OVER (PARTITION BY ride ORDER BY ts)) AS miss
    FROM ({DENSE_PANEL})
), ahead AS (
    SELECT ride, ts + to_days(unnest([1, 2, 3])) AS ts, wait
    FROM panel WHERE ts::DATE = (SELECT max(ts)::DATE FROM panel)
)
SELECT ride, (row_number() OVER (PARTITION BY ride ORDER BY ts))::INT AS step, ts,
       wait AS forecast, history_mae
FROM ahead JOIN (SELECT ride, avg(miss) AS history_mae FROM panel GROUP BY ride) USING (ride)
QUALIFY step <= 288"""

# Backtest of SARIMA(0,0,0)(0,1,0,143), which has no coefficients to fit. The constant is the
# z-score for a 95% interval.
SEASONAL_NAIVE_BACKTEST = f"""
WITH panel AS (
    SELECT ride, lag(wait, 143) OVER (PARTITION BY ride ORDER BY ts) - wait AS miss,
           dense_rank() OVER (PARTITION BY ride ORDER BY ts::DATE)
               <= floor(count(*) OVER (PARTITION BY ride) / 143 * 0.8::DOUBLE) AS trains
    FROM ({DENSE_PANEL})
), fits AS (
    SELECT ride, 1.959963984540054 * sqrt(avg(miss * miss)) AS reach
    FROM panel WHERE trains AND miss IS NOT NULL GROUP BY ride
)
SELECT ride, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(miss) AS bias, avg((abs(miss) <= reach)::DOUBLE) AS coverage, 2 * reach AS mean_width
FROM panel JOIN fits USING (ride) WHERE NOT trains GROUP BY ride, reach"""
