"""DuckDB reference SQL for the evaluation queries."""

from slotcast.functions.metrics import SCORECARD_METRICS
from slotcast.queries.forecasting_sql import RIDE_LABEL
from slotcast.queries.ingest_sql import COLLAPSE_SLOTS, LOAD_WATCH_LIST, MINUTE_OF_DAY
from slotcast.queries.panel_sql import BUILD_FEATURE_TABLE, DENSE_PANEL

RIDE_SLUG = "lower(regexp_replace(ride, '[^A-Za-z0-9]', '', 'g'))"

PUBLISH_CURRENT_FORECASTS = """
SELECT ride, model, slot_time AS ts, slot_time::DATE AS date, forecast_id, issued_at,
       CASE WHEN isfinite(prediction) THEN prediction END AS prediction
FROM issued_forecasts
QUALIFY row_number()
    OVER (PARTITION BY ride, model, slot_time ORDER BY issued_at DESC, forecast_id DESC) = 1"""

PAIR_FORECASTS_WITH_ACTUALS = f"""
SELECT ride, model, ts, prediction, wait AS actual, prediction - wait AS error
FROM ({PUBLISH_CURRENT_FORECASTS}) LEFT JOIN ({DENSE_PANEL}) USING (ride, ts)"""

_SCORED = f"(SELECT * FROM ({PAIR_FORECASTS_WITH_ACTUALS}) WHERE error IS NOT NULL)"


def _scorecard_sql(keys: str) -> str:
    return f"""
SELECT ride, model, count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse,
       sqrt(mse) AS rmse,
       avg(CASE WHEN actual = 0 THEN 0 ELSE 100 * rounded_mae / actual END) AS mape,
       100 - mape AS mape_acc,
       avg((abs(error) <= 5)::INT) AS accuracy05, avg((abs(error) <= 10)::INT) AS accuracy10,
       avg((abs(error) <= 15)::INT) AS accuracy15, avg((abs(error) <= 20)::INT) AS accuracy20,
       100 * avg(abs(error / actual)) FILTER (actual <> 0) AS mape_standard
FROM (SELECT *, round_even(avg(abs(error)) OVER (PARTITION BY {keys}), 2) AS rounded_mae
      FROM {_SCORED})
GROUP BY {keys}"""


FORECAST_SCORECARD = _scorecard_sql("ride, model")

SLOT_AVERAGED_SCORECARD = f"""
SELECT ride, model, count(*) AS n_slots, {", ".join(f"avg({name}) AS {name}" for name in SCORECARD_METRICS)}
FROM ({_scorecard_sql("ride, model, ts::TIME")}) GROUP BY ride, model"""

PREFERRED_MODEL_BY_RIDE = f"""
SELECT ride, ranked[1].model AS model, ranked[1].mae AS mae, ranked[1].n AS n,
       ranked[2].model AS runner_up, ranked[2].mae AS runner_up_mae, len(ranked) AS n_models
FROM (SELECT ride, list(struct_pack(model, mae, n) ORDER BY round(mae, 6), model) AS ranked
      FROM ({FORECAST_SCORECARD}) GROUP BY ride)"""

COMPARISON_SERIES = f"""
SELECT ride, model, ts::DATE AS date,
       {RIDE_LABEL} || '_' || strftime(ts::DATE, '%Y%m%d') AS chart_name,
       list({MINUTE_OF_DAY} ORDER BY ts) AS minutes, list(actual ORDER BY ts) AS actuals,
       list(prediction ORDER BY ts) AS predictions
FROM {_SCORED} GROUP BY ALL"""

# Exact values for validating the approximate error quantiles.
ABSOLUTE_ERRORS = f"""
SELECT model, hour(ts)::INT AS hour, list(abs(error)) AS "values" FROM {_SCORED} GROUP BY ALL"""

LATEST_DAY_BASELINES = f"""
SELECT ride, baseline, date, count(error) AS n, avg(abs(error)) AS mae,
       avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT ride, date, unnest(['lag_1d', 'lag_7d', 'lag_28d', 'avg_7d']) AS baseline,
           unnest([lag_1d, lag_7d, lag_28d, avg_7d]) - wait AS error
    FROM (SELECT * FROM ({BUILD_FEATURE_TABLE}) QUALIFY date = max(date) OVER ())
) GROUP BY ride, baseline, date"""

_WATCHED = f"(SELECT url, park, ride AS slug, threshold FROM ({LOAD_WATCH_LIST}) WHERE well_formed)"

RIDES_TO_TARGET = f"""
SELECT park, model, ts,
       (row_number() OVER (PARTITION BY park, model, ts ORDER BY prediction, ride, url))::INT
           AS place,
       ride, url, prediction, threshold
FROM ({PUBLISH_CURRENT_FORECASTS}) JOIN {_WATCHED} ON slug = {RIDE_SLUG}
WHERE park IS NOT NULL AND prediction > 0 AND prediction < threshold
QUALIFY place <= 3"""

REPLAY_THRESHOLDS_ON_HISTORY = f"""
SELECT *, n_alerts / nullif(n_open, 0) AS alert_share
FROM (
    SELECT url, ride, hour(ts)::INT AS hour, threshold, count(*) AS n_slots,
           count(*) FILTER (wait > 0) AS n_open,
           count(*) FILTER (wait > 0 AND wait < threshold) AS n_alerts,
           count(DISTINCT ts::DATE) FILTER (wait > 0 AND wait < threshold) AS n_alert_dates
    FROM ({COLLAPSE_SLOTS}) JOIN {_WATCHED} ON slug = {RIDE_SLUG}
    WHERE ts::TIME > TIME '09:00' AND ts::TIME < TIME '23:00' GROUP BY ALL
)"""
