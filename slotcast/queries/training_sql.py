"""DuckDB SQL for the splits, scalers and design matrices. Model fits are tested against NumPy."""

from slotcast.queries.panel_sql import BUILD_FEATURE_TABLE, COMPLETE
from slotcast.settings import FEATURES


def _split(window_spec: str) -> str:
    return f"""
SELECT *, min(date) OVER ({window_spec}) + 587 AS train_until,
       CASE WHEN date <= train_until THEN 'train' ELSE 'test' END AS split, {COMPLETE} AS complete,
       [{", ".join(FEATURES)}]::DOUBLE[] AS inputs
FROM ({BUILD_FEATURE_TABLE})"""


_BOUNDS = ", ".join(
    f"[{', '.join(f'{agg_func}({name})' for name in FEATURES)}]::DOUBLE[] AS scale_{agg_func}"
    for agg_func in ("min", "max")
)

SCALED_INPUTS = """list_transform(inputs, lambda x, i:
    (x - scale_min[i]) / coalesce(nullif(scale_max[i] - scale_min[i], 0), 1))"""

SPLIT_BY_DATE = f"""
SELECT ride, ts, train_until, split, complete FROM ({_split("PARTITION BY ride")})"""

SPLIT_BY_FRACTION = f"""
SELECT ride, ts, row_number() OVER (PARTITION BY ride ORDER BY ts) AS position,
       CASE WHEN position <= count(*) OVER (PARTITION BY ride) * 4 // 5 THEN 'train' ELSE 'test' END
           AS split,
       {COMPLETE} AS complete
FROM ({BUILD_FEATURE_TABLE})"""

_PER_RIDE = f"""
WITH design AS (SELECT * FROM ({_split("PARTITION BY ride")}) WHERE complete),
scalers AS (
    SELECT ride, {_BOUNDS}, count(*) AS n_train FROM design WHERE split = 'train' GROUP BY ride
)
"""

FIT_MINMAX_SCALERS = f"""{_PER_RIDE}
SELECT ride, unnest({list(FEATURES)}) AS feature,
       unnest(range({len(FEATURES)}))::INT AS feature_index,
       unnest(scale_min) AS scale_min, unnest(scale_max) AS scale_max, n_train
FROM scalers"""

SCALED_DESIGN_MATRIX = f"""{_PER_RIDE}
SELECT ride, ts, split, wait, {SCALED_INPUTS} AS features FROM design JOIN scalers USING (ride)"""

POOLED_DESIGN_MATRIX = f"""
WITH design AS (SELECT *, dense_rank() OVER (ORDER BY ride) - 1 AS ride_index FROM ({_split("")})),
scaler AS (SELECT complete, {_BOUNDS} FROM design WHERE complete AND split = 'train' GROUP BY ALL)
SELECT ride, ts, split, wait, {SCALED_INPUTS} AS features, ride_index,
       (SELECT count(DISTINCT ride) FROM design) AS n_rides
FROM design JOIN scaler USING (complete)"""
