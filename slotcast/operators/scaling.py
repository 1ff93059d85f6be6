"""Min-max scaling fitted on training rows only, either per ride or pooled across rides."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, posexplode, when, zip_with

from slotcast.operators.features import build_design_matrix
from slotcast.operators.ordering import with_row_index
from slotcast.operators.splits import Extent, split_by_date, get_train_rows
from slotcast.runtime import materialize, run_concurrently, with_join_hint
from slotcast.settings import FEATURES, TRAIN_DAYS

_FEATURE_INDICES = range(len(FEATURES))
# Bounds are attached as scalar columns to keep the generated code small enough to compile.
_BOUND_EXPRS = {
    **{f"low_{i}": f"scale_min[{i}]" for i in _FEATURE_INDICES},
    **{f"range_{i}": f"scale_range[{i}]" for i in _FEATURE_INDICES},
}


def scaler_aggregates(num_features: int = len(FEATURES)) -> list[Column]:
    """Return the aggregate expressions that fit a scaler on training rows."""

    def aggregate_features(agg_name: str) -> Column:
        elements_sql = ", ".join(
            f"{agg_name}(features[{i}])" for i in range(num_features)
        )
        return F.expr(f"array({elements_sql})").alias(f"scale_{agg_name}")

    summary_aggs = count("*").alias("n_train"), avg("wait").alias("baseline")
    return [aggregate_features("min"), aggregate_features("max"), *summary_aggs]


def fit_scalers(
    design_df: DataFrame, group_cols: Sequence[str], num_features: int = len(FEATURES)
) -> DataFrame:
    """Compute ``scale_min``, ``scale_max``, ``n_train`` and ``baseline`` (mean wait) per group."""
    return (
        get_train_rows(design_df)
        .groupBy(*group_cols)
        .agg(*scaler_aggregates(num_features))
        .filter(col("n_train") > 0)
    )


def explode_scalers(scalers_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode scalers into one row per group and feature."""
    feature_names = posexplode(lit(list(FEATURES))).alias("feature_index", "feature")
    bounds = [
        get(name, "feature_index").alias(name) for name in ("scale_min", "scale_max")
    ]
    return scalers_df.select("*", feature_names).select(
        *group_cols, "feature", "feature_index", *bounds, "n_train"
    )


def scale_ranges() -> Column:
    """Return each feature's divisor. Features constant in training use 1, so are only shifted."""
    return zip_with(
        "scale_min",
        "scale_max",
        lambda low, high: when(high > low, high - low).otherwise(1.0),
    )


def _scale_features(df: DataFrame) -> DataFrame:
    elements_sql = ", ".join(
        f"(features[{i}] - low_{i}) / range_{i}" for i in _FEATURE_INDICES
    )
    return df.withColumn("features", F.expr(f"array({elements_sql})")).drop(
        *_BOUND_EXPRS
    )


def _select_bounds(scalers_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    ranges_df = scalers_df.withColumn("scale_range", scale_ranges())
    return ranges_df.selectExpr(
        *group_cols, *[f"{expr} AS {name}" for name, expr in _BOUND_EXPRS.items()]
    )


def apply_scalers(
    design_df: DataFrame, scalers_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Min-max scale ``features`` per group without clipping. Groups with no scaler are dropped."""
    if group_cols:
        return _scale_features(
            design_df.join(
                with_join_hint(_select_bounds(scalers_df, group_cols)), list(group_cols)
            )
        )
    bounds = _select_bounds(scalers_df, group_cols).first()
    if bounds is None:
        return design_df.limit(0)
    return _scale_features(
        design_df.withColumns({name: lit(bounds[name]) for name in _BOUND_EXPRS})
    )


@dataclass(frozen=True)
class PooledDesign:
    """Inputs for a single model pooled across all rides.

    The one-hot ride encoding is stored sparsely as an index (``ride_index``) and a size
    (``n_rides``); a dense encoding would add one value per ride to every row.
    """

    rows: DataFrame
    scaler: DataFrame
    rides: DataFrame
    n_rides: int


def build_pooled_design(
    features_df: DataFrame, train_days: int = TRAIN_DAYS
) -> PooledDesign:
    """Split all rides at one cutoff date, apply a shared scaler and index the rides by name."""
    extent = Extent.of(features_df)
    design_df = build_design_matrix(split_by_date(features_df, extent, train_days))
    distinct_rides_df = features_df.filter(extent.among_first(1)).select("ride")
    scaler_df, rides_df = run_concurrently(
        features_df.sparkSession,
        lambda: materialize(fit_scalers(design_df, [])),
        lambda: with_row_index(distinct_rides_df, ["ride"], "ride_index"),
    )
    scaled_df = apply_scalers(design_df, scaler_df, []).join(rides_df, "ride", "left")
    return PooledDesign(scaled_df, scaler_df, rides_df, extent.entities)
