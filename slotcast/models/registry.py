"""Validate models saved under ride labels, select the latest versions and match them to rides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    forall,
    get,
    lit,
    transform,
    try_element_at,
    when,
)

from slotcast.functions.names import ride_label
from slotcast.functions.numbers import is_finite
from slotcast.operators.ordering import get_latest_per_key
from slotcast.settings import FEATURES


def _is_finite_array(col_name: str, length: Column | int) -> Column:
    """Check that an array column has exactly ``length`` values, all of them finite."""
    return (array_size(col_name) == length) & forall(col_name, is_finite)


def validate_models(models_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each model's first failed check, or null if it is valid."""
    shape = col("shape")
    layer_sizes = transform(
        shape,
        lambda width, index: (width + 1.0) * coalesce(get(shape, index + 1), lit(0)),
    )
    n_weights = aggregate(layer_sizes, lit(0.0), lambda total, size: total + size)
    checks = {
        "bad_scaler": _is_finite_array("scale_min", len(FEATURES))
        & _is_finite_array("scale_max", len(FEATURES)),
        "bad_shape": (get(shape, 0) == len(FEATURES))
        & (try_element_at(shape, lit(-1)) == 1)
        & forall(shape, lambda width: width > 0),
        "bad_weights": _is_finite_array("weights", n_weights),
    }
    failure_reasons = [
        when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    ]
    return models_df.withColumn("reason", coalesce(*failure_reasons))


def get_valid_models(models_df: DataFrame) -> DataFrame:
    """Return the saved models that pass validation."""
    return validate_models(models_df).filter(col("reason").isNull()).drop("reason")


def get_invalid_models(models_df: DataFrame) -> DataFrame:
    """Return the saved models that fail validation, each with its ``reason``."""
    return validate_models(models_df).filter(col("reason").isNotNull())


def get_latest_models(models_df: DataFrame) -> DataFrame:
    """Return the latest saved model per ride label, breaking ties by highest ``model_id``."""
    return get_latest_per_key(models_df, ["ride_label"], ["saved_at", "model_id"])


def with_ride_labels(rides_df: DataFrame) -> DataFrame:
    """Add the ``ride_label`` under which each ride's model is saved."""
    return rides_df.withColumn("ride_label", ride_label(col("ride")))


def join_rides_to_models(rides_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return each distinct ride's latest valid model, its ``state`` and its label's ride count."""
    validated_df = validate_models(models_df).select(
        "ride_label",
        "model_id",
        "model",
        "saved_at",
        col("reason").isNull().alias("usable"),
    )
    current_models_df = get_latest_per_key(
        validated_df, ["ride_label"], ["usable", "saved_at", "model_id"]
    )
    labelled_df = with_ride_labels(rides_df)
    is_usable = col("usable")
    label_counts_df = labelled_df.groupBy("ride_label").agg(
        count("*").alias("n_rides_with_label")
    )
    return (
        labelled_df.join(label_counts_df, "ride_label")
        .join(current_models_df, "ride_label", "left")
        .select(
            "ride",
            "ride_label",
            *[when(is_usable, col(name)).alias(name) for name in ("model_id", "model")],
            when(is_usable, "ready")
            .when(~is_usable, "unusable")
            .otherwise("missing")
            .alias("state"),
            "n_rides_with_label",
        )
    )
