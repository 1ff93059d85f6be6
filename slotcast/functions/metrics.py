"""Forecast error metrics aggregated over the ``prediction`` and ``actual`` columns.

Rows where either column is null are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    when,
)

from slotcast.settings import TOLERANCES

ACCURACY_TOLERANCES = {f"accuracy{minutes:02d}": minutes for minutes in TOLERANCES}
SCORECARD_METRICS = ("mae", "mse", "rmse", "mape", "mape_acc", *ACCURACY_TOLERANCES)


def error_metrics(*names: str) -> list[Column]:
    """Return the named metrics as ``agg`` expressions. Spark computes shared aggregates once.

    ``mape`` divides the group's MAE, rounded to two decimals, by each actual value and treats
    closed slots as zero error. ``mape_standard`` is the conventional MAPE.
    ``baseline_mae`` and ``baseline_mse`` use the ``baseline`` column as the prediction.
    """
    actual = col("actual")
    error = col("prediction") - actual
    mae = avg(F.abs(error))
    mse = avg(error * error)
    inverse_actual = when(
        error.isNotNull(), coalesce(try_divide(lit(1.0), actual), lit(0.0))
    )
    mape = 100 * bround(mae, 2) * avg(inverse_actual)
    metrics = {
        "n": count(error),
        "mae": mae,
        "mse": mse,
        "rmse": sqrt(mse),
        "bias": avg(error),
        "mape": mape,
        "mape_acc": 100 - mape,
        "mape_standard": 100 * avg(F.abs(try_divide(error, actual))),
        "baseline_mae": avg(F.abs(col("baseline") - actual)),
        "baseline_mse": avg((col("baseline") - actual) ** 2),
    }
    for name, minutes in ACCURACY_TOLERANCES.items():
        metrics[name] = avg((F.abs(error) <= minutes).cast("double"))
    return [metrics[name].alias(name) for name in names]
