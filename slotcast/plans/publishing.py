"""Upsert saved models and issued forecasts into their tables, and score the forecasts.

Both upserts keep the latest record per key, so they are idempotent and independent of input order
and batching.
"""

from datetime import date

from pyspark.sql import DataFrame

from slotcast.models import registry
from slotcast.operators import scorecards
from slotcast.operators.panel import fill_missing_slots, with_live_waits
from slotcast.runtime import run_concurrently
from slotcast.sources.inputs import SCHEMAS, require_columns
from slotcast.sources.warehouse import Warehouse


def store_models(store: Warehouse, saved_models: DataFrame) -> None:
    """Upsert the latest valid model for each label and quarantine invalid models."""
    require_columns(saved_models, SCHEMAS["ride_models"], "the saved models")

    def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return registry.get_latest_models(stored.unionByName(updates))

    def merge_distinct(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return stored.unionByName(updates).distinct()

    run_concurrently(
        store.spark,
        lambda: store.models.upsert(
            registry.get_valid_models(saved_models), merge_latest
        ),
        lambda: store.unusable_models.upsert(
            registry.get_invalid_models(saved_models), merge_distinct
        ),
    )


def publish_forecasts(store: Warehouse, issued_forecasts: DataFrame) -> None:
    """Upsert the latest prediction per ride, model and slot, rewriting only the affected dates."""
    require_columns(
        issued_forecasts, SCHEMAS["issued_forecasts"], "the issued forecasts"
    )

    def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return scorecards.get_latest_forecasts(stored.unionByName(updates))

    store.forecasts.upsert(
        scorecards.normalize_forecasts(issued_forecasts), merge_latest
    )


def score_forecasts(store: Warehouse) -> DataFrame:
    """Evaluate the published forecasts against the stored panel; save and return the scorecards."""
    months = {
        date.fromisoformat(day).replace(day=1) for day in store.forecasts.partitions()
    }
    actuals = fill_missing_slots(with_live_waits(store.panel.read(months)))
    pairs = scorecards.join_actuals(store.forecasts.read(), actuals)
    scores = scorecards.compute_scorecard(pairs, ["ride", "model"], "mape_standard")
    return store.save_scorecard("forecasts", scores, per_ride=True)
