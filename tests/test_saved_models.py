"""Tests that reloaded models forecast from their own features without target-day leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from slotcast.operators.features import build_design_matrix
from slotcast.plans.publishing import store_models
from slotcast.queries.forecasting_sql import TARGET_DAY_FEATURES
from slotcast.settings import TARGET_DAY
from slotcast.sources import files
from slotcast.sources.warehouse import Warehouse
from tests.comparing import run_sql
from tests.interrupting import SimulatedCrash, stop_at
from tests.test_linear_models import fit_reference_ridge


@pytest.fixture(scope="module")
def day_inputs(awkward_tables) -> pd.DataFrame:
    return (
        run_sql(awkward_tables, TARGET_DAY_FEATURES)
        .to_pandas()
        .sort_values(["ride", "ts"])
    )


def perturb_future_waits(features):
    wait = when(col("date") >= TARGET_DAY.day, 999.0).otherwise(col("wait"))
    return features.withColumn("wait", wait)


def test_save_models_is_atomic_at_every_crash_point(spark, store, monkeypatch):
    def save(value: int) -> None:
        df = spark.range(value, value + 1)
        store.save_models("pair", model=df, scaler=df)

    def load_ids() -> list[int]:
        return [
            store.current_models("pair").load(name).first().id
            for name in ("model", "scaler")
        ]

    with pytest.raises(FileNotFoundError):
        load_ids()
    save(1)
    crash_points = [(Warehouse, "save", 1), (Warehouse, "save", 2), (files, "touch", 1)]
    for crash_point in crash_points:
        with stop_at(monkeypatch, *crash_point), pytest.raises(SimulatedCrash):
            save(2)
        assert load_ids() == [1, 1]
    with stop_at(monkeypatch, files, "touch", after_it=True), pytest.raises(
        SimulatedCrash
    ):
        save(3)
    assert load_ids() == [3, 3]


def test_design_matrix_checks_only_selected_features_for_nulls(stored_features):
    df = stored_features.withColumn("avg_7d", lit(None).cast("double"))
    assert build_design_matrix(df, ["avg_7d"]).isEmpty()
    assert build_design_matrix(df, ["day_sin"]).count() == df.count()
