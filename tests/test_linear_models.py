"""Test linear models against a direct least-squares solution for each group."""

import numpy as np
import pandas as pd
import pytest
from slotcast.queries import training, training_sql
from slotcast.settings import FEATURES
from tests.comparing import assert_rows_equal, run_sql


def fit_reference_ridge(
    inputs: np.ndarray, waits: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    num_features = inputs.shape[1]
    augmented_inputs = np.vstack(
        [inputs - inputs.mean(axis=0), np.sqrt(penalty) * np.eye(num_features)]
    )
    targets = np.concatenate([waits - waits.mean(), np.zeros(num_features)])
    coefficients = np.linalg.lstsq(augmented_inputs, targets, rcond=1e-10)[0]
    return waits.mean() - inputs.mean(axis=0) @ coefficients, coefficients


def to_arrays(df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    inputs = (
        np.stack(df.features)
        if "features" in df
        else df[list(FEATURES)].to_numpy(float)
    )
    return inputs, df.wait.to_numpy()


def compute_error_metrics(
    df: pd.DataFrame, intercept: float, coefficients: np.ndarray
) -> dict:
    inputs, waits = to_arrays(df)
    errors = intercept + inputs @ coefficients - waits
    return {"mae": np.abs(errors).mean(), "rmse": np.sqrt((errors**2).mean())}


def fit_chronological_split(df: pd.DataFrame, penalty: float) -> dict:
    split_index = len(df) * 4 // 5
    train_df = df[:split_index].dropna()
    test_df = df[split_index:].dropna()
    intercept, coefficients = fit_reference_ridge(*to_arrays(train_df), penalty)
    counts = {"n_train": len(train_df), "n_test": len(test_df)}
    model = {"intercept": intercept, "coefficients": coefficients}
    return counts | model | compute_error_metrics(test_df, intercept, coefficients)


@pytest.mark.parametrize(
    ("query", "penalty"),
    [(training.fit_linear_by_ride, 0), (training.fit_ridge_by_ride, 1)],
)
def test_fit_by_ride(spark, awkward_tables, expected_features, query, penalty):
    fits = [
        {"ride": ride, **fit_chronological_split(ride_df, penalty)}
        for ride, ride_df in expected_features.groupby("ride")
    ]
    assert_rows_equal(query(spark, awkward_tables), pd.DataFrame(fits), slack=1e-7)


def test_fit_by_slot(spark, awkward_tables, expected_features):
    minute = expected_features.ts.dt.hour * 60 + expected_features.ts.dt.minute
    fits = [
        {
            "ride": ride,
            "minute_of_day": minute_of_day,
            **fit_chronological_split(slot_df, 1),
        }
        for (ride, minute_of_day), slot_df in expected_features.groupby(
            ["ride", minute]
        )
    ]
    assert_rows_equal(
        training.fit_ridge_by_slot(spark, awkward_tables),
        pd.DataFrame(fits),
        slack=1e-7,
    )


def test_walk_forward_uses_only_earlier_months(
    spark, awkward_tables, expected_features
):
    fits = []
    for ride, ride_df in expected_features.dropna().groupby("ride"):
        months = ride_df.date.map(lambda day: day.replace(day=1))
        for month in months.unique()[1:]:
            train_df = ride_df[months < month]
            test_df = ride_df[months == month]
            counts = {
                "ride": ride,
                "month": month,
                "n_train": len(train_df),
                "n_test": len(test_df),
            }
            fits.append(
                counts
                | compute_error_metrics(
                    test_df, *fit_reference_ridge(*to_arrays(train_df), 1)
                )
            )
    assert_rows_equal(
        training.walk_forward_ridge(spark, awkward_tables),
        pd.DataFrame(fits),
        slack=1e-7,
    )


def test_pooled_ridge_matches_fit_with_explicit_one_hot_encoding(spark, awkward_tables):
    design_df = run_sql(awkward_tables, training_sql.POOLED_DESIGN_MATRIX).to_pandas()
    train_df = design_df[design_df.split == "train"]
    rides = sorted(design_df.ride.unique())
    inputs, waits = to_arrays(train_df)
    intercept, weights = fit_reference_ridge(
        np.hstack([inputs, np.eye(len(rides))[train_df.ride_index]]), waits, 1
    )
    terms = {
        "kind": ["intercept"] + ["feature"] * len(FEATURES) + ["ride"] * len(rides),
        "name": ["intercept", *FEATURES, *rides],
        "coefficient": [intercept, *weights],
    }
    assert_rows_equal(
        training.fit_pooled_ridge(spark, awkward_tables),
        pd.DataFrame(terms),
        slack=1e-7,
    )
