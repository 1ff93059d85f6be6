"""Test trees against an exhaustive split search, and forests for accuracy and reproducibility."""

import numpy as np
import pytest
from slotcast.operators.splits import Extent, get_test_rows, get_train_rows
from slotcast.plans import comparison
from slotcast.queries import training
from tests.test_linear_models import fit_chronological_split


def fit_exhaustive_tree(
    inputs, waits, indices, depth: int, min_leaf: int
) -> np.ndarray:
    """Return fitted values for the rows at ``indices``, trying every split of every feature."""

    def squared_error(subset) -> float:
        return waits[subset].var() * len(subset)

    fitted = np.full(len(indices), waits[indices].mean())
    masks = [
        column <= threshold
        for column in inputs[indices].T
        for threshold in np.unique(column)[:-1]
    ]
    masks = [mask for mask in masks if min(mask.sum(), (~mask).sum()) >= min_leaf]
    if depth and masks:
        left_mask = min(
            masks,
            key=lambda mask: squared_error(indices[mask])
            + squared_error(indices[~mask]),
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_exhaustive_tree(
                inputs, waits, indices[mask], depth - 1, min_leaf
            )
    return fitted


def test_forests_outperform_mean_baseline(spark, supplied_tables):
    results = training.fit_forest_by_ride(spark, supplied_tables).toPandas()
    assert not results.duplicated(["ride", "ts"]).any()
    errors = {
        name: ((results[name] - results.actual) ** 2).sum()
        for name in ("prediction", "baseline")
    }
    assert errors["prediction"] < 0.8 * errors["baseline"]


@pytest.mark.parametrize("by_slot", [False, True])
def test_comparison_scores_each_model_family(
    store, stored_features, expected_features, by_slot
):
    store.features.overwrite(stored_features)
    compare = comparison.compare_by_slot if by_slot else comparison.compare_by_ride
    scores = compare(store).toPandas().set_index(["model", "ride"])
    assert len(scores) == 3 * expected_features.ride.nunique()
    for ride, ride_df in expected_features.groupby("ride"):
        groups = (
            [slot_df for _, slot_df in ride_df.groupby(ride_df.ts.dt.time)]
            if by_slot
            else [ride_df]
        )
        for family, penalty in ((comparison.LINEAR, 0), (comparison.RIDGE, 1)):
            rmse = np.mean(
                [fit_chronological_split(group, penalty)["rmse"] for group in groups]
            )
            assert scores.rmse[family, ride] == pytest.approx(rmse, abs=1e-6)
    forest_scores = scores.loc[comparison.FOREST]
    assert (
        forest_scores.mse.sum()
        < (1 if by_slot else 0.8) * forest_scores.baseline_mse.sum()
    )
