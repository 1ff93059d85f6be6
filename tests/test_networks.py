"""Test network training and resumption, and hyperparameter search validity and reproducibility."""

from inspect import isfunction, signature

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from slotcast.models import network, perceptron
from slotcast.queries import forecasting, training
from slotcast.queries.forecasting_sql import TARGET_DAY_FEATURES
from slotcast.settings import FEATURES, SearchBudget

TINY = SearchBudget(trials=2, epochs=1)
SMALL = SearchBudget(trials=2, epochs=2)


def predict_with_saved_network(model, df) -> np.ndarray:
    scale_range = np.subtract(model.scale_max, model.scale_min)
    inputs = (df[model.feature_names].to_numpy() - model.scale_min) / np.where(
        scale_range, scale_range, 1
    )
    return perceptron.forward(inputs, np.array(model.weights), model.shape)


def test_queries_default_to_full_search_budget():
    queries = [*vars(training).values(), *vars(forecasting).values()]
    query_params = [
        signature(query).parameters for query in queries if isfunction(query)
    ]
    defaults = [
        params["budget"].default
        for params in query_params
        if {"spark", "budget"} <= set(params)
    ]
    assert defaults == [SearchBudget(trials=30, epochs=50)] * 8


def make_backprop_buffers(
    weights: np.ndarray, shape: list[int], dropout: float, batch_size: int
):
    """Return one network's backpropagation buffers and the gradient vector they write to."""
    buffer = np.array([[weights], [weights]])
    layer_weights, layer_gradients = (
        perceptron._layer_views(part, shape) for part in buffer
    )
    return (
        perceptron._Backpropagation(
            layer_weights, layer_gradients, np.array([dropout]), batch_size
        ),
        buffer[1, 0],
    )


def test_dropout_zeroes_expected_fraction_and_rescales_remaining_units():
    backprop, _ = make_backprop_buffers(np.zeros(113), [3, 8, 8, 1], 0.3, 4000)
    backprop.draw_masks(np.random.default_rng(0))
    masks = backprop.masks[:, 0, :-1]
    assert masks.shape == (2, 8, 4000) and np.unique(masks) == pytest.approx(
        [0, 1 / 0.7]
    )
    np.testing.assert_allclose((masks == 0).mean(axis=2), 0.3, atol=0.03)
    assert (backprop.masks[:, 0, -1] == 1).all()


def test_gradient_with_dropout_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(
        perceptron, "_zeros", lambda *shape: np.zeros(shape, np.float64)
    )
    rng = np.random.default_rng(0)
    shape = [3, 4, 4, 1]
    inputs, targets, weights = (rng.normal(size=size) for size in ((8, 3), 8, 41))
    backprop, gradient = make_backprop_buffers(weights, shape, 0.5, 8)
    backprop.draw_masks(rng)

    def loss(weights: np.ndarray) -> float:
        *hidden_layers, output_layer = perceptron._layer_views(weights, shape)
        activations = inputs
        for layer, mask in zip(hidden_layers, backprop.masks[:, 0, :-1], strict=True):
            activations = np.maximum(activations @ layer[:-1] + layer[-1], 0) * mask.T
        return np.mean(
            (activations @ output_layer[:-1, 0] + output_layer[-1] - targets) ** 2
        )

    backprop.run(np.column_stack([inputs, np.ones(8)]), targets)
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(41)
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-5)


def test_training_step_does_not_slice_buffers(monkeypatch):
    slice_calls = []

    class SliceTrackingArray(np.ndarray):
        def __getitem__(self, index):
            slice_calls.append(index)
            return super().__getitem__(index)

    monkeypatch.setattr(
        perceptron, "_zeros", lambda *shape: np.zeros(shape).view(SliceTrackingArray)
    )
    backprop, gradient = make_backprop_buffers(np.ones(41), [3, 4, 4, 1], 0.0, 8)
    slice_calls.clear()
    backprop.draw_masks(np.random.default_rng(0))
    backprop.run(np.ones((8, 4)), np.zeros(8))
    assert gradient.all() and not slice_calls


def test_training_matches_reference_adam_with_numerical_gradients():
    rng = np.random.default_rng(0)
    shape = [3, 4, 4, 1]
    inputs, targets, initial_weights = (
        rng.normal(size=size) for size in ((8, 3), 8, 41)
    )

    def loss(weights: np.ndarray, indices: np.ndarray) -> float:
        return np.mean(
            (perceptron.forward(inputs[indices], weights, shape) - targets[indices])
            ** 2
        )

    permutations = [np.random.default_rng(epoch).permutation(8) for epoch in range(5)]
    expected, first_moment, second_moment = initial_weights, 0, 0
    for step, indices in enumerate(
        (batch for order in permutations for batch in np.split(order, [5])), 1
    ):
        deltas = 1e-6 * np.eye(len(initial_weights))
        loss_diffs = [
            loss(expected + delta, indices) - loss(expected - delta, indices)
            for delta in deltas
        ]
        gradient = np.array(loss_diffs) / 2e-6
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7
        expected = expected - 0.01 * first_moment / (1 - 0.9**step) / denominator

    hyperparams = {"dropout": 0.0, "learning_rate": 0.01, "batch_size": 5}
    stack = perceptron.NetworkStack(
        shape, [hyperparams], [np.outer(initial_weights, [1, 0, 0])]
    )
    for epoch in range(5):
        stack.run_epoch(inputs, targets, epoch, np.random.default_rng(epoch))
    np.testing.assert_allclose(stack.states[0, :, 0], expected, atol=1e-4)


def test_stacked_training_exactly_matches_individual_training():
    rng = np.random.default_rng(0)
    shape = [14, 32, 32, 32, 1]
    inputs = rng.random((4000, 14))
    targets = rng.normal(20, 5, 4000)
    hyperparams = [
        {"dropout": n / 8, "learning_rate": n / 500, "batch_size": 32}
        for n in (1, 2, 3)
    ]
    initial_states = [perceptron.initialize_state(shape, rng) for _ in hyperparams]

    def train_stack(subset: slice) -> np.ndarray:
        stack = perceptron.NetworkStack(
            shape, hyperparams[subset], initial_states[subset]
        )
        stack.run_epoch(inputs, targets, 0, np.random.default_rng(1))
        return stack.states

    individual_states = np.concatenate([train_stack(slice(i, i + 1)) for i in range(3)])
    assert (train_stack(slice(3)) == individual_states).all() and not (
        individual_states == initial_states
    ).all()


def test_sampled_trials_are_unique_and_cover_search_space(spark):
    rides_df = spark.createDataFrame([("A",), ("B",), ("C",)], "ride string")
    trials = network.sample_trials(rides_df, ["ride"], 30).toPandas()
    assert len(trials) == 90 and not trials.duplicated(list(network.SETTINGS)).any()
    assert set(trials.layers) == {2, 3, 4, 5, 6}
    assert set(trials.units) == set(trials.batch_size) == {32, 64, 128}
    assert (
        trials.dropout.between(0.1, 0.5).all()
        and trials.learning_rate.between(1e-4, 1e-2).all()
    )
    assert (trials.learning_rate < 1e-3).sum() == 45


def test_untuned_networks_outperform_mean_baseline(spark, supplied_tables):
    results = training.fit_network_by_ride(spark, supplied_tables, SMALL).toPandas()
    assert (
        np.isfinite(results.prediction).all()
        and not results.duplicated(["ride", "ts"]).any()
    )
    errors = {
        name: ((results[name] - results.actual) ** 2).sum()
        for name in ("prediction", "baseline")
    }
    assert errors["prediction"] < 0.8 * errors["baseline"]


@pytest.mark.parametrize(
    "query", [training.train_ride_networks, training.train_pooled_network]
)
def test_tuned_networks_outperform_mean_baseline(spark, supplied_tables, query):
    scores = query(spark, supplied_tables, SMALL).toPandas()
    assert len(scores) and scores.ride.is_unique and scores.notna().all(axis=None)
    assert scores.mse.sum() < 0.8 * scores.baseline_mse.sum()


def make_synthetic_rides(spark, num_rides: int):
    """Return data whose wait depends on the ride and one feature, plus a small-network trial."""
    ride_index = col("id") % num_rides
    feature = col("id") % 7 / 7
    features_df = spark.range(num_rides * 400).select(
        ride_index.alias("ride_index"),
        col("id").alias("ts"),
        array_repeat(feature, len(FEATURES)).alias("features"),
        (10.0 * (ride_index % 3) + 5 * feature).alias("wait"),
    )
    hyperparams = {
        **network.DEFAULT_SETTINGS,
        "trial": 0,
        "layers": 2,
        "units": 32,
        "dropout": 0.1,
    }
    trial_df = spark.range(1).select(
        *[lit(value).alias(name) for name, value in hyperparams.items()]
    )
    return features_df, trial_df


def test_learning_curves_have_one_point_per_epoch(spark, awkward_tables):
    curves = training.network_learning_curves(
        spark, awkward_tables, SearchBudget(epochs=3)
    ).toPandas()
    for _, curve in curves.groupby("ride"):
        assert sorted(curve.epoch) == [1, 2, 3]
        assert (
            curve.is_lowest == (curve.validation_mae == curve.validation_mae.min())
        ).all()
    assert curves.ride.nunique() == 4


def test_search_can_select_best_trial_by_validation_mae(spark, awkward_tables):
    budget = SearchBudget(trials=4, epochs=1, judged_by="validation_mae")
    trials = training.search_network_settings(spark, awkward_tables, budget).toPandas()
    best_mae = trials[trials.is_best].set_index("ride").validation_mae
    assert best_mae.to_dict() == trials.groupby("ride").validation_mae.min().to_dict()
