"""Tests that networks trained in one task share work and match independently trained networks."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from slotcast.models import groups, network, perceptron
from slotcast.operators.scaling import fit_scalers


def make_small_stack(
    layers: int, units: int, batch_size: int
) -> perceptron.NetworkStack:
    shape = [3, *[units] * layers, 1]
    settings = {"dropout": 0.3, "learning_rate": 0.01, "batch_size": batch_size}
    state = perceptron.initialize_state(shape, np.random.default_rng(0))
    return perceptron.NetworkStack(shape, [settings], [state])


def run_reference_epoch(
    stack: perceptron.NetworkStack, inputs: np.ndarray, targets: np.ndarray
) -> int:
    """Run the first epoch, sampling dropout masks per step, and return the random draw count."""
    rng = np.random.default_rng(1)
    batch_size = stack._batch_size
    n_draws = 0
    indices = rng.permutation(len(targets))
    layers = [perceptron._layer_views(stack._memory[i], stack._shape) for i in (0, 3)]
    for step, batch_indices in enumerate(
        np.split(indices, range(batch_size, len(indices), batch_size)), 1
    ):
        backprop = perceptron._Backpropagation(
            *layers, stack._dropouts, len(batch_indices)
        )
        backprop.draw_masks(rng)
        backprop.run(
            np.pad(inputs[batch_indices], ((0, 0), (0, 1)), constant_values=1),
            targets[batch_indices],
        )
        stack._adam_step(step)
        n_draws += backprop.n_draws
    return n_draws


@pytest.mark.parametrize("lot", [7, 1000])
def test_stacks_share_random_draws(monkeypatch, lot):
    monkeypatch.setattr(perceptron, "_DRAWN_AT_ONCE", lot)
    inputs = np.random.default_rng(0).random((301, 3), np.float32)
    targets = inputs.sum(axis=1)
    configs = [(2, 8, 32), (4, 16, 64), (3, 8, 20)]
    reference_stacks, shared_stacks = (
        [make_small_stack(*config) for config in configs] for _ in range(2)
    )
    required_draws = [
        run_reference_epoch(stack, inputs, targets) for stack in reference_stacks
    ]

    rng, draw_counts = np.random.default_rng(1), []

    def random_raw(count: int) -> np.ndarray:
        draw_counts.append(count)
        return rng.bit_generator.random_raw(count)

    bit_generator = SimpleNamespace(random_raw=random_raw)
    rng_spy = SimpleNamespace(permutation=rng.permutation, bit_generator=bit_generator)
    perceptron.train_epoch(
        {stack: [0] for stack in shared_stacks}, [(inputs, targets)], 0, rng_spy
    )
    assert all(
        (expected.states == actual.states).all()
        for expected, actual in zip(reference_stacks, shared_stacks)
    )
    assert (
        max(required_draws)
        <= sum(draw_counts)
        < max(required_draws) + lot
        < sum(required_draws)
    )


def test_grouped_training_matches_per_ride_training(spark, monkeypatch):
    # Synthetic rides: the last has fewer rows, one has a null name, and one uses fewer units.
    design = spark.range(7 * 162 + 100).selectExpr(
        "nullif(string(id div 162), '3') AS ride",
        "id AS ts",
        "true AS trains",
        "array(sin(id), cos(id * id)) AS features",
        "double(id % 37) AS wait",
    )
    plans = network.build_default_plans(fit_scalers(design, ["ride"], 2))
    plans = plans.withColumn("units", expr("if(ride = '5', 32, 64)"))
    monkeypatch.setattr(network, "task_count", lambda *_: 1)
    networks = network.fit_networks(design, plans, 2).withColumn(
        "task", spark_partition_id()
    )
    models = groups.to_records(networks.toArrow())
    assert len(models) == 8 and {model["task"] for model in models} == {0, 1}

    packed = network.pack_rides(design).toArrow()
    rows_by_ride = {
        key["ride"]: rows for key, rows in groups.iter_subgroups(packed, ["ride"])
    }
    for model in models:
        dataset = network.RideDataset(rows_by_ride[model["ride"]], model)
        learning_curve = []
        for [state] in network.train_stacks([[(dataset, model)]], range(2)):
            learning_curve.append(
                dataset.mae(dataset.validation, state[:, 0].copy(), model)
            )
        assert (model["weights"] == state[:, 0]).all() and list(
            model["learning_curve"]
        ) == learning_curve


@pytest.fixture
def design(spark):
    """Return synthetic rides: one has no training rows, one no test rows, and one a null name."""
    return spark.range(8 * 200).selectExpr(
        "nullif(string(id % 8), '2') AS ride",
        "id AS ts",
        "id % 8 = 1 OR (id % 8 > 1 AND id < 1200) AS trains",
        "array(sin(id), cos(id * id)) AS features",
        "double(id % 37) AS wait",
    )
