"""Hyperparameter sampling, training and inference for one neural network per ride.

Training is driven by a table of *plans*: one row per ride and trial, with the ride's scaler and the
trial's hyperparameters. A fitted network is its plan plus ``shape`` and ``weights``.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from slotcast.functions.numbers import finite_or_null
from slotcast.models import groups, perceptron
from slotcast.models.groups import Record
from slotcast.operators.splits import get_train_rows
from slotcast.runtime import task_count
from slotcast.settings import FEATURES, SEED, TRAIN_SHARE

# Default hyperparameters, followed by the search space for tuning.
DEFAULT_SETTINGS = {
    "layers": 5,
    "units": 64,
    "dropout": 0.3,
    "learning_rate": 0.01,
    "batch_size": 32,
}
LAYERS = (2, 3, 4, 5, 6)
UNITS = (32, 64, 128)
DROPOUT_RANGE = (0.1, 0.5)
LEARNING_RATE_RANGE = (0.0001, 0.01)
BATCH_SIZES = (32, 64, 128)

SETTINGS = tuple(DEFAULT_SETTINGS)
# Number of learning rates tried for each sampled combination of layers, units and batch size.
TRIALS_PER_SHAPE = 3
# Maximum number of weights per stack, so that it fits in the CPU cache.
STACK_WEIGHTS = 70_000

# A fit takes minutes, so use enough tasks to make hash collisions rare when there are few rides.
TASKS_PER_CORE = 16
# Target rides per task when there are many rides. A task trains at most twice this many at once.
TEAM_RIDES = 6
# Rows per scoring batch, small enough for a layer's output to fit in the CPU cache.
_SCORED_AT_ONCE = 1024

_FITTED = "validation_mae double, learning_curve array<double>, shape array<int>, weights array<double>"


def build_default_plans(scalers: DataFrame) -> DataFrame:
    """Build one plan per ride with the default hyperparameters."""
    default_cols = {name: lit(value) for name, value in DEFAULT_SETTINGS.items()}
    return scalers.withColumns({"trial": lit(0), **default_cols})


def sample_trials(df: DataFrame, key_cols: Sequence[str], trials: int) -> DataFrame:
    """Sample ``trials`` hyperparameter sets per row by random search (Bergstra and Bengio, 2012).

    Samples are derived from hashes of the key, so they are deterministic and all trials can run in
    parallel. Sampling is stratified so that even a short search covers the search space: each trial
    takes its learning rate from its own interval, and depths, widths and batch sizes are assigned
    round-robin from a random offset. Each shape is tried with a low, medium and high learning rate.
    """

    def hash_uniform(name: str, *extra_keys: str) -> Column:
        return (
            pmod(xxhash64(*key_cols, *extra_keys, lit(name), lit(SEED)), lit(2**30))
            / 2**30
        )

    def pick_round_robin(name: str, options: Sequence[int], index: Column) -> Column:
        offset = floor(hash_uniform(name) * len(options))
        return lit(list(options))[((offset + index) % len(options)).cast("int")]

    (min_dropout, max_dropout), (min_lr, max_lr) = DROPOUT_RANGE, LEARNING_RATE_RANGE
    lr_quantile = (col("trial") + hash_uniform("learning_rate", "trial")) / trials
    shape_id = col("trial") % math.ceil(trials / TRIALS_PER_SHAPE)
    trials_df = df.withColumn("trial", explode(sequence(lit(0), lit(trials - 1))))
    return trials_df.withColumns(
        {
            "layers": pick_round_robin("layers", LAYERS, shape_id),
            "units": pick_round_robin("units", UNITS, shape_id),
            "dropout": min_dropout
            + (max_dropout - min_dropout) * hash_uniform("dropout", "trial"),
            "learning_rate": min_lr * F.pow(lit(max_lr / min_lr), lr_quantile),
            "batch_size": pick_round_robin(
                "batch_size", BATCH_SIZES, shape_id + floor(shape_id / len(UNITS))
            ),
        }
    )


def assign_stacks(
    trials: DataFrame, key_cols: Sequence[str], match_cols: Sequence[str] = ()
) -> DataFrame:
    """Group each search's same-shape trials into stacks, numbered by descending cost.

    Trials in the same ``stack`` also have equal values in ``match_cols``.
    """
    shape_cols = ["layers", "units", "batch_size", *match_cols]
    units = col("units")
    n_weights = ((col("layers") - 1) * units + len(FEATURES)) * units
    trial_index = (
        row_number().over(Window.partitionBy(*key_cols, *shape_cols).orderBy("trial"))
        - 1
    )
    chunk_id = floor(trial_index / greatest(floor(STACK_WEIGHTS / n_weights), lit(1)))
    stack_size = count("*").over(Window.partitionBy(*key_cols, *shape_cols, "part"))
    # One Adam step costs about as much as processing 32 rows of a batch.
    cost = stack_size * n_weights * (1 + 32 / col("batch_size"))
    cost_df = trials.withColumn("part", chunk_id).withColumn("cost", cost)
    cost_window = Window.partitionBy(*key_cols).orderBy(
        desc("cost"), *shape_cols, "part"
    )
    return cost_df.withColumn("stack", dense_rank().over(cost_window) - 1)


def network_shape(hyperparams: Record, n_inputs: int = len(FEATURES)) -> list[int]:
    """Return the layer widths for a trial's hyperparameters."""
    return [n_inputs, *[hyperparams["units"]] * hyperparams["layers"], 1]


def _scale_inputs(inputs: np.ndarray, scaler: Record) -> np.ndarray:
    scale_min = scaler["scale_min"]
    scale_max = scaler["scale_max"]
    return (inputs - scale_min) / np.where(
        scale_max == scale_min, 1.0, scale_max - scale_min
    )


def pack_rides(features_df: DataFrame) -> DataFrame:
    """Pack rows for ``RideDataset``. The date split allows at most 84,084 training rows per ride."""
    return groups.pack_rows(
        features_df.select("ride", "ts", "trains", "features", "wait"), ["ride"]
    )


class RideDataset:
    """One ride's scaled data within a task, split into training, validation and test sets.

    The last fifth of the training rows by ``ts`` is held out for validation.
    """

    def __init__(self, packed: groups.Rows, scaler: Record) -> None:
        table = groups.unpack_rows(packed).sort_by(
            [("trains", "descending"), ("ts", "ascending")]
        )
        self.inputs = _scale_inputs(groups.to_matrix(table), scaler)
        self.waits = groups.to_vector(table, "wait")
        n_train = int(groups.to_vector(table, "trains").sum())
        self.n_fit = int(n_train * TRAIN_SHARE)
        self.n_test = table.num_rows - n_train
        self.validation = slice(self.n_fit, n_train)
        self.test = slice(n_train, None)

    def shape(self, plan: Record) -> list[int]:
        """Return the layer widths of a plan's network for this dataset."""
        return network_shape(plan, self.inputs.shape[1])

    def mae(self, split: slice, weights: np.ndarray, plan: Record) -> float | None:
        """Return the MAE on a split, predicting in the weights' dtype; None if empty or non-finite."""
        inputs = self.inputs[split].astype(weights.dtype)
        shape = self.shape(plan)
        if not len(inputs):
            return None
        batches = np.array_split(inputs, math.ceil(len(inputs) / _SCORED_AT_ONCE))
        predictions = np.concatenate(
            [perceptron.forward(batch, weights, shape) for batch in batches]
        )
        error = np.abs(predictions - self.waits[split]).mean()
        return error if np.isfinite(error) else None


FitSpec = tuple[RideDataset, Record]


def get_task_count(spark: SparkSession, n_rides: int) -> int:
    """Return the number of tasks to partition rides across.

    Rides in a task train together as one ``team``. More rides produce more teams, not larger ones.
    """
    return max(task_count(spark, TASKS_PER_CORE), math.ceil(n_rides / TEAM_RIDES))


def iter_fit_batches(
    packed: pa.Table, task_plans: Sequence[Record]
) -> Iterator[list[FitSpec]]:
    """Yield a task's (dataset, plan) pairs in batches with a bounded number of rides."""
    for ride_batch in batched(groups.iter_subgroups(packed, ["ride"]), 2 * TEAM_RIDES):
        specs = []
        for key, ride_rows in ride_batch:
            if ride_plans := [
                plan for plan in task_plans if plan["ride"] == key["ride"]
            ]:
                specs += zip(repeat(RideDataset(ride_rows, ride_plans[0])), ride_plans)
        yield specs


def _build_stack(specs: Sequence[FitSpec], start_epoch: int) -> perceptron.NetworkStack:
    datasets, plans = zip(*specs, strict=True)
    shape = datasets[0].shape(plans[0])
    states = [
        (
            perceptron.deserialize_state(plan["state"])
            if start_epoch
            else perceptron.initialize_state(
                shape, np.random.default_rng([SEED, 0, plan["trial"]])
            )
        )
        for plan in plans
    ]
    return perceptron.NetworkStack(shape, plans, states)


def train_stacks(
    stack_specs: Sequence[Sequence[FitSpec]], epochs: range
) -> Iterator[list[np.ndarray]]:
    """Train each list of fit specs as a stack, yielding all network states after each epoch.

    All datasets must have the same ``n_fit``. If ``epochs`` does not start at 0, each plan resumes
    from its stored ``state``. Random seeds depend only on the trial and the epoch, so resumed
    training gives the same result as an uninterrupted run.
    """
    datasets = list(dict.fromkeys(dataset for dataset, _ in chain(*stack_specs)))
    train_sets = [
        (
            dataset.inputs[: dataset.n_fit].astype(np.float32),
            dataset.waits[: dataset.n_fit],
        )
        for dataset in datasets
    ]
    stacks = {
        _build_stack(specs, epochs.start): [
            datasets.index(dataset) for dataset, _ in specs
        ]
        for specs in stack_specs
    }
    for epoch in epochs:
        perceptron.train_epoch(
            stacks, train_sets, epoch, np.random.default_rng([SEED, 1, epoch])
        )
        yield [state for stack in stacks for state in stack.states]


def group_stacks_by_length(specs: Iterable[FitSpec]) -> list[list[Sequence[FitSpec]]]:
    """Split same-shape fit specs into balanced stacks, grouped by training row count."""
    specs_by_shape = defaultdict(list)
    stacks_by_length = defaultdict(list)
    for dataset, plan in specs:
        specs_by_shape[dataset.n_fit, plan["batch_size"], *dataset.shape(plan)].append(
            (dataset, plan)
        )
    for (n_fit, _, *shape), shape_specs in specs_by_shape.items():
        max_stack_size = max(STACK_WEIGHTS // math.sumprod(shape[:-1], shape[1:]), 1)
        n_stacks = math.ceil(len(shape_specs) / max_stack_size)
        stacks_by_length[n_fit] += [
            shape_specs[offset::n_stacks] for offset in range(n_stacks)
        ]
    return list(stacks_by_length.values())


def _fit_stacks(
    stack_specs: Sequence[Sequence[FitSpec]], epochs: int
) -> Iterator[Record]:
    runs = [(dataset, plan, []) for dataset, plan in chain(*stack_specs)]
    for states in train_stacks(stack_specs, range(epochs)):
        for (dataset, plan, curve), state in zip(runs, states, strict=True):
            curve.append(dataset.mae(dataset.validation, state[:, 0].copy(), plan))
    for (dataset, plan, curve), state in zip(runs, states, strict=True):
        model_params = {
            "shape": dataset.shape(plan),
            "weights": state[:, 0].astype(np.float64),
        }
        yield plan | model_params | {
            "validation_mae": curve[-1],
            "learning_curve": curve,
        }


def fit_networks(features_df: DataFrame, plans_df: DataFrame, epochs: int) -> DataFrame:
    """Fit every plan on its ride's training rows.

    ``learning_curve`` holds the validation MAE for every epoch, and ``validation_mae`` holds the
    final value. Rides are trained in groups, with the same results as training each separately.
    """
    plans_df = plans_df.withColumn("epochs", lit(epochs))
    n_tasks = get_task_count(features_df.sparkSession, plans_df.count())
    task_id = pmod(F.hash("ride"), lit(n_tasks))

    def fit_group(packed: pa.Table, task_plans: list[Record]) -> Iterator[Record]:
        for specs in iter_fit_batches(packed, task_plans):
            for stack_specs in group_stacks_by_length(specs):
                yield from _fit_stacks(stack_specs, epochs)

    reordered_df = plans_df.select("ride", *plans_df.drop("ride").columns)
    output_schema = f"{reordered_df.schema.toNullable().toDDL()}, {_FITTED}"
    input_dfs = (
        df.withColumn("team", task_id)
        for df in (pack_rides(get_train_rows(features_df)), plans_df)
    )
    fitted_df = groups.fit_groups_with_plans(
        *input_dfs, ["team"], fit_group, output_schema, numbered_tasks=n_tasks
    )
    return fitted_df.drop("team")


def get_learning_curves(networks: DataFrame) -> DataFrame:
    """Return the validation MAE per ride and epoch, flagging the minimum with ``is_lowest``."""
    points = posexplode("learning_curve").alias("place", "error")
    return networks.select("ride", "learning_curve", points).select(
        "ride",
        (col("place") + 1).alias("epoch"),
        col("error").alias("validation_mae"),
        (col("error") == array_min("learning_curve")).alias("is_lowest"),
    )


def predict_networks(
    features_df: DataFrame, networks: DataFrame, tag_cols: Sequence[str] = ()
) -> DataFrame:
    """Scale each row's ``features`` and score them with each of its ride's networks.

    Supports any model with a scaler, ``shape`` and ``weights``, including linear models.
    """

    def predict_batch(
        ride_networks: list[Record], batch: pa.RecordBatch
    ) -> Iterator[tuple[Record, np.ndarray]]:
        features = groups.to_matrix(batch)
        for network in ride_networks:
            inputs = _scale_inputs(features, network)
            yield network, perceptron.forward(
                inputs, network["weights"], network["shape"].tolist()
            )

    models_df = networks.select(
        "ride", "scale_min", "scale_max", "shape", "weights", *tag_cols
    )
    return groups.predict_groups(
        features_df, models_df, ["ride"], predict_batch, tag_cols
    )


def compute_trial_errors(
    predictions_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute each trial's ``n_test`` and ``test_mae`` (null unless every prediction is finite)."""
    mae = finite_or_null(avg(F.abs(col("prediction") - col("wait"))))
    return predictions_df.groupBy(*key_cols).agg(
        count("*").alias("n_test"),
        when(count("prediction") == count("*"), mae).alias("test_mae"),
    )


def trial_sort_order(error_col: str = "test_mae") -> list[Column]:
    """Return sort keys that rank trials by lowest error (nulls last), then by trial number."""
    return [col(error_col).asc_nulls_last(), col("trial").asc()]
