"""Queries that split and scale the feature table, and fit, tune and compare models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slotcast.models import forest, linear, network, sarima, study
from slotcast.operators import scaling, splits
from slotcast.operators.features import build_design_matrix, is_complete
from slotcast.operators.splits import Extent
from slotcast.plans import comparison, pooling, selection, training
from slotcast.plans.comparison import BY_RIDE, BY_SLOT
from slotcast.queries.dataset import Dataset
from slotcast.runtime import materialize
from slotcast.settings import FULL_BUDGET, HALVING_BUDGET, SearchBudget


def _build_design_and_scalers(
    dataset: Dataset, features: DataFrame, extent: Extent | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the design matrix of complete rows split by date, and fit and save per-ride scalers."""
    design = build_design_matrix(
        splits.split_by_date(features, extent or Extent.of(features))
    )
    return design, dataset.store.save_models(
        "scalers", scalers=scaling.fit_scalers(design, BY_RIDE)
    )


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ride's first 588 days to the training set and the rest to the test set."""
    return splits.split_by_date(*Dataset(spark, data_dir).measured_features()).select(
        "ride",
        "ts",
        "train_until",
        splits.split_label(),
        is_complete().alias("complete"),
    )


def split_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each ride's rows chronologically and assign the first 80% to the training set."""
    features, extent = Dataset(spark, data_dir).measured_features()
    return splits.with_positions(
        splits.split_by_fraction(features, extent), extent
    ).select(
        "ride", "ts", "position", splits.split_label(), is_complete().alias("complete")
    )


def fit_minmax_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a min-max scaler on each ride's training rows."""
    dataset = Dataset(spark, data_dir)
    _, scalers = _build_design_and_scalers(dataset, *dataset.measured_features())
    return scaling.explode_scalers(scalers, BY_RIDE)


def scaled_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and features, with the features scaled by each ride's training bounds."""
    dataset = Dataset(spark, data_dir)
    scaled = scaling.apply_scalers(
        *_build_design_and_scalers(dataset, dataset.reusable_features()), BY_RIDE
    )
    return scaled.select("ride", "ts", splits.split_label(), "wait", "features")


def pooled_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix for all rides, with a shared split and scaler and a ride index."""
    design = scaling.build_pooled_design(Dataset(spark, data_dir).reusable_features())
    n_rides = lit(design.n_rides).cast("long").alias("n_rides")
    return design.rows.select(
        "ride", "ts", splits.split_label(), "wait", "features", "ride_index", n_rides
    )


def _train_linear_models(
    dataset: Dataset, name: str, group_keys: tuple[str, ...], penalty: float
) -> DataFrame:
    return comparison.train_linear(
        dataset.store, name, dataset.reusable_features(), group_keys, penalty
    )


def fit_linear_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a least-squares model per ride, and evaluate it on the test set."""
    return _train_linear_models(
        Dataset(spark, data_dir), "linear_by_ride", BY_RIDE, 0.0
    )


def fit_ridge_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model per ride, and evaluate it on the test set."""
    return _train_linear_models(
        Dataset(spark, data_dir), "ridge_by_ride", BY_RIDE, linear.RIDGE_PENALTY
    )


def fit_ridge_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model per ride and time of day, and evaluate it on the test set."""
    return _train_linear_models(
        Dataset(spark, data_dir), "ridge_by_slot", BY_SLOT, linear.RIDGE_PENALTY
    )


def fit_pooled_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one ridge model with shared coefficients and a per-ride offset."""
    dataset = Dataset(spark, data_dir)
    design = scaling.build_pooled_design(dataset.reusable_features())
    terms = linear.fit_pooled_ridge(splits.get_train_rows(design.rows), design.rides)
    return pooling.save_pooled_model(dataset.store, "pooled_ridge", terms, design)


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each ride's ridge penalty on a validation set, then refit, save and evaluate the model."""
    dataset = Dataset(spark, data_dir)
    design, scalers = _build_design_and_scalers(dataset, dataset.reusable_features())
    tuned_models = linear.tune_ridge(splits.get_train_rows(design), scalers, BY_RIDE)
    models = dataset.store.save_models(
        "tuned_ridge", models=tuned_models, scalers=scalers
    )
    unscaled_models = linear.absorb_scalers(models, scalers, BY_RIDE)
    errors = linear.with_test_errors(
        unscaled_models, splits.get_test_rows(design), BY_RIDE
    )
    return models.join(
        errors.select("ride", col("mae").alias("test_mae")), "ride"
    ).select(
        "ride", "penalty", "validation_mae", "intercept", "coefficients", "test_mae"
    )


def walk_forward_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model fit on all earlier rows."""
    design = build_design_matrix(Dataset(spark, data_dir).reusable_features())
    monthly_metrics = linear.walk_forward(design, BY_RIDE)
    return monthly_metrics.select("ride", "month", "n_train", "n_test", "mae", "rmse")


def fit_forest_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest per ride, and return its test set predictions."""
    dataset = Dataset(spark, data_dir)
    features = dataset.reusable_features()
    predictions = comparison.train_forests(
        dataset.store,
        "forest_by_ride",
        features,
        Extent.of(features),
        BY_RIDE,
        forest.RIDE_FOREST,
    )
    return predictions.select("ride", "ts", "actual", "baseline", "prediction")


def _train_default_networks(
    dataset: Dataset, budget: SearchBudget
) -> tuple[DataFrame, DataFrame]:
    """Train and save untuned per-ride networks; return the date-split design matrix and networks."""
    design, scalers = _build_design_and_scalers(dataset, dataset.reusable_features())
    networks = network.fit_networks(
        design, network.build_default_plans(scalers), budget.epochs
    )
    return design, dataset.store.save_models("default_networks", networks=networks)


def fit_network_by_ride(
    spark: SparkSession, data_dir: str, budget: SearchBudget = FULL_BUDGET
) -> DataFrame:
    """Train and save an untuned network per ride, and return its test set predictions."""
    design, networks = _train_default_networks(Dataset(spark, data_dir), budget)
    test_rows = splits.get_test_rows(design).select("ride", "ts", "features", "wait")
    predictions = network.predict_networks(test_rows, networks, ["baseline", "epochs"])
    return predictions.filter(col("epochs").isNotNull()).select(
        "ride", "ts", col("wait").alias("actual"), "baseline", "prediction", "epochs"
    )


def network_learning_curves(
    spark: SparkSession, data_dir: str, budget: SearchBudget = FULL_BUDGET
) -> DataFrame:
    """Return each untuned network's validation error per epoch, to help choose the epoch count."""
    _, networks = _train_default_networks(Dataset(spark, data_dir), budget)
    return network.get_learning_curves(networks)


def search_network_settings(
    spark: SparkSession, data_dir: str, budget: SearchBudget = FULL_BUDGET
) -> DataFrame:
    """Run a network hyperparameter search per ride and record every trial's errors."""
    dataset = Dataset(spark, data_dir)
    features = dataset.reusable_features()
    design = build_design_matrix(splits.split_by_date(features, Extent.of(features)))
    rides = materialize(study.study_subjects(design))
    dataset.store.size_for(rides)
    return study.run_study(design, rides, budget, dataset.store.trials).select(
        "ride",
        "trial",
        *network.SETTINGS,
        "epochs",
        "n_test",
        "validation_mae",
        "test_mae",
        "is_best",
    )


def train_ride_networks(
    spark: SparkSession, data_dir: str, budget: SearchBudget = FULL_BUDGET
) -> DataFrame:
    """Tune, save and evaluate one network per ride, starting from the stored feature table."""
    return training.train_networks(Dataset(spark, data_dir).store_features(), budget)


def run_full_tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 30 trials of 50 epochs per ride, then refit, save and evaluate each ride's best model."""
    return training.run_tuning_study(
        Dataset(spark, data_dir).store_features(), FULL_BUDGET
    )


def run_halving_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30-trial study with successive halving, using 210 epochs instead of 1,500."""
    return training.run_tuning_study(
        Dataset(spark, data_dir).store_features(), HALVING_BUDGET
    )


def train_pooled_network(
    spark: SparkSession, data_dir: str, budget: SearchBudget = FULL_BUDGET
) -> DataFrame:
    """Tune, save and evaluate one network for all rides, with the ride one-hot encoded."""
    dataset = Dataset(spark, data_dir)
    return pooling.train_pooled_network(
        dataset.store, dataset.reusable_features(), budget
    )


def train_pooled_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest for all rides, and return its test set predictions."""
    store = Dataset(spark, data_dir).store_features()
    return pooling.train_pooled_forest(store, store.read_features())


def compare_models_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of linear, ridge and random forest regressors for each ride."""
    return comparison.compare_by_ride(Dataset(spark, data_dir).store_features())


def compare_models_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear, ridge and forest models fit per ride and slot, averaging errors per ride."""
    return comparison.compare_by_slot(Dataset(spark, data_dir).store_features())


def train_on_chosen_features(
    spark: SparkSession,
    data_dir: str,
    feature_names: Sequence[str] = selection.WITHOUT_CLOSED_FLAG,
    budget: SearchBudget = FULL_BUDGET,
) -> DataFrame:
    """Train each ride's four models on the selected features.

    The default selection excludes the closed flag, which leaks the target.
    """
    store = Dataset(spark, data_dir).store_features()
    return selection.train_on_features(store, feature_names, budget)


def fit_sarima_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a SARIMA model to each ride's wait series and return its coefficients."""
    return sarima.fit_sarima(Dataset(spark, data_dir).panel())


def sarima_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-ride SARIMA likelihood, information criteria, standard errors and residual tests."""
    return sarima.sarima_statistics(Dataset(spark, data_dir).panel())


def sarima_holdout_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's SARIMA with a daily seasonal naive baseline on a two-day holdout."""
    return sarima.score_holdout(Dataset(spark, data_dir).panel())
