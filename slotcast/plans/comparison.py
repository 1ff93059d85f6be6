"""Compare linear, ridge and random forest regressors on a chronological train/test split."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from slotcast.functions.times import minute_of_day
from slotcast.models import forest, linear
from slotcast.models.groups import get_replica_count
from slotcast.operators.features import (
    validate_feature_names,
    build_design_matrix,
    get_saved_feature_names,
)
from slotcast.operators.scorecards import (
    select_best_models,
    compute_scorecard,
    compute_slot_averaged_scorecard,
)
from slotcast.operators.splits import (
    Extent,
    get_test_rows,
    split_by_fraction,
    get_train_rows,
)
from slotcast.runtime import run_concurrently
from slotcast.settings import FEATURES
from slotcast.sources.warehouse import Warehouse

BY_RIDE = ("ride",)
BY_SLOT = ("ride", "minute_of_day")
# Model directory and scorecard name for each grouping.
COMPARISON_TABLES = {BY_RIDE: "comparison_by_ride", BY_SLOT: "comparison_by_slot"}

# Model family labels used in the scorecards.
LINEAR = "Linear Regression"
RIDGE = "Ridge Regression"
FOREST = "Random Forest Regressor"


def split_chronologically(
    features: DataFrame, extent: Extent, group_cols: Sequence[str]
) -> DataFrame:
    """Split each group's rows chronologically into 80% train and 20% test."""
    with_minute = features.withColumn("minute_of_day", minute_of_day(col("ts")))
    return split_by_fraction(
        with_minute, extent, per_slot="minute_of_day" in group_cols
    )


def build_chronological_design(
    features: DataFrame, extent: Extent, group_cols: Sequence[str]
) -> DataFrame:
    """Build the design matrix from the complete rows of ``split_chronologically``."""
    return build_design_matrix(split_chronologically(features, extent, group_cols))


def train_linear(
    store: Warehouse,
    name: str,
    features: DataFrame,
    group_cols: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Fit and save a linear model per group; return the models with their test errors."""
    design = build_chronological_design(features, Extent.of(features), group_cols)
    models = store.save_models(
        name, models=linear.fit_linear(get_train_rows(design), group_cols, [penalty])
    )
    return linear.with_test_errors(models, get_test_rows(design), group_cols).select(
        *group_cols, "n_train", "n_test", "intercept", "coefficients", "mae", "rmse"
    )


def _fit_forests(
    train_df: DataFrame,
    extent: Extent,
    group_cols: Sequence[str],
    settings: forest.ForestSettings,
) -> DataFrame:
    max_replicas = (
        extent.grid.slots
        if "minute_of_day" in group_cols
        else settings.trees // forest.TREES_PER_LANE
    )
    n_replicas = get_replica_count(train_df.sparkSession, extent.entities, max_replicas)
    return forest.fit_forests(train_df, group_cols, settings, n_replicas)


def train_forests(
    store: Warehouse,
    name: str,
    features: DataFrame,
    extent: Extent,
    group_cols: Sequence[str],
    settings: forest.ForestSettings,
) -> DataFrame:
    """Fit and save a random forest per group; return the predictions for the test rows."""
    design = build_chronological_design(features, extent, group_cols)
    trees = _fit_forests(get_train_rows(design), extent, group_cols, settings)
    return forest.predict_forests(
        get_test_rows(design), store.save_models(name, trees=trees), group_cols
    )


@dataclass(frozen=True)
class Families:
    """One saved version of each group's linear, ridge and random forest regressors."""

    saved: Warehouse
    by: tuple[str, ...]

    @classmethod
    def current(cls, store: Warehouse, group_cols: tuple[str, ...]) -> "Families":
        """Return the models from the latest completed comparison."""
        return cls(store.current_models(COMPARISON_TABLES[group_cols]), group_cols)

    @classmethod
    @contextmanager
    def new(cls, store: Warehouse, group_cols: tuple[str, ...]) -> Iterator["Families"]:
        """Yield an empty version to ``fit``, which becomes current when the block completes."""
        with store.new_models(COMPARISON_TABLES[group_cols]) as version:
            yield cls(version, group_cols)

    def load(self, table: str) -> DataFrame:
        """Load a saved table: ``linear`` (includes ridge), ``forest`` or ``preferred``."""
        return self.saved.load(table)

    def fit(
        self,
        features: DataFrame,
        settings: forest.ForestSettings,
        feature_names: Sequence[str] = FEATURES,
    ) -> DataFrame:
        """Fit and save models for groups with complete train and test rows; return the test rows.

        Each model is saved with its feature names.
        """
        feature_cols = validate_feature_names(feature_names)
        extent = Extent.of(features)
        split_df = split_chronologically(features, extent, self.by)
        design = build_design_matrix(split_df, feature_cols)
        train_df = get_train_rows(design)
        test_groups = get_test_rows(design).select(*self.by).distinct()

        def save_models(table: str, models: DataFrame) -> None:
            with_feature_names = models.withColumn(
                "feature_names", lit(list(feature_cols))
            )
            self.saved.save(
                table, with_feature_names.join(test_groups, list(self.by), "left_semi")
            )

        family = when(col("penalty") == 0, LINEAR).otherwise(RIDGE)
        linear_models = linear.fit_linear(
            train_df, self.by, [0.0, linear.RIDGE_PENALTY]
        )
        run_concurrently(
            self.saved.spark,
            lambda: save_models("linear", linear_models.withColumn("model", family)),
            lambda: save_models(
                "forest", _fit_forests(train_df, extent, self.by, settings)
            ),
        )
        return get_test_rows(split_df)

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict each complete feature row with its group's saved models, keeping ``actual``."""
        linear_models = self.load("linear")
        forests = self.load("forest")
        feature_cols = get_saved_feature_names(linear_models)
        linear_models = linear_models.drop("feature_names")
        linear_preds = linear.predict_linear(
            build_design_matrix(features, feature_cols),
            linear_models,
            self.by,
            len(feature_cols),
        )
        design = build_design_matrix(features, get_saved_feature_names(forests))
        forest_preds = forest.predict_forests(
            design, forests.drop("feature_names"), self.by
        )
        forest_preds = forest_preds.withColumn("model", lit(FOREST))
        return forest_preds.unionByName(linear_preds.select(forest_preds.columns))


def compare_by_ride(
    store: Warehouse,
    settings: forest.ForestSettings = forest.RIDE_FOREST,
    feature_names: Sequence[str] = FEATURES,
    before: date | None = None,
) -> DataFrame:
    """Fit all three model families per ride, record the best, and save and return the scorecard.

    If ``before`` is set, rows on or after that date are excluded from training and testing.
    """
    feature_cols = validate_feature_names(feature_names)
    with Families.new(store, BY_RIDE) as families:
        predictions = families.predict(
            families.fit(store.features_before(before), settings, feature_cols)
        )
        scores = compute_scorecard(
            predictions, ["ride", "model", "n_train"], "baseline_mse"
        )
        scores = families.saved.save("scores", scores)
        families.saved.save("preferred", select_best_models(scores))
    return store.save_scorecard(
        COMPARISON_TABLES[BY_RIDE], scores.withColumnRenamed("n", "n_test")
    )


def compare_by_slot(
    store: Warehouse,
    settings: forest.ForestSettings = forest.SLOT_FOREST,
    feature_names: Sequence[str] = FEATURES,
    before: date | None = None,
) -> DataFrame:
    """Fit all three model families per ride and time of day, and average their scorecards."""
    with Families.new(store, BY_SLOT) as families:
        test_df = families.fit(store.features_before(before), settings, feature_names)
    scores = compute_slot_averaged_scorecard(
        families.predict(test_df), ["ride", "model"], "baseline_mse"
    )
    return store.save_scorecard(COMPARISON_TABLES[BY_SLOT], scores)


def predict_with_best_model(store: Warehouse, features: DataFrame) -> DataFrame:
    """Add the best ``model`` from ``compare_by_ride`` and its prediction to each feature row."""
    families = Families.current(store, BY_RIDE)
    with_model = features.join(
        families.load("preferred").select("ride", "model"), "ride", "left"
    )
    join_keys = ["ride", "ts", "model"]
    return with_model.join(
        families.predict(features).select(*join_keys, "prediction"), join_keys, "left"
    )


def predict_by_slot(store: Warehouse, features: DataFrame) -> DataFrame:
    """Add the three per-slot model predictions and ``n_train`` to each feature row.

    Slots without models get ``n_train`` 0. All three predictions are null for those slots and for
    rows with a null feature.
    """
    families = Families.current(store, BY_SLOT)
    family_by_column = {
        "linear_prediction": LINEAR,
        "ridge_prediction": RIDGE,
        "forest_prediction": FOREST,
    }
    pivot_exprs = [
        F.max(when(col("model") == family, col("prediction"))).alias(name)
        for name, family in family_by_column.items()
    ]
    predictions = families.predict(features).groupBy("ride", "ts").agg(*pivot_exprs)
    train_counts = (
        families.load("linear")
        .filter(col("model") == LINEAR)
        .select(*BY_SLOT, "n_train")
    )
    with_counts = features.join(train_counts, list(BY_SLOT), "left").fillna(
        {"n_train": 0}
    )
    return with_counts.join(predictions, ["ride", "ts"], "left")
