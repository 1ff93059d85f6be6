"""Warehouse tables used by the batch jobs, stored under one root folder."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import islice, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col

from slotcast.runtime import run_concurrently, repartition_for_compute
from slotcast.settings import FEATURES
from slotcast.sources import files
from slotcast.sources.inputs import require_columns
from slotcast.sources.table import (
    BY_DATE,
    BY_MONTH,
    BY_RIDE,
    Buckets,
    Layout,
    Table,
    by_hash,
)

MODEL_BUCKETS = 16
# One month for this many rides is about a million feature rows, the minimum a refresh rewrites.
RIDES_PER_BUCKET = 256
MIN_RIDE_BUCKETS = 4
TUNED_NETWORKS = "tuned_networks"

_INPUTS = ", ".join(
    f"{name} {'int' if name.startswith('is_') else 'double'}" for name in FEATURES
)
_LAYERS = "scale_min array<double>, scale_max array<double>, shape array<int>, weights array<double>"

PANEL_SCHEMA = "ride string, date date, wait array<double>"
_STORED_DAYS = f"{PANEL_SCHEMA}, live_wait array<double>"
FEATURE_SCHEMA = f"ride string, ts timestamp_ntz, date date, wait double, {_INPUTS}"
MODEL_SCHEMA = (
    f"ride_label string, model_id bigint, model string, saved_at timestamp, {_LAYERS}"
)
_SETTINGS = (
    "layers int, units int, dropout double, learning_rate double, batch_size int"
)
NETWORK_SCHEMA = (
    f"ride string, model_id bigint, trials int, epochs int, {_SETTINGS}, n_train bigint, "
    f"baseline double, feature_names array<string>, {_LAYERS}"
)
TRIAL_SCHEMA = (
    f"ride string, rows_id bigint, trial int, {_SETTINGS}, epochs int, state binary, "
    "n_fit bigint, n_test bigint, validation_mae double, test_mae double"
)
SLOT_SCHEMA = "ride string, ts timestamp_ntz, date date, wait double, n_files bigint, batch bigint"
DAY_FEATURE_SCHEMA = f"ride string, ts timestamp_ntz, {_INPUTS}, date date"
PREDICTION_SCHEMA = (
    f"ride string, ts timestamp_ntz, minute_of_day int, {_INPUTS}, model_id bigint, "
    "prediction double, actual double, date date"
)
FORECAST_SCHEMA = (
    "ride string, model string, ts timestamp_ntz, date date, forecast_id bigint, "
    "issued_at timestamp, prediction double"
)

# Tables bucketed by ride: name -> (schema, whether it is partitioned by month first).
_RIDE_TABLES = {
    "panel": (_STORED_DAYS, True),
    "features": (FEATURE_SCHEMA, True),
    "slots": (SLOT_SCHEMA, True),
    "study/trials": (TRIAL_SCHEMA, False),
    "study/networks": (NETWORK_SCHEMA, False),
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog of the tables under ``root``, which may be any path that Spark can write to."""

    spark: SparkSession
    root: str

    def table(
        self,
        name: str,
        schema: str,
        layout: Layout | None = None,
        format: str = "parquet",
    ) -> Table:
        """Return the table in the ``name`` subfolder of the root."""
        return Table(self.spark, f"{self.root}/{name}", schema, layout, format)

    @property
    def ride_buckets(self) -> int:
        """The number of ride hash buckets."""
        return self._bucket_counts("begun")[-1]

    def size_for(self, rides: DataFrame | int) -> None:
        """Ensure there are enough buckets for a ride count or a DataFrame's distinct rides.

        Buckets split as the warehouse grows, and only those that split are rewritten. Each split
        is recorded before it starts, so an interrupted split is completed first.
        """
        self.finish_split()
        if isinstance(rides, DataFrame):
            [rides] = rides.agg(approx_count_distinct("ride")).first()
        wanted = max(MIN_RIDE_BUCKETS, math.ceil(rides / RIDES_PER_BUCKET))
        if not files.read_metadata(self.spark, f"{self.root}/_ride_buckets"):
            self._fix_first_buckets(wanted)
        if wanted > self.ride_buckets:
            for name in _RIDE_TABLES:
                self._ride_table(name, self.by_rides).finish_upsert()
            files.touch(self.spark, f"{self.root}/_splits/begun={wanted}")
            self.finish_split()

    def finish_split(self) -> None:
        """Complete any pending bucket split by redistributing the affected rows."""
        started = self._bucket_counts("begun")
        completed = self._bucket_counts("done")
        if started[-1] == completed[-1]:
            return
        buckets_to_split = Buckets(started[0], completed[-1]).split_to_reach(
            started[-1]
        )
        for name, (_, by_month) in _RIDE_TABLES.items():
            table = self._ride_table(
                name, Buckets(started[0], started[-1]).layout("ride")
            )
            partition_keys = (
                product(table.partitions(), buckets_to_split)
                if by_month
                else zip(buckets_to_split)
            )
            table.redistribute(partition_keys)
        files.touch(self.spark, f"{self.root}/_splits/done={started[-1]}")

    def _fix_first_buckets(self, wanted: int) -> None:
        """Persist the initial bucket count. A warehouse written before sizing uses the minimum."""
        has_data = any(
            files.exists(self.spark, f"{self.root}/{name}") for name in _RIDE_TABLES
        )
        initial_count = MIN_RIDE_BUCKETS if has_data else wanted
        files.write_metadata(self.spark, f"{self.root}/_ride_buckets", initial_count)

    def _bucket_counts(self, state: str) -> list[int]:
        """Return the initial bucket count, then the target of each ``begun`` or ``done`` split."""
        initial_count = (
            files.read_metadata(self.spark, f"{self.root}/_ride_buckets")
            or MIN_RIDE_BUCKETS
        )
        split_counts = files.list_partition_values(
            self.spark, f"{self.root}/_splits", state
        )
        return [initial_count, *sorted(map(int, split_counts))]

    def _ride_table(self, name: str, bucket_layout: Layout) -> Table:
        schema, by_month = _RIDE_TABLES[name]
        return self.table(
            name, schema, BY_MONTH.then(bucket_layout) if by_month else bucket_layout
        )

    @property
    def by_rides(self) -> Layout:
        """The layout with one partition per ride bucket."""
        started = self._bucket_counts("begun")
        if len(started) > 1 and started[-1] != self._bucket_counts("done")[-1]:
            raise RuntimeError(
                f"{self.root} is splitting buckets; run the job that began it again"
            )
        return Buckets(started[0], started[-1]).layout("ride")

    @property
    def by_month_and_rides(self) -> Layout:
        """The month and ride bucket layout, so updates need not rewrite all dates or all rides."""
        return BY_MONTH.then(self.by_rides)

    @property
    def panel(self) -> Table:
        """Wait times per ride and date, with downloaded and live values in separate columns.

        Slots without a reading are stored as null.
        """
        return self._ride_table("panel", self.by_rides)

    def merge_record(self, name: str) -> Table:
        """Return the log of days changed by a batch of readings. A panel rebuild discards it."""
        return self.table(
            f"panel/_merges/name={name}", f"{_STORED_DAYS}, old_wait array<double>"
        )

    def merge_records(self) -> list[Table]:
        """Return the change logs of all merges into the current panel."""
        names = files.list_partition_values(
            self.spark, f"{self.panel.path}/_merges", "name"
        )
        return [self.merge_record(name) for name in names]

    @property
    def feature_weather(self) -> Table:
        """The weather snapshot last used to compute the feature table."""
        return self.table(
            "feature_weather", "date date, max_temp double, avg_temp double"
        )

    @property
    def features(self) -> Table:
        """The feature table."""
        return self._ride_table("features", self.by_rides)

    @property
    def download_slots(self) -> Table:
        """The maximum wait per ride and slot across all ingested downloads."""
        return self._ride_table("slots", self.by_rides)

    @property
    def feature_export(self) -> Table:
        """The feature table as gzipped CSV. Uncompressed, it takes over 200 bytes per row."""
        return replace(
            self.table("feature_export", FEATURE_SCHEMA, format="csv"), gzipped=True
        )

    @property
    def models(self) -> Table:
        """The latest valid externally trained model for each ride label."""
        return self.table(
            "models/by_label", MODEL_SCHEMA, by_hash("ride_label", MODEL_BUCKETS)
        )

    @property
    def unusable_models(self) -> Table:
        """All quarantined models, with their rejection reasons."""
        schema = f"{MODEL_SCHEMA}, reason string"
        return self.table("quarantine/models", schema, Layout("reason"))

    @property
    def trials(self) -> Table:
        """Hyperparameter tuning trials for each ride, including incomplete ones."""
        return self._ride_table("study/trials", self.by_rides)

    @property
    def networks(self) -> Table:
        """Each ride's latest refitted network with its scaler, published or not."""
        return self._ride_table("study/networks", self.by_rides)

    def current_networks(self) -> DataFrame:
        """Return the last completed training run's networks, or an empty DataFrame if none."""
        try:
            return self.current_models(TUNED_NETWORKS).load("networks")
        except FileNotFoundError:
            return self.networks.read([])

    @contextmanager
    def new_models(self, name: str) -> Iterator["Warehouse"]:
        """Yield a new version for related tables, such as a model and its scaler.

        If the block succeeds, a single commit marker publishes it as ``current_models``. Until
        then, or after a failure, the previous version stays current. Older versions are retained.
        """
        version = max(self._versions(name), default=0) + 1
        folder = f"{self.root}/models/{name}/version={version}"
        files.make_folder(self.spark, folder)
        yield Warehouse(self.spark, folder)
        files.touch(self.spark, f"{folder}/_WHOLE")

    def current_models(self, name: str) -> "Warehouse":
        """Return the latest committed model version that has not been rolled back."""
        for version in self._usable_versions(name):
            return version
        raise FileNotFoundError(f"no finished models at {self.root}/models/{name}")

    def roll_back_models(self, name: str) -> "Warehouse":
        """Mark the current version as rolled back and return the previous usable version.

        No data is deleted. The only usable version cannot be rolled back.
        """
        latest_versions = list(islice(self._usable_versions(name), 2))
        if len(latest_versions) < 2:
            raise FileNotFoundError(f"no earlier models at {self.root}/models/{name}")
        files.touch(self.spark, f"{latest_versions[0].root}/_WITHDRAWN")
        return latest_versions[1]

    def save_models(self, name: str, **tables: DataFrame) -> DataFrame:
        """Save the tables as one new version, then read back and return the first table."""
        with self.new_models(name) as version:
            save_tasks = (partial(version.save, *table) for table in tables.items())
            return run_concurrently(self.spark, *save_tasks)[0]

    def _usable_versions(self, name: str) -> Iterator["Warehouse"]:
        """Yield committed versions that have not been rolled back, newest first."""
        exists = partial(files.exists, self.spark)
        for version in sorted(self._versions(name), reverse=True):
            folder = f"{self.root}/models/{name}/version={version}"
            if exists(f"{folder}/_WHOLE") and not exists(f"{folder}/_WITHDRAWN"):
                yield Warehouse(self.spark, folder)

    def _versions(self, name: str) -> list[int]:
        versions = files.list_partition_values(
            self.spark, f"{self.root}/models/{name}", "version"
        )
        return list(map(int, versions))

    @property
    def day_features(self) -> Table:
        """The model input features for each forecast date."""
        return self.table("day_features", DAY_FEATURE_SCHEMA, BY_DATE)

    @property
    def predictions(self) -> Table:
        """The predictions for each forecast date, with actual wait times where known."""
        return self.table("predictions", PREDICTION_SCHEMA, BY_DATE)

    @property
    def forecasts(self) -> Table:
        """The current published prediction for each ride, model and slot."""
        return self.table("forecasts", FORECAST_SCHEMA, BY_DATE)

    def read_features(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the feature table after checking that it is complete and validating its schema."""
        table = self.features
        if not table.is_complete():
            raise FileNotFoundError(f"no finished feature table at {table.path}")
        for month in table.partitions()[-1:]:
            latest_month_df = self.spark.read.parquet(
                f"{table.path}/{BY_MONTH.column}={month}"
            )
            require_columns(latest_month_df, FEATURE_SCHEMA, "the feature table")
        return table.read(partitions)

    def features_before(self, day: date | None) -> DataFrame:
        """Return the training features dated before ``day``, or all rows if ``day`` is None."""
        features_df = self.read_features()
        return features_df.filter(col("date") < day) if day else features_df

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table with ``df`` and read it back."""
        table = self.table(name, df.schema.toNullable().toDDL())
        table.overwrite(df)
        return table.read()

    def load(self, name: str) -> DataFrame:
        """Read a table written by ``save``, failing if the write did not complete."""
        if not files.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
            raise FileNotFoundError(f"no finished table at {self.root}/{name}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def save_day(self, name: str, df: DataFrame, day: date) -> DataFrame:
        """Overwrite one ``date`` partition of a Parquet table and read it back."""
        table = self.table(name, df.schema.toNullable().toDDL(), BY_DATE)
        table.replace_partitions(df)
        return table.read([day])

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write an input's rejected rows and rejection reasons to its quarantine table."""
        self.save(f"quarantine/{name}", rejected_df)

    def save_scorecard(
        self, name: str, scores_df: DataFrame, per_ride: bool = False
    ) -> DataFrame:
        """Write an overall CSV scorecard, and optionally one per ride. Return the saved rows."""
        schema = scores_df.schema.toNullable().toDDL()
        overall_table = self.table(f"scorecards/{name}/all_rides", schema, format="csv")
        overall_table.overwrite(scores_df.hint("rebalance"))
        saved_df = overall_table.read()
        if per_ride:
            per_ride_table = self.table(
                f"scorecards/{name}/by_ride", schema, BY_RIDE, "csv"
            )
            per_ride_table.overwrite(
                repartition_for_compute(saved_df, "ride"), arranged=True
            )
        return saved_df
