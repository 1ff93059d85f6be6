"""Helpers for passing grouped Spark rows to NumPy for model fitting and prediction.

A group is a ride or part of one. Its rows are unique by slot, so its size depends on the date range
(52,195 rows of 15 numbers per year) and not on the number of readings or rides.

Rows are *packed* before a shuffle: each group's rows in a batch are serialized into one Spark row
with an Arrow ``payload``. Spark then hashes, sorts and copies a few large rows instead of many
small ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.runtime import LONG_TASKS_PER_CORE, repartition_for_compute, task_count

Rows = pa.Table | pa.RecordBatch
Record = dict[str, Any]

# Small enough for a layer's output to stay in the CPU cache.
_PREDICT_BATCH_SIZE = 2048


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(rows: Rows, column: str) -> np.ndarray:
    """Convert a numeric column to a NumPy vector."""
    return _combine_chunks(rows[column]).to_numpy(zero_copy_only=False)


def to_matrix(
    rows: Rows, column: str = "features", width: int | None = None
) -> np.ndarray:
    """Convert equal-length arrays to a NumPy matrix with one row each, or ``width`` columns."""
    values = _combine_chunks(rows[column]).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width or len(values) // max(rows.num_rows, 1) or 1)


def to_records(rows: Rows) -> list[Record]:
    """Convert rows to dictionaries, with arrays as NumPy vectors rather than Python lists."""

    def convert_scalar(scalar: pa.Scalar) -> Any:
        if scalar.is_valid and isinstance(scalar, pa.ListScalar):
            return scalar.values.to_numpy(zero_copy_only=False)
        return scalar.as_py()

    names = rows.column_names
    return [
        {name: convert_scalar(rows[name][i]) for name in names}
        for i in range(rows.num_rows)
    ]


def _group_rows(
    rows: pa.RecordBatch, group_cols: Sequence[str]
) -> tuple[pa.RecordBatch, list[slice]]:
    """Return the rows arranged by group, in order of first appearance, and each group's slice."""
    keys = pa.table(rows.select(group_cols)).append_column(
        "place", [np.arange(rows.num_rows)]
    )
    aggregates = [("place", "list"), ("place", "min")]
    grouped = (
        keys.group_by(list(group_cols), use_threads=False)
        .aggregate(aggregates)
        .sort_by("place_min")
    )
    row_indices = _combine_chunks(grouped["place_list"])
    slices = [slice(*bounds) for bounds in pairwise(row_indices.offsets.to_pylist())]
    return rows if len(slices) == 1 else rows.take(row_indices.flatten()), slices


def iter_subgroups(
    rows: pa.Table, group_cols: Sequence[str]
) -> Iterator[tuple[Record, pa.RecordBatch]]:
    """Yield the key and rows of each subgroup, in order of first appearance."""
    [batch] = rows.combine_chunks().to_batches()
    batch, slices = (
        _group_rows(batch, group_cols)
        if group_cols
        else (batch, [slice(0, batch.num_rows)])
    )
    for group_slice in slices:
        yield {
            name: batch[name][group_slice.start].as_py() for name in group_cols
        }, batch[group_slice]


def _keyed_schema(
    df: DataFrame, group_cols: Sequence[str], result_ddl: str
) -> StructType:
    """Build a schema of the grouping columns of ``df`` followed by those in ``result_ddl``."""
    key_fields = [df.schema[key] for key in group_cols]
    return StructType([*key_fields, *StructType.fromDDL(result_ddl)]).toNullable()


def reduce_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    reduce: Callable[[pa.RecordBatch, list[slice]], Sequence[Sequence]],
    result_ddl: str,
) -> DataFrame:
    """Aggregate map-side, without a shuffle, to one row per group and Arrow batch.

    ``reduce`` receives a batch and the slice of each group in it, and returns the result columns.
    """
    schema = _keyed_schema(df, group_cols, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, slices in (_group_rows(batch, group_cols) for batch in batches):
            keys = batch.select(group_cols).take(
                [group_slice.start for group_slice in slices]
            )
            columns = reduce(batch.drop_columns(list(group_cols)), slices)
            yield pa.record_batch([*keys.columns, *columns], schema=arrow_schema)

    return df.mapInArrow(reduce_partition, schema)


def serialize_rows(rows: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize rows to a single Arrow IPC payload for ``unpack_rows``."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def pack_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and batch, with all non-key columns serialized in ``payload``."""

    def serialize_groups(
        batch: pa.RecordBatch, slices: list[slice]
    ) -> list[list[bytes]]:
        return [[serialize_rows(batch[group_slice]) for group_slice in slices]]

    return reduce_batches(df, group_cols, serialize_groups, "payload binary")


def unpack_rows(packed: Rows) -> pa.Table:
    """Deserialize packed rows into one table, without their grouping columns."""
    streams = (pa.ipc.open_stream(payload.as_buffer()) for payload in packed["payload"])
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()


def get_replica_count(
    spark: SparkSession,
    num_groups: int,
    items_per_group: int,
    tasks_per_core: int = LONG_TASKS_PER_CORE,
) -> int:
    """Return the number of tasks to split each group's work items, such as trials, across.

    Each replica is a full copy of the group's rows, so only enough are used to keep the cores
    busy. With many groups, that is one.
    """
    return max(
        1,
        min(
            items_per_group,
            math.ceil(task_count(spark, tasks_per_core) / max(num_groups, 1)),
        ),
    )


def replicate_rows(df: DataFrame, num_replicas: int) -> DataFrame:
    """Replicate each row ``num_replicas`` times, with the replica index in ``lane``."""
    return df.withColumn("lane", explode(sequence(lit(0), lit(num_replicas - 1))))


def fit_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    fit: Callable[[pa.Table], Iterable[Record]],
    result_ddl: str,
) -> DataFrame:
    """Call ``fit`` on each group and return its records as rows, along with the group key."""
    schema = _keyed_schema(df, group_cols, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        [key] = group.select(group_cols).slice(0, 1).to_pylist()
        return pa.Table.from_pylist(
            [{**key, **record} for record in fit(group)], arrow_schema
        )

    return df.groupBy(*group_cols).applyInArrow(fit_group, schema)


def fit_groups_with_plans(
    df: DataFrame,
    plans: DataFrame,
    group_cols: Sequence[str],
    fit: Callable[[pa.Table, list[Record]], Iterable[Record]],
    result_ddl: str,
    tasks_per_core: int = LONG_TASKS_PER_CORE,
    numbered_tasks: int | None = None,
) -> DataFrame:
    """Like ``fit_groups``, but also pass ``fit`` the group's ``plans``, which specify what to fit.

    With ``numbered_tasks``, the last of ``group_cols`` is the partition ID; lower IDs start first.
    """
    schema = _keyed_schema(df, group_cols, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table, group_plans: pa.Table) -> pa.Table:
        if not (group.num_rows and group_plans.num_rows):
            return arrow_schema.empty_table()
        [key] = group.select(group_cols).slice(0, 1).to_pylist()
        fitted = fit(group, to_records(group_plans))
        return pa.Table.from_pylist(
            [{**key, **record} for record in fitted], arrow_schema
        )

    def repartition(side: DataFrame) -> DataFrame:
        if numbered_tasks:
            return side.repartitionById(numbered_tasks, group_cols[-1])
        return repartition_for_compute(side, *group_cols, per_core=tasks_per_core)

    # Both sides may derive from the same table; ``toDF`` disambiguates their key columns for Spark.
    left, right = (
        repartition(side.toDF(*side.columns)).groupBy(*group_cols)
        for side in (df, plans)
    )
    return left.cogroup(right).applyInArrow(fit_group, schema)


def predict_groups(
    df: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str],
    predict: Callable[
        [list[Record], pa.RecordBatch], Iterable[tuple[Record, np.ndarray]]
    ],
    tag_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace ``features`` with a ``prediction`` and the ``tag_cols`` of the model that made it.

    ``predict`` receives a group's model rows and a batch of its data, and yields each model with
    its predictions. Rows with empty ``features`` or no model are kept, with a null prediction.

    Models are neither broadcast nor joined to every row. Each is shuffled once to its group's
    partition and sorted ahead of the data rows, which are then scored batch by batch.
    """
    passthrough_fields = [field for field in df.schema if field.name != "features"]
    schema = StructType(
        [*passthrough_fields, *(models.schema[name] for name in tag_cols)]
    )
    schema = schema.add("prediction", "double").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def predict_batch(
        key: Record, group_models: list[Record], chunk: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        has_features = chunk["features"].value_lengths().to_numpy() > 0
        scorable = chunk if has_features.all() else chunk.filter(has_features)
        for model, values in (
            predict(group_models, scorable) if group_models else [({}, np.nan)]
        ):
            prediction = np.full(chunk.num_rows, np.nan)
            prediction[has_features] = values
            scored = chunk.append_column(
                "prediction", pa.array(prediction, from_pandas=True)
            )
            for name, value in (
                key | {tag: model.get(tag) for tag in tag_cols}
            ).items():
                constant = pa.scalar(value, arrow_schema.field(name).type)
                scored = scored.append_column(name, pa.repeat(constant, chunk.num_rows))
            yield scored.select(arrow_schema.names).cast(arrow_schema)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, group_models = None, []
        for batch, slices in (
            _group_rows(batch, [*group_cols, "is_model"]) for batch in batches
        ):
            for packed in (batch[group_slice] for group_slice in slices):
                key = {name: packed[name][0].as_py() for name in group_cols}
                if key != current_key:
                    current_key, group_models = key, []
                if packed["is_model"][0].as_py():
                    group_models += to_records(unpack_rows(packed))
                    continue
                for chunk in unpack_rows(packed).to_batches(_PREDICT_BATCH_SIZE):
                    yield from predict_batch(key, group_models, chunk)

    combined = (
        pack_rows(models, group_cols)
        .withColumn("is_model", lit(True))
        .unionByName(pack_rows(df, group_cols).withColumn("is_model", lit(False)))
    )
    return (
        repartition_for_compute(combined, *group_cols)
        .sortWithinPartitions(*group_cols, desc("is_model"))
        .mapInArrow(predict_partition, schema)
    )
