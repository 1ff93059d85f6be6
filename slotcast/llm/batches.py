"""Apply vectorized kernels to a DataFrame's text in bounded Arrow slices, without a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Kernels allocate about 30x their input text in temporaries; a slice this size fits in cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Kernel = Callable[..., Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured.

    Each batch has three copies outside the executor heap, and Spark's default assumes short rows.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text: int | str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``limit`` bytes or list items in column ``text``."""
    # Python workers are reused, and their allocators retain memory from earlier, unrelated tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        column = batch.column(text)
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        sizes = length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // limit)
        ):
            yield batch.slice(start, end - start)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def append_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    kernel_factory: Callable[[], Kernel],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all), followed by the new columns in ``schema``.

    Each task calls ``kernel_factory`` once. The resulting kernel takes one Arrow array per column
    in ``input_cols``, text first, and returns one sequence of values per new column. Columns are
    passed by position, so any name is safe. New columns replace existing ones of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    new_fields = StructType.fromDDL(schema)
    new_names = {name.lower() for name in new_fields.names}
    names = [name.lower() for name in df.columns]
    requested = (
        range(len(names))
        if keep is None
        else [names.index(name.lower()) for name in keep]
    )
    keep_indices = [i for i in requested if names[i] not in new_names]
    input_indices = [names.index(name.lower()) for name in input_cols]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in keep_indices), *new_fields]
    )
    types = [to_arrow_type(field.dataType) for field in new_fields]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in slice_batches(batches, f"_{input_indices[0]}"):
            values = kernel(*(batch.column(f"_{i}") for i in input_indices))
            passthrough = [batch.column(f"_{i}") for i in keep_indices]
            yield pa.record_batch(
                [*passthrough, *map(pa.array, values, types)], names=output_schema.names
            )

    input_df = positional_df.select(
        *(f"_{i}" for i in sorted({*keep_indices, *input_indices}))
    )
    return input_df.mapInArrow(apply_kernel, output_schema).toDF(
        *(df.columns[i] for i in keep_indices), *new_fields.names
    )


def filter_by_text(
    df: DataFrame, text: str, predicate: Callable[[pa.Array], Sequence[bool]]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with their columns unchanged."""
    flag_col = unique_column_name(df, "passed")
    flagged_df = append_columns(
        df, [text], f"{flag_col} boolean", lambda: lambda texts: [predicate(texts)]
    )
    return flagged_df.where(col(flag_col)).drop(flag_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
