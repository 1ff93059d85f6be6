"""Order-dependent operations that stay parallel under heavy key skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from slotcast.runtime import materialize, with_join_hint, estimate_num_partitions

# monotonically_increasing_id stores the row offset within a partition in this many low bits.
_ROW_BITS = 33
# Indexed rows are joined in buckets of this size to spread a hot key across many tasks.
STRETCH_ROWS = 250_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_cols``, using map-side partial aggregation."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*").select(*df.columns)


def _sort_into_chunks(
    df: DataFrame, order_cols: Sequence[str], max_rows: int | None
) -> DataFrame:
    """Range-partition and sort rows, adding partition ID ``chunk`` and row offset ``in_chunk``.

    Partitioning on the full sort key spreads a hot ride across many evenly sized chunks. Range
    boundaries are sampled, so the result is materialized to keep them stable for downstream use.
    """
    sort_exprs = [col(column).asc_nulls_last() for column in order_cols]
    row_offset = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    partition_args = (
        [] if max_rows is None else [estimate_num_partitions(df.sparkSession, max_rows)]
    )
    return materialize(
        df.repartitionByRange(*partition_args, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumns({"chunk": spark_partition_id(), "in_chunk": row_offset})
    )


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], name: str, max_rows: int | None = None
) -> DataFrame:
    """Add a global zero-based row index, ordered by ``order_cols`` ascending with nulls last.

    ``max_rows`` is an optional upper bound on the row count, used to fit chunks in task memory.
    """
    chunks_df = _sort_into_chunks(df, order_cols, max_rows)
    sizes = dict(chunks_df.groupBy("chunk").count().collect())
    offsets = accumulate(
        (sizes.get(chunk, 0) for chunk in range(max(sizes, default=0))), initial=0
    )
    chunk_offset = expr(f"array({', '.join(map(str, offsets))})")[col("chunk")]
    return chunks_df.select((chunk_offset + col("in_chunk")).alias(name), *df.columns)


def with_group_index(
    indexed_df: DataFrame, key: str, index_col: str, name: str
) -> DataFrame:
    """Derive a zero-based index per key from a global index that is ordered by ``key`` first."""

    def to_bucket(row_index: Column) -> Column:
        return floor(row_index / STRETCH_ROWS)

    buckets = sequence(to_bucket(F.min(index_col)), to_bucket(F.max(index_col))).alias(
        "stretch"
    )
    offsets_df = indexed_df.groupBy(key).agg(F.min(index_col).alias(name), buckets)
    offsets_df = materialize(offsets_df.withColumn("stretch", explode("stretch")))
    bucketed_df = indexed_df.withColumn("stretch", to_bucket(col(index_col)))
    joined_df = bucketed_df.join(
        with_join_hint(offsets_df), [key, "stretch"], "left"
    ).drop("stretch")
    return joined_df.withColumn(name, col(index_col) - col(name))


def fill_labels(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    label_col: str,
    name: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Forward-fill ``label_col`` per key into column ``name``, then backfill leading nulls.

    Labels are filled within each chunk and propagated across chunks using one summary row per
    key and chunk. ``max_rows`` sizes the chunks as in ``with_row_index``.
    """
    chunks_df = _sort_into_chunks(df, [key, *order_cols], max_rows)
    # Group by label first: a string aggregation buffer would force a sort of all the rows.
    offset_aggs = F.min("in_chunk").alias("first_at"), F.max("in_chunk").alias(
        "last_at"
    )
    labels_df = chunks_df.groupBy(key, "chunk", label_col).agg(*offset_aggs)
    has_label = col(label_col).isNotNull()
    summary_df = labels_df.groupBy(key, "chunk").agg(
        min_by(label_col, when(has_label, col("first_at"))).alias("first_label"),
        max_by(label_col, when(has_label, col("last_at"))).alias("last_label"),
    )
    key_window = Window.partitionBy(key).orderBy("chunk")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fallback_label = coalesce(
        last("last_label", ignorenulls=True).over(preceding_window),
        first("first_label", ignorenulls=True).over(full_window),
    )
    chunk_window = Window.partitionBy(key, "chunk").orderBy("in_chunk")
    chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    num_partitions = estimate_num_partitions(df.sparkSession, chunks_df.count())
    chunks_df, fallback_df = (
        side_df.repartition(num_partitions, key, "chunk")
        for side_df in (
            chunks_df,
            summary_df.select(key, "chunk", fallback_label.alias("inherited")),
        )
    )
    return (
        chunks_df.withColumn(name, last(label_col, ignorenulls=True).over(chunk_window))
        .join(fallback_df, [key, "chunk"], "left")
        .select(*df.columns, coalesce(name, "inherited").alias(name))
    )
