"""Helpers for materializing intermediate tables in multi-stage jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from slotcast.runtime import run_stages, eager_shuffle_cleanup, create_scratch_folder


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Downstream steps read the table, so losing an executor does not force its recomputation, and
    disks hold only one step's shuffle files at a time instead of waiting for garbage collection.
    Aggregates are also materialized before being joined back, so their size can be checked first.
    """
    return store_sequentially([df])


def store_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames as one table, writing each before requesting the next."""
    path = None
    for df in dfs:
        spark = df.sparkSession
        path = path or create_scratch_folder(spark, "table")
        with eager_shuffle_cleanup(spark):
            df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def store_in_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Materialize each stage's output and release it once the next stage's output is written."""
    with eager_shuffle_cleanup(df.sparkSession):
        return run_stages(df, stages)
