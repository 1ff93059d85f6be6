"""Session setup, shared scratch storage, and partitioning, join and concurrency helpers."""

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

from slotcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Several tasks per core let the scheduler balance load when groups hash to the same partition.
TASKS_PER_CORE = 2
LONG_TASKS_PER_CORE = 4
# Target number of narrow rows per task; hashing or sorting them takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
# Cap broadcasts at 40 MB: this many narrow rows, or the equivalent size in wider rows.
BROADCAST_ROWS = 100_000
NARROW_ROW_BYTES = 400
# A shuffle join salts hot keys into buckets of about this many rows. Keys outside the top
# MAX_SALTED_KEYS are not salted; each accounts for less than 1/100,000 of the rows.
ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 100_000

# Thread-local Spark property that holds the folder of the active ``scratch_scope``.
_SCOPE = "slotcast.scratch.scope"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FEWEST_SPLITS = "spark.sql.files.minPartitionNum"

_LOCAL_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": 8,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Local files are cheap to open, so split even small tables across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Avoid a sort in tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    # Jobs run many short stages; these three settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def create_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Create a SparkSession in local mode."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("slotcast")
    return (
        builder.config("spark.driver.memory", memory)
        .config(map=_LOCAL_SETTINGS)
        .getOrCreate()
    )


def get_or_create_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local one."""
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    if is_submitted or SparkSession.getActiveSession():
        return SparkSession.builder.getOrCreate()
    return create_local_session()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.TemporaryFolder(spark, tempfile.gettempdir(), "slotcast").path
    )
    return sc.getCheckpointDir()


def _temporary_folder(spark: SparkSession, purpose: str) -> files.TemporaryFolder:
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE):
        return files.TemporaryFolder(spark, scope_path, purpose, until_exit=False)
    return files.TemporaryFolder(spark, get_shared_folder(spark), purpose)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch folder, deleted when the active scope or the application exits."""
    return _temporary_folder(spark, purpose).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long jobs."""
    sc = spark.sparkContext
    folder = _temporary_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE)
    sc.setLocalProperty(_SCOPE, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, outer_scope)
        folder.release()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Read files with several input splits per core, for expensive per-row processing.

    A default-sized split holds millions of narrow rows, so a straggler would leave most cores idle.
    """
    min_partitions = max(
        task_count(spark, LONG_TASKS_PER_CORE), int(spark.conf.get(_FEWEST_SPLITS) or 0)
    )
    return session_setting(spark, _FEWEST_SPLITS, str(min_partitions))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    return session_setting(spark, _RELEASE_SHUFFLES, "true")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table that survives executor loss, and read it back.

    Reading the table back also gives the planner its actual size, so a join broadcasts it if
    it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. The table is
    cleaned up like any folder from ``create_scratch_folder``.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "table")
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply stages in order, materializing each result as the next stage's input.

    A stage's intermediate input and scratch tables are deleted once its result is written, so at
    most two results exist at a time.
    """
    spark, previous_folder = rows.sparkSession, None
    for stage in stages:
        folder = _temporary_folder(spark, "stage")
        with scratch_scope(spark):
            result = stage(rows)
            result.write.parquet(folder.path, mode="append")
        if previous_folder:
            previous_folder.release()
        rows = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint rows so large that ``materialize`` (Parquet) would be slow and memory-intensive."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def task_count(spark: SparkSession, per_core: int = TASKS_PER_CORE) -> int:
    """Return the number of tasks for a compute-heavy stage."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores * per_core, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partitions needed to hash or sort ``n_rows`` in memory using every core.

    Adaptive query execution (AQE) only coalesces partitions, based on their compressed size.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_TASK)))


def repartition_for_compute(
    rows: DataFrame, *keys: str | Column, per_core: int = TASKS_PER_CORE
) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-heavy relative to its input size.

    The partition count is explicit because AQE sizes partitions by bytes, and would coalesce
    a few megabytes that take minutes to process into a single task.
    """
    return rows.repartition(task_count(rows.sparkSession, per_core), *keys)


def with_join_hint(rows: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> DataFrame:
    """Count ``rows`` and hint a broadcast join if they are small, or a sort-merge join otherwise.

    ``row_bytes`` is the maximum row size. Use this on tables joined to days exploded into slots.
    The planner estimates the exploded side from its source files, roughly 100x too small, and
    might broadcast it without a hint.
    """
    is_small = rows.count() * row_bytes <= BROADCAST_ROWS * NARROW_ROW_BYTES
    return rows.hint("broadcast" if is_small else "merge")


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    row_bytes: int = NARROW_ROW_BYTES,
    is_small: bool | None = None,
) -> DataFrame:
    """Join the lookup ``table`` to ``rows``, which may be heavily skewed on ``key``.

    The table is broadcast if it is small, estimated at ``row_bytes`` per row plus its string and
    binary data. Otherwise, hot keys are salted and their lookup rows replicated for every salt, so
    no single task processes a whole hot key, with or without AQE. The salt is derived from the
    partition ID, which also spreads duplicate rows. Both sides may be scanned twice. To join the
    same table repeatedly, call ``fits_broadcast`` once and pass the result as ``is_small``.
    """
    if fits_broadcast(table, row_bytes) if is_small is None else is_small:
        return rows.join(table.hint("broadcast"), key, how)
    salt_col, n_salts_col = (f"{name}_{uuid.uuid4().hex}" for name in ("salt", "salts"))
    salts_per_key = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).cast("int").alias(n_salts_col)
    )
    hot_keys = (
        salts_per_key.filter(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = materialize(hot_keys).withColumnRenamed(key, salt_col).hint("broadcast")
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(df: DataFrame, value: Column) -> DataFrame:
        joined = df.join(hot_keys, col(key).eqNullSafe(col(salt_col)), "left")
        return joined.withColumn(salt_col, value).drop(n_salts_col)

    salted_rows = add_salt(rows, spark_partition_id() % n_salts)
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )


def fits_broadcast(table: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether ``table`` is small enough to broadcast.

    Its size is estimated at ``row_bytes`` per row plus its string and binary data.
    """
    var_length_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    n_rows, *column_bytes = table.agg(
        count("*"), *(F.sum(octet_length(c)) for c in var_length_cols)
    ).first()
    return (
        n_rows * row_bytes + sum(filter(None, column_bytes))
        <= BROADCAST_ROWS * NARROW_ROW_BYTES
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
