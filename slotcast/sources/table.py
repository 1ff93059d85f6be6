"""File-based tables: plain folders of Parquet, CSV or JSON files with a declared schema."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import ArrayType, StructType

from slotcast.functions.names import to_folder_name
from slotcast.functions.times import truncate_to_month
from slotcast.sources import files

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The fastest compression level gives most of the size reduction in a fraction of the default time.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Spark decodes thousands of rows per batch, up to the row group boundary. With the default row
# group size, rows that hold an entire forest model would need gigabytes of memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 << 20}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
}
# With a nullValue that never occurs, an empty field reads as null but "" stays an empty string.
# Disabling enforceSchema makes Spark reject files whose header does not match the schema.
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": "\0null",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Layout:
    """A partition spec: partition by ``column``, then subpartition by the ``inner`` layout.

    If ``rule`` is set, the column is derived at write time and is not part of the table's schema.
    """

    column: str
    rule: Callable[[], Column] | None = None
    inner: "Layout | None" = None

    def value(self) -> Column:
        """Return the top-level partition expression."""
        return self.rule() if self.rule else col(self.column)

    def values(self) -> dict[str, Column]:
        """Return the expressions that identify a leaf partition (a *cell*), top level first."""
        return {
            self.column: self.value(),
            **(self.inner.values() if self.inner else {}),
        }

    def then(self, inner: "Layout") -> "Layout":
        """Return a copy of this layout subpartitioned by ``inner``."""
        return replace(self, inner=inner)


BY_DATE = Layout("date")
BY_MONTH = Layout("month", lambda: truncate_to_month(col("date")))
BY_RIDE = Layout("ride_folder", lambda: to_folder_name(col("ride")))


def by_hash(key: str, num_buckets: int) -> Layout:
    """Return a fixed-size hash layout, so upserting a few keys rewrites only a few buckets."""
    return Layout("bucket", lambda: pmod(xxhash64(key), lit(num_buckets)))


@dataclass(frozen=True)
class Buckets:
    """Hash buckets that grow from ``first`` to ``count`` by linear hashing (Litwin, 1980).

    Each new bucket takes half the keys of one existing bucket. No other keys move.
    """

    first: int
    count: int

    @property
    def _modulus(self) -> int:
        return self.first << (self.count // self.first).bit_length()

    def layout(self, key: str) -> Layout:
        """Return a layout with one partition per hash bucket of ``key``."""

        def compute_bucket() -> Column:
            bucket = pmod(xxhash64(key), lit(self._modulus))
            return when(bucket < self.count, bucket).otherwise(
                bucket - self._modulus // 2
            )

        return Layout("bucket", compute_bucket)

    def split_to_reach(self, target_count: int) -> set[int]:
        """Return the existing buckets that must split to reach ``target_count`` buckets."""
        buckets = (
            new_bucket % self._modulus for new_bucket in range(self.count, target_count)
        )
        return {
            bucket if bucket < self.count else bucket - self._modulus // 2
            for bucket in buckets
        }


@dataclass(frozen=True)
class Table:
    """A table stored in one folder. Standard Spark or CSV readers can also read it directly."""

    spark: SparkSession
    path: str
    schema: str
    layout: Layout | None = None
    format: str = "parquet"
    gzipped: bool = False

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    def is_complete(self) -> bool:
        """Return whether the last ``overwrite`` completed successfully."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def awaits(self, step: str) -> bool:
        """Return whether the table is complete but the downstream ``step`` is not yet ``done``."""
        return self.is_complete() and not files.exists(
            self.spark, f"{self.path}/_{step}_done"
        )

    def done(self, step: str) -> None:
        """Mark the table as consumed by ``step``. The next ``overwrite`` clears the marker."""
        files.touch(self.spark, f"{self.path}/_{step}_done")

    def partitions(self) -> list[str]:
        """Return the sorted values of the existing top-level partitions."""
        return files.list_partition_values(self.spark, self.path, self.layout.column)

    def cells_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partition keys in ``df``, at most one tuple per leaf partition."""
        partition_exprs = self.layout.values().values()
        return [tuple(row) for row in df.select(*partition_exprs).distinct().collect()]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or list and scan only ``partitions`` (values or key tuples)."""
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            partition_keys = (
                key if isinstance(key, tuple) else (key,) for key in partitions
            )
            paths = self._folders_of(partition_keys)
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        options = {"basePath": self.path, **READ_OPTIONS[self.format]}
        return self.spark.read.load(paths, self.format, self.schema, **options).select(
            self.columns
        )

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the whole table. Set ``arranged`` if ``df`` is already grouped by partition."""
        self._write(df, "static", arranged)

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "dynamic", arranged)

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected leaf partitions with ``merge(existing_df, updates_df)``.

        The merged rows are staged first. If the job is interrupted while committing them, the
        next upsert retries the commit, so existing rows are never lost.
        """
        self.finish_upsert()
        if not self.partitions():
            self.replace_partitions(merge(self.read([]), updates_df))
            return
        self._staged().overwrite(
            merge(self.read(self.cells_of(updates_df)), updates_df)
        )
        self.finish_upsert()

    def finish_upsert(self) -> None:
        """Commit the staged rows of a pending upsert, if there is one."""
        staging_table = self._staged()
        if staging_table.awaits("move"):
            self.replace_partitions(staging_table.read())
            staging_table.done("move")

    def redistribute(self, partition_keys: Iterable[tuple]) -> None:
        """Rewrite the given partitions using the current layout. This operation is idempotent."""
        self.finish_upsert()
        partition_keys = list(partition_keys)
        staging_table = self._staged()
        if folders := self._folders_of(partition_keys):
            staging_table.overwrite(self.read(partition_keys))
            self.finish_upsert()
            # Dynamic overwrite skips partitions whose rows have all moved, so clear them here.
            for folder in set(folders) - set(
                self._folders_of(self.cells_of(staging_table.read()))
            ):
                replace(self, path=folder, layout=None).overwrite(self.read([]))

    def partition(self, value: object) -> "Table":
        """Return one top-level partition as a separate table."""
        column = self.layout.column
        fields = StructType.fromDDL(self.schema)
        schema = StructType([field for field in fields if field.name != column]).toDDL()
        path = f"{self.path}/{column}={value}"
        return replace(self, path=path, schema=schema, layout=self.layout.inner)

    def _folders_of(self, keys: Iterable[tuple]) -> list[str]:
        return self._folders(
            self.path, self.layout, {tuple(map(str, key)) for key in keys}
        )

    def _folders(
        self, parent: str, layout: Layout, keys: Iterable[tuple[str, ...]]
    ) -> list[str]:
        """Return the existing folders under ``parent`` for the given partition keys."""
        existing = set(files.list_partition_values(self.spark, parent, layout.column))
        paths = []
        for value, group in groupby(sorted(keys), key=itemgetter(0)):
            if value in existing:
                folder = f"{parent}/{layout.column}={value}"
                subkeys = [key[1:] for key in group]
                paths += (
                    self._folders(folder, layout.inner, subkeys)
                    if all(subkeys)
                    else [folder]
                )
        return paths

    def _staged(self) -> "Table":
        return replace(
            self, path=f"{self.path}/_upsert/rows", layout=None, format="parquet"
        )

    def _write(self, df: DataFrame, overwrite_mode: str, arranged: bool) -> None:
        df, partition_columns = df.select(self.columns), []
        if self.layout:
            df, partition_columns = df.withColumns(self.layout.values()), list(
                self.layout.values()
            )
            if not arranged:
                df = df.hint("rebalance", *partition_columns)
        options = {
            "partitionOverwriteMode": overwrite_mode,
            **WRITE_OPTIONS[self.format],
        }
        options |= _GZIP_OPTIONS if self.gzipped else {}
        if any(isinstance(field.dataType, ArrayType) for field in df.schema):
            options |= _SMALL_ROW_GROUP_OPTIONS
        df.write.save(self.path, self.format, "overwrite", partition_columns, **options)
