"""Index of quantized vectors that bounds inner products using angles to reference directions.

If a query is at angle a to a reference and a row is at angle b, the angle between them lies in
[|a - b|, a + b] by the spherical triangle inequality. Each reference gives one such interval. The
cosines of the tightest interval, multiplied by both norms, bound the score without computing it.

Each row is assigned to the *cell* of its nearest reference and stores its angles to that reference
and the reference's nearest neighbours. Rows are sorted by cell, norm and angle, so a *tile* of
consecutive rows covers a narrow range of each and can share a single bound. The choice of
references affects only pruning efficiency, never the results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    lit,
    log2,
    pmod,
    size,
    transform,
    xxhash64,
)

from slotcast.llm.batches import (
    append_columns,
    positions_within_runs,
    find_run_boundaries,
)
from slotcast.llm.scratch import store
from slotcast.runtime import task_count

# Maximum scalar values in the sample used to fit references, with at least 16 rows per reference.
SAMPLE_VALUES = 1 << 20
TILE_ROWS = 256

_ROWS_PER_REFERENCE = 16
_ANGLES_PER_ROW = 4
_FITTING_PASSES = 4
_VALUES_PER_PARTITION = 1 << 25
# Below this squared norm, components fit in 32 bits and inner products fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**61
# arccos can amplify an error e to sqrt(2e). This tolerance covers millions of dimensions.
_ANGLE_SLACK = 1e-4
_COSINE_SLACK = 1e-9


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix with ``width`` columns, zero-padding shorter vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[
        np.repeat(np.arange(len(matrix)), lengths), positions_within_runs(lengths)
    ] = values
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. Zero vectors remain zero, orthogonal to every vector."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass(frozen=True)
class References:
    """Reference unit vectors (``directions``) and their nearest-neighbour indices (``fellows``).

    Each row stores its angles to the references listed in ``fellows`` for its cell.
    """

    directions: np.ndarray
    fellows: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int) -> "References":
        """Fit up to ``max_centroids`` centroids to the sample using spherical k-means."""
        unit_vectors, norms = _normalize_vectors(sample)
        unit_vectors = (
            unit_vectors[norms > 0] if norms.any() else np.eye(1, sample.shape[1])
        )
        centroids = np.unique(unit_vectors[:max_centroids], axis=0)
        for _ in range(_FITTING_PASSES):
            sums = np.zeros_like(centroids)
            for chunk in np.array_split(
                unit_vectors, math.ceil(len(unit_vectors) / TILE_ROWS)
            ):
                np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
            new_centroids, norms = _normalize_vectors(sums)
            centroids = np.where(norms[:, None] > 0.5, new_centroids, centroids)
        neighbours = [
            np.argsort(-(centroids @ centroid))[:_ANGLES_PER_ROW].copy()
            for centroid in centroids
        ]
        return cls(centroids, np.array(neighbours))

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return self.directions.shape[1]

    def locate(self, vectors: pa.Array) -> list:
        """Return each vector's norm, cell and angles to that cell's nearest references."""
        unit_vectors, norms = _normalize_vectors(to_padded_matrix(vectors, self.width))
        cosines = unit_vectors @ self.directions.T
        cells = cosines.argmax(axis=1)
        angles = np.arccos(
            np.take_along_axis(cosines, self.fellows[cells], 1).clip(-1, 1)
        )
        offsets = np.arange(len(angles) + 1) * angles.shape[1]
        angle_lists = pa.ListArray.from_arrays(
            offsets, angles.astype(np.float32).ravel()
        )
        return [norms, cells.astype(np.int32), angle_lists]


@dataclass(frozen=True)
class Tile:
    """A block of consecutive rows from one cell."""

    cell: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def iter_tiles(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Tile]:
    """Split batches of indexed rows into tiles."""
    for batch in (batch for batch in batches if batch.num_rows):
        cells, ids, labels, norms = (
            batch[c].to_numpy() for c in ("cell", "id", "label", "norm")
        )
        angles = (
            batch["angles"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(ids), -1)
        )
        columns = ids, labels, to_padded_matrix(batch["vector"], width), norms, angles
        for cell_start, cell_end in pairwise(find_run_boundaries(cells)):
            for start in range(cell_start, cell_end, TILE_ROWS):
                row_slice = slice(start, min(start + TILE_ROWS, cell_end))
                yield Tile(cells[start], *(column[row_slice] for column in columns))


class QueryBatch:
    """A batch of query vectors for computing score bounds and exact scores against tiles."""

    def __init__(self, vectors: np.ndarray, references: References) -> None:
        self._vectors = vectors
        self._references = references
        self._units, self._norms = _normalize_vectors(vectors)
        self._cell, self._angles = None, None

    def bounds(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper bounds on each query's scores in the tile."""
        if tile.cell != self._cell:
            neighbours = self._references.directions[
                self._references.fellows[tile.cell]
            ]
            self._cell, self._angles = tile.cell, np.arccos(
                (neighbours @ self._units.T).clip(-1, 1)
            )
        query_angles = self._angles
        tile_min = tile.angles.min(axis=0)[:, None]
        tile_max = tile.angles.max(axis=0)[:, None]
        min_angle = (
            np.maximum(query_angles - tile_max, tile_min - query_angles).max(axis=0)
            - _ANGLE_SLACK
        )
        max_angle = (
            np.minimum(
                query_angles + tile_max, 2 * np.pi - query_angles - tile_min
            ).min(axis=0)
            + _ANGLE_SLACK
        )
        min_projection = (
            np.cos(np.minimum(max_angle, np.pi)) - _COSINE_SLACK
        ) * self._norms
        max_projection = (
            np.cos(np.maximum(min_angle, 0)) + _COSINE_SLACK
        ) * self._norms
        min_norm = tile.norms.min()
        max_norm = tile.norms.max()
        return (
            np.floor(np.minimum(min_projection * min_norm, min_projection * max_norm)),
            np.ceil(np.maximum(max_projection * min_norm, max_projection * max_norm)),
        )

    def scores(self, selected: np.ndarray, tile: Tile) -> np.ndarray:
        """Compute exact inner products between the selected queries and the tile's rows.

        No partial sum exceeds the product of the norms, so the faster floating-point matrix
        multiplication is exact as long as that product fits in the dtype's mantissa.
        """
        max_abs_score = self._norms[selected].max() * tile.norms.max()
        dtype = (
            np.float32
            if max_abs_score < 2**23
            else np.float64 if max_abs_score < 2**52 else np.int64
        )
        return (
            self._vectors[selected].astype(dtype) @ tile.vectors.astype(dtype).T
        ).astype(np.int64)


@dataclass(frozen=True)
class AngularIndex:
    """Materialized rows of ``id``, ``label``, ``vector``, ``norm``, ``cell`` and ``angles``.

    ``references`` is broadcast as a plain dict so executors can unpickle it without this package.
    """

    rows: DataFrame
    references: Broadcast

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        scale: int = 256,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
        label_col: str = "label",
        sample_values: int = SAMPLE_VALUES,
    ) -> "AngularIndex":
        """Build the index, quantizing each component x to ``floor(scale * x)``.

        Keys and labels are integers. A row is dropped if its key, label or vector is null, a
        component is null or non-finite, or its norm is so large that scores could overflow 64 bits.
        Shorter vectors, including empty ones, are zero-padded. Duplicate rows are preserved and
        other columns are ignored.
        """
        scaled = transform(vector_col, lambda x: x.cast("double") * scale)
        scaled_df = embeddings.select(
            col(key_col).cast("long"), col(label_col).cast("long"), scaled
        )
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        valid_df = (
            scaled_df.toDF("id", "label", "vector")
            .dropna()
            .filter(squared_norm < _MAX_SQUARED_NORM)
        )
        quantized_df = valid_df.withColumn(
            "vector", transform("vector", lambda x: floor(x).cast("int"))
        )
        quantized_df = store(quantized_df)
        row_count, width = quantized_df.agg(count("*"), F.max(size("vector"))).first()
        width = max(width or 0, 1)

        spark = embeddings.sparkSession
        fields = vars(_fit_references(quantized_df, row_count, width, sample_values))
        references_bc = spark.sparkContext.broadcast(fields)
        schema = "norm double, cell int, angles array<float>"
        indexed_df = append_columns(
            quantized_df,
            ["vector"],
            schema,
            lambda: References(**references_bc.value).locate,
        )
        # Use id as the last sort key so that duplicate vectors are spread across partitions.
        sort_keys = "cell", F.round(log2(col("norm") + 1)), col("angles")[0], "id"
        num_partitions = max(
            task_count(spark, 1), math.ceil(row_count * width / _VALUES_PER_PARTITION)
        )
        sorted_df = indexed_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return cls(store(sorted_df), references_bc)


def _fit_references(
    df: DataFrame, row_count: int, width: int, sample_values: int
) -> References:
    """Fit up to sqrt(``row_count``) references, subject to the ``sample_values`` limit."""
    sample_size = max(
        1,
        min(
            sample_values // max(width, 16), math.isqrt(row_count) * _ROWS_PER_REFERENCE
        ),
    )
    hash_bucket = pmod(xxhash64("id"), lit(max(row_count, 1)))
    sample = (
        df.filter(hash_bucket < sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return References.fit(
        to_padded_matrix(sample["vector"], width),
        max(1, sample_size // _ROWS_PER_REFERENCE),
    )
