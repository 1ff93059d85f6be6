"""Exact hard-negative mining: rows with a different label that score just below a positive.

Both steps run a top-k search within a score range, called a *window*. The window for an anchor's
positives starts unbounded, and the window for a positive's negatives starts as a percentage range
of that positive's score. The lower bound tightens as candidates are found. A tile is scored only
for anchors with a window that overlaps the tile's angular bounds.

Anchors are broadcast in size-limited blocks. Each task keeps a local top-k per window and Spark
merges the results, which avoids shuffling the indexed rows or the full set of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.angular_index import (
    TILE_ROWS,
    AngularIndex,
    QueryBatch,
    References,
    Tile,
    to_padded_matrix,
    iter_tiles,
)
from slotcast.llm.batches import (
    limit_arrow_batch_size,
    positions_within_runs,
    find_run_boundaries,
)
from slotcast.llm.scratch import store, store_sequentially

# Per-task memory budget for a block of anchors: their vectors, per-tile scores and candidates.
ANCHOR_BLOCK_BYTES = 128 << 20

_UNBOUNDED = 1 << 62
_CANDIDATE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("window", "anchor_id", "for_id", "for_score", "id", "score")
    ]
)


@dataclass(frozen=True)
class MiningConfig:
    """The number of ``positives`` to mine per anchor and of ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score.
    Lower-scoring rows give little training signal, and higher ones are likely mislabelled positives.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("ask for at least one positive and one negative")
        if not 0 <= self.least_percent <= self.most_percent <= 200:
            raise ValueError("the percentages must lie in order between 0 and 200")


@dataclass(frozen=True)
class ScoreWindows:
    """Inclusive score ranges, each searched for its top ``k`` rows.

    ``owners`` holds each window's row index in ``anchors``, in ascending order. Candidates must
    have the anchor's label if ``alike`` is true, and a different label otherwise. ``purposes``
    holds the id and score of each window's positive.
    """

    anchors: pa.Table
    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    purposes: np.ndarray
    alike: bool
    k: int


def mine_hard_negatives(
    index: AngularIndex,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = ANCHOR_BLOCK_BYTES,
) -> DataFrame:
    """Mine triplets for indexed rows matching ``is_anchor``, a predicate on ``id`` and ``label``.

    The output columns are ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Candidates are ranked by descending
    score, then ascending id. Rows with the anchor's id are neither positives nor negatives. Anchors
    are deduplicated; duplicate candidates are ranked separately. An empty index yields no triplets,
    nor does a positive with a score below zero or with no candidates in its window.
    """
    limit_arrow_batch_size(index.rows.sparkSession)
    anchors_df = store(
        index.rows.where(is_anchor).select("id", "label", "vector").distinct()
    )
    bytes_per_window = 16 * TILE_ROWS + 64 * config.negatives
    bytes_per_anchor = (
        24 * References(**index.references.value).width
        + config.positives * bytes_per_window
    )
    num_blocks = max(1, math.ceil(anchors_df.count() * bytes_per_anchor / block_bytes))
    block_col = pmod(xxhash64(*anchors_df.columns), lit(num_blocks))
    return store_sequentially(
        _mine_block(index, anchors_df.where(block_col == block_id).toArrow(), config)
        for block_id in range(num_blocks)
    )


def _mine_block(
    index: AngularIndex, anchors: pa.Table, config: MiningConfig
) -> DataFrame:
    all_indices = np.arange(anchors.num_rows)
    limits = np.full(anchors.num_rows, _UNBOUNDED)
    placeholders = np.zeros((2, anchors.num_rows), np.int64)
    positive_windows = ScoreWindows(
        anchors, all_indices, -limits, limits, placeholders, True, config.positives
    )
    positives = _find_top_k_rows(index, positive_windows).toArrow().sort_by("window")
    anchor_indices, *ids_and_scores = (
        positives[name].to_numpy() for name in ("window", "id", "score")
    )

    positive_scores = ids_and_scores[1].astype(object)
    lows = (-(-positive_scores * config.least_percent // 100)).astype(np.int64)
    highs = (positive_scores * config.most_percent // 100).astype(np.int64)
    negative_windows = ScoreWindows(
        anchors,
        anchor_indices,
        lows,
        highs,
        np.array(ids_and_scores),
        False,
        config.negatives,
    )
    return _find_top_k_rows(index, negative_windows).select(
        "anchor_id",
        col("for_id").alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        col("for_score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _find_top_k_rows(index: AngularIndex, windows: ScoreWindows) -> DataFrame:
    """Return each window's top-k rows with their ``rank``, in a single pass over the index."""
    references_bc, windows_bc = (
        index.references,
        index.rows.sparkSession.sparkContext.broadcast(vars(windows)),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = References(**references_bc.value)
        yield search_tiles(
            iter_tiles(batches, references.width),
            ScoreWindows(**windows_bc.value),
            references,
        )

    rank = row_number().over(Window.partitionBy("window").orderBy(desc("score"), "id"))
    candidates_df = index.rows.mapInArrow(
        search_partition, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    return candidates_df.withColumn("rank", rank).where(col("rank") <= windows.k)


def search_tiles(
    tiles: Iterable[Tile], windows: ScoreWindows, references: References
) -> pa.RecordBatch:
    """Return each window's top-k rows among the tiles of a single task."""
    anchors = windows.anchors
    anchor_indices = windows.owners
    queries = QueryBatch(
        to_padded_matrix(anchors["vector"], references.width), references
    )
    anchor_ids, anchor_labels = (
        anchors[name].to_numpy()[anchor_indices] for name in ("id", "label")
    )
    # Empty slots hold the window's lower bound and a sentinel id that sorts last in ties.
    top_k = np.empty((3, len(anchor_indices), windows.k), np.int64)
    scores, ids, is_empty = top_k
    scores[:], ids[:], is_empty[:] = windows.lows[:, None], np.iinfo(np.int64).max, True
    for tile in tiles:
        lower_bounds, upper_bounds = queries.bounds(tile)
        thresholds = np.maximum(scores[:, -1], lower_bounds[anchor_indices])
        overlapping = np.flatnonzero(
            thresholds <= np.minimum(windows.highs, upper_bounds[anchor_indices])
        )
        if not len(overlapping):
            continue
        run_boundaries = find_run_boundaries(anchor_indices[overlapping])
        tile_scores = queries.scores(
            anchor_indices[overlapping[run_boundaries[:-1]]], tile
        )
        score_rows = np.repeat(np.arange(len(tile_scores)), np.diff(run_boundaries))
        meets_threshold = tile_scores.max(axis=1)[score_rows] >= scores[overlapping, -1]
        active_windows = overlapping[meets_threshold]
        tile_scores = tile_scores[score_rows[meets_threshold]]
        enters_top_k = (
            tile_scores + (tile.ids <= ids[active_windows, -1:])
            > scores[active_windows, -1:]
        )
        active_idx, row_idx = np.nonzero(
            enters_top_k & (tile_scores <= windows.highs[active_windows, None])
        )
        window_idx = active_windows[active_idx]
        candidate_scores = tile_scores[active_idx, row_idx]
        is_eligible = (
            tile.labels[row_idx] == anchor_labels[window_idx]
        ) == windows.alike
        is_eligible &= tile.ids[row_idx] != anchor_ids[window_idx]
        _merge_top_k(
            top_k,
            window_idx[is_eligible],
            candidate_scores[is_eligible],
            tile.ids[row_idx[is_eligible]],
        )
    window_idx, slot_idx = np.nonzero(is_empty == 0)
    columns = window_idx, anchor_ids[window_idx], *windows.purposes[:, window_idx]
    return pa.record_batch(
        [*columns, ids[window_idx, slot_idx], scores[window_idx, slot_idx]],
        schema=_CANDIDATE_SCHEMA,
    )


def _merge_top_k(
    top_k: np.ndarray, window_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    """Merge candidates into each window's sorted top-k in place. ``window_idx`` must be ascending."""
    k = top_k.shape[2]
    updated_windows = window_idx[find_run_boundaries(window_idx)[:-1]]
    entries = np.hstack(
        [top_k[:, updated_windows].reshape(3, -1), [scores, ids, np.zeros_like(ids)]]
    )
    window_idx = np.concatenate([np.repeat(updated_windows, k), window_idx])
    order = np.lexsort((entries[2], entries[1], -entries[0], window_idx))
    selected_idx = order[
        positions_within_runs(np.diff(find_run_boundaries(window_idx[order]))) < k
    ]
    top_k[:, updated_windows] = entries[:, selected_idx].reshape(3, -1, k)
