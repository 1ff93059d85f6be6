"""Exact top-k BM25 search by Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011).

A query's posting lists are sorted by their score upper bounds. Lists whose cumulative bound is
below the current k-th best score are *non-essential*: a document must appear in another list to
reach the top k. Only the essential lists generate candidates, and the non-essential lists' block
maxima prune most of them before those blocks are decompressed.

Each task maintains one heap per query across its shards, and Spark merges the tasks' heaps.
Frequent terms do not cause skew, because each shard has its own posting list. Terms are runs of
ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from slotcast.llm.batches import (
    append_columns,
    limit_arrow_batch_size,
    positions_within_runs,
    find_run_boundaries,
)
from slotcast.llm.posting_lists import (
    POSTING_LISTS_SCHEMA,
    SHARD_WORDS,
    Shard,
    index_partition,
    split_terms,
)
from slotcast.llm.scratch import store, store_sequentially
from slotcast.runtime import join_lookup, repartition_for_compute

# Approximate size of each broadcast block of queries, and the estimated overhead per term.
QUERY_BLOCK_BYTES = 16 << 20
_TERM_BYTES = 48

# Initial window size in documents; later windows grow. The threshold is updated after each one.
_FIRST_WINDOW = 256
# Non-essential lists are decompressed this many at a time, highest upper bound first.
_LISTS_AT_ONCE = 4

# Shard-local document indices and their scores.
ScoredDocs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    For N documents with L terms in total, one with n terms has norm m = 100 - b + b n N // L. A
    term's impact is 10^9 tf // (1000 tf + k1 m), and its weight floor(1000 ln((2N+2) / (2df+1))).
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b lies between 0 and 100 percent"
            )

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm m, using Python integers to avoid int64 overflow."""
        scaled = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(self, tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight."""
        return 10**9 * tf // (1000 * tf + self.k1_tenths * norms)

    def block_maxima(self, shard: Shard, n_docs: int, n_terms: int) -> np.ndarray:
        """Return an upper bound on each block's impacts, which decrease as m / tf increases."""
        base_norm = 99 - self.b_percent
        norm_per_word = self.b_percent * n_docs / n_terms
        min_ratio = (
            np.minimum(base_norm / shard.most_tf, base_norm)
            + norm_per_word * shard.least_spacing
        )
        return (10**9 / (1000 + self.k1_tenths * min_ratio.clip(min=0))).astype(
            np.int64
        ) + 1


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized posting ``lists``, with the non-empty document count and total term count."""

    lists: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        vocabulary: pa.Array | None = None,
        shard_words: int = SHARD_WORDS,
    ) -> "LexicalIndex":
        """Index full texts by the integer ``key``, optionally restricted to a ``vocabulary``.

        Rows with a null key, a null text or no terms are skipped. Rows with duplicate keys are
        indexed as separate documents.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        texts = docs.select(
            col(key).cast("long").alias("id"), col(text).alias("text")
        ).dropna()
        broadcast_vocabulary = spark.sparkContext.broadcast([vocabulary])

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return index_partition(batches, *broadcast_vocabulary.value, shard_words)

        return cls.of(
            store(
                texts.mapInArrow(index_batches, from_arrow_schema(POSTING_LISTS_SCHEMA))
            )
        )

    @classmethod
    def of(cls, posting_lists: DataFrame) -> "LexicalIndex":
        """Create an index from a saved table of posting lists."""
        shard_length = aggregate(
            "doc_lengths", lit(0).cast("long"), lambda total, n: total + n
        )
        shards = posting_lists.where(col("term").isNull())
        n_docs, n_terms = shards.agg(
            F.sum(size("doc_lengths")), F.sum(shard_length)
        ).first()
        return cls(posting_lists, n_docs or 0, n_terms or 0)

    def top(
        self,
        terms: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``query``, ``rank``, ``doc_id`` and ``score`` for each query's top k documents.

        ``terms`` comes from ``extract_query_terms``. Scores are positive, and ties rank by ascending
        id. Each block of queries takes one pass over the posting lists of its terms.
        """
        if k < 1:
            raise ValueError("k must be positive")
        weighted = self._weighted(terms)
        heap_bytes = count_distinct(struct("query")) * 16 * k
        [total_bytes] = weighted.agg(
            F.sum(octet_length("term") + _TERM_BYTES) + heap_bytes
        ).first()
        n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
        block_id = pmod(xxhash64("query"), lit(n_blocks))
        return store_sequentially(
            self._answer(weighted.where(block_id == i), k, scoring)
            for i in range(n_blocks)
        )

    def _weighted(self, terms: DataFrame) -> DataFrame:
        """Return query terms with a positive IDF, weighted by IDF times query term frequency."""
        distinct_terms = store(terms.select("term").distinct())
        idf_weights = (
            self.lists.join(distinct_terms, "term", "semi")
            .groupBy("term")
            .agg(
                floor(1000 * ln((2 * self.n_docs + 2) / (2 * F.sum("df") + 1))).alias(
                    "weight"
                )
            )
        )
        weighted = join_lookup(
            terms, store(idf_weights.where(col("weight") > 0)), "term"
        )
        factor = (col("weight") * col("repeats")).alias("factor")
        return store(weighted.select("query", "term", factor))

    def _answer(self, weighted: DataFrame, k: int, scoring: Bm25) -> DataFrame:
        terms_by_query = weighted.groupBy("query").agg(
            collect_list(struct("term", "factor"))
        )
        block = weighted.sparkSession.sparkContext.broadcast(terms_by_query.toArrow())
        query_terms = broadcast(
            weighted.select("term").distinct().withColumn("asked", lit(True))
        )
        required_lists = self.lists.join(query_terms, "term", "left").where(
            "asked OR term IS NULL"
        )
        shards = repartition_for_compute(
            required_lists.drop("asked"), "shard"
        ).sortWithinPartitions("shard")
        search_partition = partial(
            _search_shards,
            block=block,
            k=k,
            scoring=scoring,
            totals=(self.n_docs, self.n_terms),
        )
        schema = (
            StructType([weighted.schema["query"]])
            .add("doc_id", "long")
            .add("score", "long")
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        )
        ranked = shards.mapInArrow(search_partition, schema).withColumn("rank", rank)
        return ranked.where(col("rank") <= k).select("query", "rank", "doc_id", "score")


def extract_query_terms(
    queries: DataFrame, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Materialize the distinct terms of each ``query`` with their frequencies (``repeats``).

    Rows that share a key, including null, form one query with the terms of their distinct texts.
    """

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        terms, rows = split_terms(texts)
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(texts) + 1)), terms
            )
        ]

    query_texts = queries.select(
        col(key).alias("query"), col(text).alias("text")
    ).distinct()
    tokenized = append_columns(
        query_texts, ["text"], "terms array<binary>", lambda: tokenize, ["query"]
    )
    exploded = tokenized.select("query", explode("terms").alias("term"))
    return store(exploded.groupBy("query", "term").agg(count("*").alias("repeats")))


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    query_key: str = "item_id",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Rank ``docs`` for each query, returning ``query_key``, ``rank``, ``doc_id`` and ``score``.

    Each query returns its top k documents with a positive score, with ties broken by ascending id.
    A query with no matches (e.g. a null text or an empty corpus) returns no rows. Texts are never
    truncated, and other columns are ignored. Null and duplicate keys are handled as in
    ``LexicalIndex.build`` and ``extract_query_terms``. If the query terms fit in one block, only
    their posting lists are built.
    """
    terms = extract_query_terms(queries, query_key)
    distinct_terms = terms.select("term").distinct()
    vocabulary = None
    if (
        distinct_terms.agg(F.sum(octet_length("term") + _TERM_BYTES)).first()[0] or 0
    ) <= block_bytes:
        vocabulary = distinct_terms.toArrow()["term"].combine_chunks()
    index = LexicalIndex.build(docs, vocabulary=vocabulary)
    return index.top(terms, k, scoring, block_bytes).withColumnRenamed(
        "query", query_key
    )


class TopKHeap:
    """A query's current top k documents, in rank order."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. Ties go to the smaller id."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in documents with their exact scores and keep the top k."""
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        top_k = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_k], scores[top_k]


class ShardSearcher:
    """Block-Max MaxScore over one shard, a window of documents at a time."""

    def __init__(self, shard: Shard, scoring: Bm25, n_docs: int, n_terms: int) -> None:
        self._shard, self._scoring = shard, scoring
        self._norms = scoring.norms(shard.lengths, n_docs, n_terms)
        maxima = scoring.block_maxima(shard, n_docs, n_terms)
        self._list_maxima = np.maximum.reduceat(maxima, shard.first_blocks[:-1])
        # Block -1 is a sentinel for an exhausted posting list.
        self._block_maxima = np.append(maxima, 0)

    def run(
        self, list_ids: np.ndarray, factors: np.ndarray, heap: TopKHeap, docs_seen: int
    ) -> None:
        """Update the heap from this shard. ``docs_seen`` counts the documents in earlier shards."""
        bounds = factors * self._list_maxima[list_ids]
        order = np.argsort(bounds)
        list_ids = list_ids[order]
        factors = factors[order]
        cumulative_bounds = np.cumsum(bounds[order])
        start = 0
        while start < len(self._shard.ids) and cumulative_bounds[-1] >= heap.threshold:
            end = min(
                len(self._shard.ids),
                start + max(_FIRST_WINDOW, 3 * (docs_seen + start)),
            )
            pivot = np.searchsorted(cumulative_bounds, heap.threshold)
            candidates = self._propose(list_ids[pivot:], factors[pivot:], start, end)
            docs, scores = self._complete(
                list_ids[:pivot], factors[:pivot], candidates, heap.threshold
            )
            heap.offer(self._shard.ids[docs], scores)
            start = end

    def _propose(
        self, list_ids: np.ndarray, factors: np.ndarray, start: int, end: int
    ) -> ScoredDocs:
        """Return the window's candidates and their partial scores from the essential lists."""
        shard = self._shard
        starts = shard.block_at(list_ids, start)
        ends = np.minimum(
            shard.block_at(list_ids, end - 1) + 1, shard.first_blocks[list_ids + 1]
        )
        counts = ends - starts
        block_indices, docs, tf = shard.decompress(
            np.repeat(starts, counts) + positions_within_runs(counts)
        )
        contributions = np.repeat(factors, counts)[
            block_indices
        ] * self._scoring.impacts(tf, self._norms[docs])
        scores = np.zeros(len(shard.ids), np.int64)
        np.add.at(scores, docs, contributions)
        docs = np.flatnonzero(scores[start:end]) + start
        return docs, scores[docs]

    def _complete(
        self,
        list_ids: np.ndarray,
        factors: np.ndarray,
        candidates: ScoredDocs,
        threshold: int,
    ) -> ScoredDocs:
        """Add non-essential scores, skipping blocks where no candidate can reach the threshold."""
        shard, (docs, scores) = self._shard, candidates
        competitive = scores + factors @ self._list_maxima[list_ids] >= threshold
        docs = docs[competitive]
        scores = scores[competitive]
        blocks = shard.block_at(list_ids[:, None], docs)
        blocks[blocks == shard.first_blocks[list_ids + 1, None]] = -1
        bounds = factors[:, None] * self._block_maxima[blocks]
        while True:
            competitive = np.flatnonzero(scores + bounds.sum(axis=0) >= threshold)
            docs = docs[competitive]
            scores = scores[competitive]
            if not (len(docs) and len(blocks)):
                return docs, scores
            n_remaining = max(len(blocks) - _LISTS_AT_ONCE, 0)
            impacts = self._impacts(blocks[n_remaining:, competitive], docs)
            scores = scores + factors[n_remaining : len(blocks)] @ impacts
            blocks = blocks[:n_remaining, competitive]
            bounds = bounds[:n_remaining, competitive]

    def _impacts(self, blocks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return each document's impacts in its column of ``blocks``, or 0 where it is absent."""
        valid_blocks = blocks[blocks >= 0]
        if not len(valid_blocks):
            return np.zeros_like(blocks)
        valid_blocks.sort()
        unique_blocks = valid_blocks[find_run_boundaries(valid_blocks)[:-1]]
        block_indices, posting_docs, tf = self._shard.decompress(unique_blocks)
        keys = (unique_blocks[block_indices] << 32) + posting_docs
        lookup_keys = (blocks << 32) + docs
        positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        return self._scoring.impacts(tf[positions], self._norms[docs]) * (
            keys[positions] == lookup_keys
        )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_boundaries(batch["shard"].to_numpy()))
    )
    for _, shard_chunks in groupby(chunks, key=lambda chunk: chunk["shard"][0].as_py()):
        yield Shard(pa.Table.from_batches(shard_chunks))


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    k: int,
    scoring: Bm25,
    totals: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    queries, terms_by_query = (
        column.combine_chunks() for column in block.value.columns
    )
    terms, factors = terms_by_query.flatten().flatten()
    factors = factors.to_numpy()
    heaps = [TopKHeap(k) for _ in queries]
    docs_seen = 0
    for shard in (shard for shard in _iter_shards(batches) if len(shard.terms)):
        searcher = ShardSearcher(shard, scoring, *totals)
        list_ids = (
            pc.index_in(terms, shard.terms).fill_null(-1).to_numpy().astype(np.int64)
        )
        for heap, (start, end) in zip(
            heaps, pairwise(terms_by_query.offsets.to_pylist())
        ):
            if len(matched := start + np.flatnonzero(list_ids[start:end] >= 0)):
                searcher.run(list_ids[matched], factors[matched], heap, docs_seen)
        docs_seen += len(shard.ids)
    if docs_seen:
        query_indices = np.repeat(
            np.arange(len(heaps)), [len(heap.ids) for heap in heaps]
        )
        ids, scores = np.hstack([[heap.ids, heap.scores] for heap in heaps])
        yield pa.record_batch(
            {"query": queries.take(query_indices), "doc_id": ids, "score": scores}
        )
