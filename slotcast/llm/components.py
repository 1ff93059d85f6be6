"""Connected components by iterative graph contraction, using only joins and aggregations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from slotcast.llm.scratch import store
from slotcast.runtime import join_lookup

# Upper bound on the size of a row with a few numeric columns in a broadcast hash table.
ENTRY_BYTES = 128


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the edges ``(a, b)`` with a ``component``, the id of one of its members.

    Each iteration merges every node into the minimum-hash node within two hops (Łącki, Mirrokni and
    Włodarczyk, 2018). A star or clique of any size takes one iteration, and a path takes O(log n).
    Minima are aggregated map-side and joins are salted, so a high-degree node's neighbours never
    all land in one task. ``edges`` is read several times and should be materialized.
    """
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mapping = store(_min_hash_within_two_hops(edges, seed))
        mappings.append(mapping)
        contracted = relabel(relabel(edges, "a", mapping), "b", mapping).filter(
            col("a") != col("b")
        )
        canonical = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = store(canonical.distinct())
    if not mappings:
        return edges.select(col("a").alias("id"), col("b").alias("component")).limit(0)
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = store(relabel(previous_mapping, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their components, leaving unmatched ids unchanged."""
    lookup = labels.select(
        col("id").alias(column), col("component").alias("relabelled")
    )
    joined = join_lookup(df, lookup, column, "left", ENTRY_BYTES)
    return joined.withColumn(column, coalesce("relabelled", column)).select(*df.columns)


def _min_hash_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    directions = [
        struct(col(x).alias("id"), col(y).alias("other")) for x, y in ("ab", "ba")
    ]
    directed_edges = edges.select(inline(array(*directions)))
    hashed_nodes = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("id", "other")
    ]
    one_hop_min = store(
        directed_edges.groupBy("other").agg(F.min(least(*hashed_nodes)).alias("least"))
    )
    candidates = join_lookup(
        directed_edges, one_hop_min, "other", row_bytes=ENTRY_BYTES
    )
    return candidates.groupBy("id").agg(F.min("least")["node"].alias("component"))
