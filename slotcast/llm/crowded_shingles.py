"""Reduce similarity join skew by extending keys that many dissimilar sets share.

Texts from the same template share even their rarest shingles with a constant fraction of the
others, so joining on single shingles is quadratic. Two matching sets also agree on their second and
third common shingle, each skipping only as many as the threshold allows. Hot keys are therefore
replaced by their extensions repeatedly, for as long as that lowers the cost (adaptive prefix
filtering; Wang, Li and Feng, 2012). No matching pair is lost.

Shingles that occur in exactly the same sets, such as those around one word of a template, are
merged into one *token* weighted by their count. Otherwise a longer key would be no more selective.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    size,
    struct,
    xxhash64,
)

from slotcast.llm.components import ENTRY_BYTES
from slotcast.llm.scratch import store
from slotcast.runtime import join_lookup

# A shingle is a hot key if more than this many of its sets are outside its largest component.
CROWD = 256
# Creating and shuffling one posting costs about as much as verifying this many candidate pairs.
PAIRS_PER_POSTING = 16

POSTING = ("shingle", "id", "size", "reach", "component")


def reach(max_overlap: Column, threshold: Fraction) -> Column:
    """Return the largest set size that can match a set of ``size``, given ``max_overlap``."""
    numerator, denominator = threshold.as_integer_ratio()
    return call_function(
        "div", max_overlap * (numerator + denominator), lit(numerator)
    ) - col("size")


def summarize_postings(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate postings per shingle.

    Returns the posting count (``members``), the ``largest`` component, the number of postings
    outside it (``outsiders``), the minimum ``size`` and the maximum ``reach``.
    """
    component_stats = postings.groupBy(*group_cols, "shingle", "component").agg(
        count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    return component_stats.groupBy(*group_cols, "shingle").agg(
        F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )


def prune_postings(
    postings: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Extend hot keys to reduce the number of candidate pairs without losing any matches.

    Returns the resulting postings and a summary of the keys that span multiple components.
    """
    summary = store(summarize_postings(postings).filter("outsiders > 0"))
    hot_keys = summary.filter(col("outsiders") > CROWD).select("shingle", "least_size")
    if hot_keys.isEmpty():
        return postings, summary
    flagged = _join_key_summary(postings, hot_keys)
    min_size = col("least_size")
    finalized = [flagged.filter(min_size.isNull())]
    candidates = flagged.filter(col("reach") >= min_size).groupBy(
        "id", "size", "component"
    )
    roots = store(candidates.agg(F.min(min_size).alias("least_size")))
    chains = _build_token_chains(shingle_sets.join(roots, "id", "semi"))
    roots = roots.withColumns(dict.fromkeys(["shingle", "matched", "passed"], lit(0)))
    level = store(_extend_posting_keys(roots, chains, threshold))

    while not (keys_to_extend := store(_select_keys_to_extend(level))).isEmpty():
        parents = join_lookup(level, keys_to_extend, "shingle", row_bytes=ENTRY_BYTES)
        extended = store(_extend_posting_keys(parents, chains, threshold))
        cost = F.sum(col("members") * (col("outsiders") + PAIRS_PER_POSTING))
        extended_costs = (
            summarize_postings(extended, "parent")
            .groupBy("parent")
            .agg(cost)
            .toDF("shingle", "work")
        )
        improved_keys = store(
            keys_to_extend.join(extended_costs, "shingle")
            .filter("work < pairs")
            .select("shingle", "work")
        )
        finalized.append(_join_key_summary(level, improved_keys).filter("work IS NULL"))
        level = join_lookup(
            extended,
            improved_keys.toDF("parent", "work"),
            "parent",
            row_bytes=ENTRY_BYTES,
        )
        level = level.drop("work")
    pruned = store(
        reduce(DataFrame.union, (df.select(*POSTING) for df in (*finalized, level)))
    )
    return pruned, store(summarize_postings(pruned).filter("outsiders > 0"))


def _join_key_summary(postings: DataFrame, key_summary: DataFrame) -> DataFrame:
    return join_lookup(postings, key_summary, "shingle", "left", ENTRY_BYTES)


def _build_token_chains(shingle_sets: DataFrame) -> DataFrame:
    """Materialize each set's tokens, with the cumulative weight of rarer tokens in ``before``.

    All chains end in the same zero-weight sentinel, so sets with no further overlap still join.
    """
    exploded = shingle_sets.select("id", explode(flatten("segments")).alias("shingle"))
    signature_aggs = count("*").alias("n"), bit_xor(xxhash64("id")).alias("token")
    by_signature = (
        exploded.groupBy("shingle").agg(*signature_aggs).groupBy("n", "token")
    )
    tokens = store(
        by_signature.agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
    )
    # Tokens unique to one of these sets can never overlap, so leave them out of the chains.
    shared_tokens = join_lookup(
        exploded, tokens.filter("n > 1"), "shingle", row_bytes=ENTRY_BYTES
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("id").orderBy("n", "token")
    )
    with_offsets = shared_tokens.withColumn("before", cumulative_weight - col("weight"))
    zero = lit(0).cast("long")
    sentinel = struct(
        F.sum("weight").alias("before"), zero.alias("token"), zero.alias("weight")
    )
    chain = array_append(collect_list(struct("before", "token", "weight")), sentinel)
    return store(
        with_offsets.groupBy("id").agg(
            chain.alias("chain"), F.sum("weight").alias("total")
        )
    )


def _extend_posting_keys(
    postings: DataFrame, chains: DataFrame, threshold: Fraction
) -> DataFrame:
    """Extend each posting's key once per later token that could be the next common token.

    ``passed`` is the chain weight consumed so far, and ``matched`` is the weight of the key.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def max_overlap(token: Column) -> Column:
        return col("matched") + col("total") - token["before"]

    def is_candidate(token: Column) -> Column:
        meets_threshold = max_overlap(token) * denominator >= col("size") * numerator
        meets_size_bound = reach(max_overlap(token), threshold) >= col("least_size")
        return (token["before"] >= col("passed")) & meets_threshold & meets_size_bound

    candidates = postings.join(chains, "id").withColumn(
        "options", F.filter("chain", is_candidate)
    )
    token = col("next")
    return candidates.withColumn("next", explode("options")).select(
        col("shingle").alias("parent"),
        xxhash64("shingle", token["token"]).alias("shingle"),
        "id",
        "size",
        reach(max_overlap(token), threshold).alias("reach"),
        "component",
        (col("matched") + token["weight"]).alias("matched"),
        (token["before"] + token["weight"]).alias("passed"),
        size("options").alias("siblings"),
    )


def _select_keys_to_extend(level: DataFrame) -> DataFrame:
    """Return the keys whose candidate ``pairs`` exceed the estimated cost of extending them."""
    branching = level.groupBy("shingle").agg(avg("siblings").alias("branching"))
    key_summary = summarize_postings(level).join(branching, "shingle")
    expensive_keys = key_summary.filter(
        col("outsiders") > PAIRS_PER_POSTING * col("branching")
    )
    return expensive_keys.selectExpr(
        "shingle", "least_size", "members * outsiders AS pairs"
    )
