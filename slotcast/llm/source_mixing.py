"""Mix sources according to target weights, with exact token budgets.

Each document gets a hash-based sort key, which puts each source in a deterministic pseudorandom
order. A source's budget is a number of full epochs plus a remainder. The remainder is filled in
that order, stopping at the token where the running total reaches it.

The running total is a distributed prefix sum. Sort keys are uniformly distributed, so equal-width
ranges hold equal shares of a source of any size and no sampling is needed. Each range is aggregated
map-side, sorted independently, and offset by the total of the preceding ranges.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from slotcast.llm.batches import append_columns
from slotcast.llm.scratch import store
from slotcast.operators.ordering import with_row_index
from slotcast.runtime import task_count

# Approximate maximum number of documents in one range of a source.
RANGE_DOCUMENTS = 500_000

_WORD = r"[^\x20\x09-\x0D]+"
_DRAWS = 1 << 62
_ADDED = ("size", "source_size", "target", "offset", "taken")

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name. Unlisted sources and the null source get ``default``."""

    def add_weights(df: DataFrame) -> DataFrame:
        names = lit(list(weights)).cast("array<string>")
        weight_map = map_from_arrays(names, lit([*map(float, weights.values())]))
        return df.withColumn("weight", coalesce(weight_map[df.source], lit(default)))

    return add_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, in code point order with null last."""

    def add_weights(df: DataFrame) -> DataFrame:
        index = (col("place") % len(weights)).cast("int")
        indexed_df = with_row_index(df, ["source"], "place")
        return indexed_df.withColumn("weight", lit([*map(float, weights)])[index]).drop(
            "place"
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus size, capped at ``max_epochs`` per source."""

    weights: WeightFunction
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "share and max_epochs must be finite, and max_epochs positive"
            )


def count_words(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD))


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``target`` token count to a DataFrame of ``source`` and ``source_size``.

    Targets are proportional to the weights and capped at ``max_epochs``; the excess is
    redistributed until no source exceeds its cap. A source without a positive weight gets 0. If all
    sources are capped, the mix is smaller than requested. Each iteration is a single aggregation,
    so this scales to any number of sources.
    """
    weighted_df = config.weights(sources_df)
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(config.max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total, n_capped, capped_tokens, uncapped_weight = weighted_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(weight * tokens_per_weight, cap).alias("target")
            return weighted_df.select("source", "source_size", target)
        tokens_per_weight = max(
            tokens_per_weight, (total * config.share - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def with_quotas(
    docs_df: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) with each document's token quota in the mix.

    The new columns are the document's ``size`` in tokens (its word count by default), its source's
    ``source_size`` and ``target``, its token ``offset`` within an epoch of the source, and the
    tokens ``taken`` across all epochs. For each source, ``taken`` sums to the rounded target.

    A null or empty text, or a null or negative size, counts as 0. Null is treated as a regular
    source. Every row is a document, even with a null or duplicate key; rows with the same key and
    text sort next to each other. Empty input gives empty output, and existing columns with the new
    names are replaced.
    """
    keep_cols = (
        (docs_df if keep is None else docs_df.select(*keep)).drop(*_ADDED).columns
    )
    token_count = count_words(col(text)) if size is None else size
    sized_df = docs_df.select(
        struct(*(f"`{name.replace('`', '``')}`" for name in keep_cols)).alias("row"),
        _null_safe_join_key(col(source)),
        greatest(token_count.cast("long"), lit(0)).alias("size"),
        pmod(xxhash64(lit(config.seed), key, text), lit(_DRAWS)).alias("draw"),
        col(key).alias("key"),
    )
    # Materialize only narrow rows; reading full texts twice is preferable to copying them.
    sized_df = sized_df if text in keep_cols else store(sized_df)
    n_ranges = max(
        task_count(docs_df.sparkSession), math.ceil(sized_df.count() / RANGE_DOCUMENTS)
    )
    range_width = lit(_DRAWS // n_ranges + 1)
    bucketed_df = sized_df.withColumn(
        "range", call_function("div", col("draw"), range_width)
    )

    range_window = Window.partitionBy("origin", "range").orderBy("draw", "key", "size")
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = bucketed_df.join(
        _compute_range_offsets(bucketed_df, config), ["origin", "range"]
    )
    offsets_df = joined_df.withColumn(
        "offset", col("start") + running_total - col("size")
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    last_epoch_tokens = least(
        greatest(budget % epoch_size - col("offset"), lit(0)), "size"
    )
    quota = call_function("div", budget, epoch_size) * col("size") + last_epoch_tokens
    return offsets_df.withColumn("taken", quota).select("row.*", *_ADDED)


def build_text_mix(
    docs_df: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return one row per document for each ``epoch`` that includes it, with its ``n_words``.

    The text that exhausts a source's budget is truncated at that word. Texts without words are
    excluded. Edge cases are handled as in ``with_quotas``, whose columns are also returned.
    """
    quotas_df = with_quotas(
        docs_df.drop("epoch", "n_words"), config, None, key, source, text
    )
    last_epoch = call_function("div", col("taken") - 1, col("size")).cast("int")
    exploded_df = quotas_df.filter(col("taken") > 0).withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    remaining_words = col("taken") - col("epoch") * col("size")
    exploded_df = exploded_df.withColumn("n_words", least("size", remaining_words))

    def truncate(*columns: pa.Array) -> list[list[str]]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [
            [doc if n == size else _truncate_to_words(doc, n) for doc, n, size in rows]
        ]

    truncated_df = append_columns(
        exploded_df, [text, "n_words", "size"], f"`{text}` string", lambda: truncate
    )
    return truncated_df.to(exploded_df.schema.toNullable())


def _null_safe_join_key(source: Column) -> Column:
    """Wrap the source in a struct so that nulls match in joins."""
    return struct(source.alias("source")).alias("origin")


def _compute_range_offsets(bucketed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``start`` token offset per source and range, with the source's size and target."""
    ranges_df = store(
        bucketed_df.groupBy("origin", "range").agg(F.sum("size").alias("tokens"))
    )
    sources_df = store(
        ranges_df.groupBy("origin.source").agg(F.sum("tokens").alias("source_size"))
    )
    targets_df = compute_source_targets(sources_df, config)
    targets_df = targets_df.select(
        _null_safe_join_key(col("source")), "source_size", "target"
    )
    start = F.sum("tokens").over(Window.partitionBy("origin").orderBy("range")) - col(
        "tokens"
    )
    return store(
        ranges_df.select("origin", "range", start.alias("start")).join(
            targets_df, "origin"
        )
    )


def _truncate_to_words(text: str, n_words: int) -> str:
    return text[: next(islice(re.finditer(_WORD, text), n_words - 1, None)).end()]
