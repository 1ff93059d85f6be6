"""Good/bad classification of unlabeled pages, trained on labeled documents.

A naive Bayes classifier uses text statistics as features: the ratios of symbols, uppercase letters,
digits and repeated words. Words themselves are not features, so a hostname does not bias the
predictions for its pages. Training and inference use only the DataFrame API.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    greatest,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    sqrt,
    when,
)

from slotcast.llm.batches import unique_column_name
from slotcast.llm.fitting import balanced_sample
from slotcast.llm.scratch import store

MAX_EXAMPLES = 10_000

_MAX_LEVEL = 12
# Matches HTML comments, boilerplate elements with their contents, and all other tags.
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(title|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"


def extract_visible_text(html: Column) -> Column:
    """Extract a page's approximate visible text, replacing each HTML entity with ``&``."""
    return regexp_replace(
        regexp_replace(html, _NON_CONTENT_PATTERN, " "), r"&#?\w++;", "&"
    )


def _quantize_text_ratios(text: Column) -> list[Column]:
    """Quantize each ratio to a level from 0 to ``_MAX_LEVEL``, with finer bins for small values."""
    words = split(text, r"\s+")
    char_counts = (
        regexp_count(text, lit(pattern))
        for pattern in (r"[!-&*+/:-@\[-`{-~]", "[A-Z]", r"\d")
    )
    ratios = [count / greatest(length(text), lit(1)) for count in char_counts]
    ratios.append((1 - size(array_distinct(words)) / size(words)) ** 4)
    return [(sqrt(ratio) * _MAX_LEVEL).cast("int") for ratio in ratios]


@dataclass(frozen=True)
class OutcomeModel:
    """Log-odds model for bad text: a ``prior`` plus ``evidence`` indexed by feature and level."""

    prior: float
    evidence: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        is_bad: Column,
        key: str = "doc_id",
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
    ) -> "OutcomeModel":
        """Fit on at most ``max_examples`` documents, evaluating ``is_bad`` against ``labels``.

        Null labels, keys and texts are skipped, as are labels with no matching document. Unless
        both classes remain, the model has empty ``evidence`` and predicts null.
        """
        valid_labels = labels.select(
            col(key).alias("key"), is_bad.alias("bad")
        ).dropna()
        sampled_labels = broadcast(
            store(balanced_sample(valid_labels, "bad", max_examples))
        )
        examples = (
            docs.select(key, text)
            .toDF("key", "text")
            .dropna()
            .join(sampled_labels, "key")
        )
        features = _quantize_text_ratios(col("text"))
        grouped = examples.select("bad", posexplode(array(*features))).groupBy(
            "bad", "pos", "col"
        )
        counts = Counter(
            {tuple(row[:-1]): row[-1] for row in grouped.count().collect()}
        )
        levels = range(_MAX_LEVEL + 1)
        class_sizes = [
            sum(counts[label, 0, level] for level in levels) for label in (False, True)
        ]
        if not all(class_sizes):
            return cls(0.0, [])

        def log_likelihood_ratio(feature: int, level: int) -> float:
            p_good, p_bad = (
                counts[label, feature, level] / class_sizes[label]
                for label in (False, True)
            )
            return math.log(
                (p_bad + 1 / sum(class_sizes)) / (p_good + 1 / sum(class_sizes))
            )

        [bad_rate] = valid_labels.agg(avg(col("bad").cast("int"))).first()
        evidence = [
            [log_likelihood_ratio(feature, level) for level in levels]
            for feature in range(len(features))
        ]
        return cls(math.log(bad_rate / (1 - bad_rate)), evidence)


def with_outcomes(
    pages: DataFrame, model: OutcomeModel, html: str = "html"
) -> DataFrame:
    """Add or replace ``bad``, classifying each full page independently. Null HTML yields null."""
    if not model.evidence:
        return pages.withColumn("bad", lit(None).cast("boolean"))
    text_col = unique_column_name(pages, "shown")
    feature_evidence = zip(
        model.evidence, _quantize_text_ratios(col(text_col)), strict=True
    )
    log_odds = sum(
        (lit(list(log_ratios))[level] for log_ratios, level in feature_evidence),
        model.prior,
    )
    is_bad = when(col(text_col).isNotNull(), log_odds > 0)
    return (
        pages.withColumn(text_col, extract_visible_text(col(html)))
        .withColumn("bad", is_bad)
        .drop(text_col)
    )
