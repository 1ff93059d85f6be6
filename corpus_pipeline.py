"""Corpus pipeline: language and toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, including extra columns. Texts are never truncated, and
empty input gives empty output. Intermediate results are written to Parquet in the shared directory,
so losing an executor does not recompute earlier stages. Each is deleted once the next is written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.llm.decontamination import Benchmark, drop_contaminated
from slotcast.llm.jaccard_join import drop_near_duplicates
from slotcast.llm.language_id import LanguageModel, drop_unidentified
from slotcast.llm.queries import (
    SENTENCEPIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
)
from slotcast.llm.sentence_pieces import Vocabulary, with_piece_ids
from slotcast.llm.toxicity import SEVERITY_STEPS, SeverityModel, drop_toxic
from slotcast.runtime import run_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Documents with a null ``lang`` are still classified by their text.
    """
    return drop_unidentified(docs, LanguageModel.fit(docs))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(
        docs, SeverityModel.fit(docs, labels, grade="toxic", steps=SEVERITY_STEPS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids`` and ``n_tokens``. Null or empty text gets only the BOS and EOS ids."""
    return with_piece_ids(
        docs, Vocabulary.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return run_stages(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )
