"""Predefined queries that run the corpus operators on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from slotcast.llm.decontamination import Benchmark, with_contamination
from slotcast.llm.html_extraction import train_extractor, with_main_text
from slotcast.llm.jaccard_join import JaccardJoin
from slotcast.llm.language_id import LanguageModel, with_language
from slotcast.llm.lexical_search import search
from slotcast.llm.page_outcomes import OutcomeModel, with_outcomes
from slotcast.llm.sentence_pieces import Vocabulary, with_round_trip
from slotcast.llm.source_mixing import MixConfig, cycled_weights, with_quotas
from slotcast.llm.token_counts import ByteVocabulary, count_section_tokens
from slotcast.llm.toxicity import SEVERITY_STEPS, SeverityModel, with_severity
from slotcast.llm.url_filter import Reputation, Rule, judge_urls
from slotcast.llm.warc_pages import resolve_archived_pages, write_warc
from slotcast.llm.warc_reader import read_warc
from slotcast.runtime import create_scratch_folder
from slotcast.sources.inputs import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

SITE_POLICY = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TRAINING_MIX = MixConfig(cycled_weights([3, 1, 2]), share=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def extract_page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using an extractor trained on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = with_main_text(pages, train_extractor(pages), keep=["page_id", "url"])
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site policy, falling back to host reputation."""
    table_names = "pages", "documents", "labels"
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in table_names
    )
    outcome_model = OutcomeModel.fit(docs, labels, is_bad=col("quality") == 0)
    reputation = Reputation.fit(with_outcomes(pages, outcome_model))
    return judge_urls(pages.select("page_id", "url"), reputation, SITE_POLICY).drop(
        "url"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity on the scale of the ``severity`` label column.

    If that column is missing, the binary ``toxic`` label is used. Grades then range from 0 (clean)
    to 3, and grades above 1 only reflect the number of abusive words in the text.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    label_args = (
        ("severity", ()) if "severity" in labels.columns else ("toxic", SEVERITY_STEPS)
    )
    return with_severity(
        docs, SeverityModel.fit(docs, labels, *label_args), keep=["doc_id"]
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = with_language(
        docs, LanguageModel.fit(docs.filter(~held_out)), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def audit_sentencepiece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return with_round_trip(docs, vocabulary, keep=["doc_id"]).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return with_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def compute_section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the lead section and each paragraph of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = ByteVocabulary.load(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return count_section_tokens(docs, vocabulary, allocation="majority")


def audit_archive_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report each full payload's size and digest."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_archived_pages(
        read_warc(spark, archive_dir),
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, width=3, threshold=0.9).components()


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, items, k=20)


def compute_source_mix_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word quota under ``TRAINING_MIX``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    quotas = with_quotas(docs, TRAINING_MIX, keep=["doc_id", "source"])
    return quotas.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )
