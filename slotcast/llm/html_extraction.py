"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

The model is trained on a size-limited sample of labelled pages. Inference then runs within each
partition, without a shuffle.
"""

import zlib
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, xxhash64

from slotcast.llm.batches import append_columns
from slotcast.llm.chain_crf import LabeledSequence, ChainCrf
from slotcast.llm.fitting import balanced_sample
from slotcast.llm.html_blocks import extract_leaf_blocks
from slotcast.llm.html_features import extract_block_features
from slotcast.llm.html_layouts import ARTICLE_MARKER, generate_page
from slotcast.llm.scratch import store
from slotcast.runtime import repartition_for_compute

MAX_TRAINING_PAGES = 1500


def train_extractor(
    pages_df: DataFrame,
    main_text: str | None = None,
    html_col: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
    penalty: float = 0.5,
) -> ChainCrf:
    """Train the CRF from zero weights on a sample of at most ``max_pages`` distinct whole pages.

    ``main_text`` names a column with each page's ground-truth text, one block per line. Each page
    is then augmented with a copy whose semantic tags and names are masked, so the model learns not
    to depend on them. Without that column, the sample's words fill about ``max_pages`` synthetic
    layouts with known labels. Null pages and labels are skipped; if no pages remain, the model
    extracts no text.
    """
    ground_truth_col = col(main_text) if main_text else lit(None).cast("string")
    input_df = pages_df.select(html_col, ground_truth_col, lit(0)).toDF(
        "html", "truth", "all"
    )
    valid_df = input_df.dropna(subset=["html", "truth"] if main_text else ["html"])
    sample_df = store(balanced_sample(valid_df, "all", max_pages))
    num_layouts = max(1, round(max_pages / max(sample_df.count(), 1)))

    def build_sequences(html: str, ground_truth: str | None) -> list[LabeledSequence]:
        return (
            _build_synthetic_sequences(html, num_layouts)
            if ground_truth is None
            else _build_labeled_sequences(html, ground_truth)
        )

    def featurize_batch(
        pages: pa.Array, ground_truths: pa.Array
    ) -> list[list[list[LabeledSequence]]]:
        return [
            list(map(build_sequences, pages.to_pylist(), ground_truths.to_pylist()))
        ]

    schema = (
        "chains array<struct<features: array<array<string>>, labels: array<boolean>>>"
    )
    partitioned_df = repartition_for_compute(
        sample_df.withColumn("draw", xxhash64("html", "truth")), "draw", per_core=1
    )
    features_df = append_columns(
        partitioned_df,
        ["html", "truth"],
        schema,
        lambda: featurize_batch,
        keep=["draw"],
    )
    sequences = (
        features_df.select("draw", inline("chains"))
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    return ChainCrf.fit(list(zip(sequences.features, sequences.labels)), penalty)


def with_main_text(
    pages_df: DataFrame,
    model: ChainCrf,
    html_col: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``text``, ``n_blocks`` and ``n_kept`` to the columns in ``keep`` (all by default).

    ``text`` contains the blocks the model labels as article content, one per line in document
    order. It is empty if the page is null, empty or has no article. Pages are never truncated,
    duplicate rows are preserved, and input columns named like the new ones are overwritten.
    """

    def extract_batch(pages: pa.Array) -> list[tuple]:
        return list(
            zip(*(_extract_main_text(html, model) for html in pages.to_pylist()))
        )

    schema = "text string, n_blocks long, n_kept long"
    return append_columns(pages_df, [html_col], schema, lambda: extract_batch, keep)


def _extract_main_text(html: str | None, model: ChainCrf) -> tuple[str, int, int]:
    blocks, elements = extract_leaf_blocks(html)
    labels = model.decode(extract_block_features(blocks, elements))
    article_lines = [block.text for block, label in zip(blocks, labels) if label]
    return "\n".join(article_lines), len(blocks), len(article_lines)


def _build_labeled_sequences(html: str, ground_truth: str) -> list[LabeledSequence]:
    blocks, elements = extract_leaf_blocks(html)
    article_lines = {" ".join(line.split()) for line in ground_truth.split("\n")}
    labels = [block.text in article_lines for block in blocks]
    return [
        (extract_block_features(blocks, elements, use_landmarks), labels)
        for use_landmarks in (True, False)
    ]


def _build_synthetic_sequences(html: str, num_layouts: int) -> list[LabeledSequence]:
    words = [
        word for block in extract_leaf_blocks(html)[0] for word in block.text.split()
    ]
    seed, sequences = zlib.crc32(html.encode()), []
    for layout_idx in range(num_layouts):
        blocks, elements = extract_leaf_blocks(
            generate_page(f"{seed} {layout_idx}", words)
        )
        labels = [block.text.startswith(ARTICLE_MARKER) for block in blocks]
        unmarked_blocks = [
            replace(block, text=block.text.removeprefix(ARTICLE_MARKER))
            for block in blocks
        ]
        sequences.append((extract_block_features(unmarked_blocks, elements), labels))
    return sequences
