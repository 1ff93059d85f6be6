"""Test on a synthetic corpus that each stage removes only the documents it targets."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from slotcast.llm.queries import read_corpus_table
from slotcast.llm.scratch import store
from slotcast.runtime import create_scratch_folder, scratch_scope
from tests.llm.corpora import collect_sorted_values, generate_text
from tests.llm.test_sentence_pieces import library_ids

SYLLABLES = {
    "en": "th ing wh ea st ly ed nd".split(),
    "fr": "eau oi que è ou ai ier ç".split(),
}
CLEAN, TOXIC = range(100), range(100, 130)
NO_LETTERS = range(200, 203)
COPIES = range(300, 302)
LEAK = 400
UNLABELLED = 500
LONG = 600


def generate_language_text(seed: object, n_words: int = 80, lang: str = "en") -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


def write_corpus(folder: Path, empty: bool = False) -> None:
    question = generate_language_text("question", 30)
    docs = [
        (n, generate_language_text(n, 80, lang), lang)
        for n, lang in zip(CLEAN, ["en", "fr"] * 50)
    ]
    docs += [(n, f"{generate_language_text(n)} zork plugh", "en") for n in TOXIC]
    docs += [(n, text, "en") for n, text in zip(NO_LETTERS, [None, "", "12 34"])]
    docs += [
        (n, generate_language_text(0) + suffix, "en")
        for n, suffix in zip(COPIES, ["", " the end"])
    ]
    docs += [
        (LEAK, f"{generate_language_text(LEAK)} {question}", "en"),
        (UNLABELLED, generate_language_text(UNLABELLED), None),
    ]
    docs += [(LONG, generate_language_text(LONG, 100_000), "en"), docs[1]]
    columns = dict(zip(["doc_id", "text", "lang"], zip(*docs)))
    conflicting_columns = dict.fromkeys(
        ["key", "grade", "passed", "listed", "clean", "id"], [7] * len(docs)
    )
    tables = {
        "documents": columns | conflicting_columns,
        "labels": {
            "doc_id": range(120),
            "toxic": [int(n in TOXIC) for n in range(120)],
        },
        "benchmark": {"item_id": [0], "text": [question]},
    }
    for name, content in tables.items():
        pq.write_table(
            pa.table(content)[: 0 if empty else None], folder / f"{name}.parquet"
        )


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    write_corpus(tmp_path)
    docs = read_corpus_table(spark, str(tmp_path), "documents")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), target_ids in zip(
        filters, [NO_LETTERS, TOXIC, COPIES, [LEAK]], strict=True
    ):
        filtered_df = store(stage(spark, docs, str(tmp_path)))
        assert filtered_df.schema == docs.schema
        expected = {row for row in docs.collect() if row.doc_id not in target_ids}
        assert set(filtered_df.collect()) == expected, name
        docs = filtered_df
    assert docs.count() == len(CLEAN) + 2
    texts = collect_sorted_values(docs, "text")
    assert collect_sorted_values(encode(spark, docs, str(tmp_path)), "ids") == list(
        map(library_ids, texts)
    )


def test_run_keeps_null_id_rows_and_cleans_up_intermediate_output(spark, tmp_path):
    write_corpus(tmp_path)
    source_rows = pq.read_table(tmp_path / "documents.parquet").to_pylist()
    null_id_rows = [
        source_rows[0] | {"doc_id": None, "text": generate_language_text(f"no id {n}")}
        for n in range(2)
    ]
    rows = [row | {"ids": "own", "n_tokens": -1} for row in source_rows + null_id_rows]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    with scratch_scope(spark):
        caller_dir = Path(create_scratch_folder(spark, "own").removeprefix("file:"))
        result = corpus_pipeline.run(spark, str(tmp_path)).collect()
        assert len(set(caller_dir.parent.iterdir()) - {caller_dir}) == 1
    assert not caller_dir.parent.exists()
    assert Counter(row.doc_id for row in result) == Counter(
        [*CLEAN, UNLABELLED, LONG, None, None]
    )
    assert all(row.ids == library_ids(row.text) and row.n_tokens > 0 for row in result)


def test_empty_tables_return_no_rows(spark, tmp_path):
    write_corpus(tmp_path, empty=True)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[-2:] == ["ids", "n_tokens"] and result.collect() == []
