"""Test that each document is compared with its edited copy and neighbour, even across ID ranges."""

import hashlib

import pyarrow as pa
import pytest

from slotcast.llm.fingerprints import Digester, likeness
from slotcast.llm.neighbours import compute_similarity_after_edit
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("count", [0, 1, 90])
def test_similarities_match_sequential_scan_by_descending_id(spark, count):
    def edit(text: str, next_text: str) -> str:
        return next_text[:40] + text[20:]

    ids = [2**62 + n if n % 2 else -(n**3) for n in range(count)]
    texts = [
        generate_text(n, 9 * n) + "é🧪" if n % 7 != 3 else None for n in range(count)
    ]
    columns = {"doc_id": pa.array(ids, "int64"), "text": pa.array(texts, "str")}
    df = spark.createDataFrame(pa.table(columns | {"borrowed": columns["doc_id"]}))
    digester = Digester.fit(df)
    docs = sorted(zip(ids, (text or "" for text in texts)), reverse=True)
    expected = []
    for (doc_id, text), (_, next_text) in zip(docs, docs[1:] + docs[:1]):
        digest, edited_digest, next_digest = digester.digest(
            pa.array([text, edit(text, next_text), next_text])
        )
        sha256 = hashlib.sha256(edit(text, next_text).encode()).hexdigest()
        similarities = likeness(digest, edited_digest), likeness(digest, next_digest)
        expected.append(
            (doc_id, len(text), sha256, digest, edited_digest, *similarities)
        )
    assert (
        sorted(compute_similarity_after_edit(df, edit).collect(), reverse=True)
        == expected
    )
