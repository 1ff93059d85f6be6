"""Two-stage language identification: first the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An
SVM trained on only two related languages learns the features that distinguish them from each
other, rather than those that distinguish both from the rest.

A one-vs-one classifier predicts a class even for an unseen language. The model therefore also
records its n-gram vocabulary and the minimum vocabulary coverage expected of a known language.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, percentile

from slotcast.llm.batches import append_columns, filter_by_text, to_utf8_bytes
from slotcast.llm.fitting import balanced_sample
from slotcast.llm.scratch import store
from slotcast.llm.words import ALPHABETIC, normalize_unicode

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
# Each SVM is 128 KB, so this keeps the model within 128 MB.
MAX_MACHINES = 1024
# ISO 639-1 codes by family. Unlisted languages are assigned a family by n-gram similarity.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "east slavic": "be ru uk",
    "finnic": "et fi",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms tl",
    "north germanic": "da fo is nb nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "south slavic": "bg bs hr mk sl sr",
    "turkic": "az kk ky tr tt uz",
    "west germanic": "af de en fy lb nl",
    "west slavic": "cs pl sk",
}

_FEATURE_BITS = 15
_LONGEST_NGRAM = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 20
# Training examples are augmented with excerpts of these lengths so the SVMs handle short texts.
_EXCERPT_WORDS = (2, 8)
# Slope of the sigmoid that maps margin to confidence: a margin of 1 gives 0.99.
_SHARPNESS = 5.0
# Minimum cosine similarity between centroids for two languages to count as related.
_KINSHIP = 0.75
# Minimum document frequency for a max-length n-gram to enter the vocabulary, and its hash width.
_KNOWN_FROM, _KNOWN_BITS = 2, 22
# A text is out of distribution if its coverage is this margin below this quantile of the examples.
_FAMILIARITY_MARGIN, _STRANGEST = 0.15, 0.005
# Pseudocount of known n-grams, so that a single name or typo does not get a short text rejected.
_CREDIT_NGRAMS = 50

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A column of weights for each pair of ``classes``; a positive margin favours the first."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, vector: SparseFeatures) -> tuple[str, float]:
        """Return the class with the most pairwise votes and the confidence of its lowest margin.

        Ties are broken by the largest minimum margin, then by class name.
        """
        n_classes = len(self.classes)
        votes = [0] * n_classes
        min_margins = [np.inf] * n_classes
        margins = (vector[1] @ self.weights.take(vector[0], axis=0)).tolist()
        for (i, j), margin in zip(combinations(range(n_classes), 2), margins):
            votes[i if margin >= 0 else j] += 1
            min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
                min_margins[j], -margin
            )
        best = max(
            range(n_classes), key=lambda index: (votes[index], min_margins[index])
        )
        return (
            self.classes[best],
            float(1 + np.tanh(_SHARPNESS * min_margins[best] / 2)) / 2,
        )


@dataclass(frozen=True)
class Familiarity:
    """An n-gram vocabulary bitmap (``known``) and the minimum coverage a text needs (``floor``)."""

    known: np.ndarray
    floor: float

    @classmethod
    def fit(cls, sample: DataFrame) -> "Familiarity":
        """Build the vocabulary and calibrate ``floor`` on the examples' leave-one-out coverage."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(1 << _KNOWN_BITS, np.int32)
            for words in (
                words for batch in batches for words in _words(batch["text"])
            ):
                doc_freqs[np.concatenate(list(_iter_longest_ngram_hashes(words)))] += 1
            yield pa.record_batch(
                {"bin": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
            )

        counts = (
            sample.select("text")
            .mapInArrow(count_doc_freqs, "bin long, n int")
            .groupBy("bin")
            .sum("n")
        )
        bins, bin_counts = (column.to_numpy() for column in counts.toArrow().columns)
        doc_freqs = np.bincount(bins, bin_counts, 1 << _KNOWN_BITS)
        leave_one_out = cls(
            np.packbits(doc_freqs > _KNOWN_FROM, bitorder="little"), 0.0
        )

        def compute_coverage(texts: pa.Array) -> list[list[float]]:
            return [list(map(leave_one_out.share, _words(texts)))]

        coverages = append_columns(
            sample, ["text"], "share double", lambda: compute_coverage, keep=[]
        )
        [low_quantile] = coverages.agg(percentile("share", _STRANGEST)).first()
        known = np.packbits(doc_freqs >= _KNOWN_FROM, bitorder="little")
        return cls(known, (low_quantile or 0) - _FAMILIARITY_MARGIN)

    def share(self, words: list[bytes]) -> float:
        """Return the fraction of n-grams in the vocabulary, smoothed in favour of short texts."""
        known = total = _CREDIT_NGRAMS
        for bins in _iter_longest_ngram_hashes(words):
            known += np.count_nonzero(self.known.take(bins >> 3) >> (bins & 7) & 1)
            total += len(bins)
        return float(known / total)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, a language classifier for each family, and the n-gram vocabulary."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]
    familiarity: Familiarity

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        lang: str = "lang",
        key: str = "doc_id",
        text: str = "text",
        families: Mapping[str, str] = FAMILIES,
        max_examples: int = MAX_EXAMPLES,
        cost: float = 1.0,
    ) -> "LanguageModel":
        """Train on at most ``max_examples`` documents, balanced across languages.

        ``key`` is only used for sampling. Rows with a null or ``und`` language, or with no letters,
        are ignored. Each SVM is trained in its own task.
        """
        labelled = docs.select(lang, key, text).toDF("lang", "key", "text")
        labelled = labelled.filter(col("lang") != UNDETERMINED)
        sample = balanced_sample(labelled, "lang", max_examples)
        sample = store(sample.filter(col("text").rlike(r"\p{L}")))

        members = _group_languages_by_family(sample, families)
        family_names = sorted(members)
        class_sets = [[members[name] for name in family_names]]
        class_sets += [[[code] for code in members[name]] for name in family_names]
        family_weights, *language_weights = _train_one_vs_one_classifiers(
            sample, class_sets, cost
        )
        languages = {
            name: OneVsOneClassifier(members[name], w)
            for name, w in zip(family_names, language_weights)
        }
        return cls(
            OneVsOneClassifier(family_names, family_weights),
            languages,
            Familiarity.fit(sample),
        )

    def predict(self, texts: pa.Array) -> list[tuple[str, float, str | None]]:
        """Return the language, confidence and family of each text."""
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (
                self._identify(_vectorize(words))
                if has_letter and self.languages
                else (UNDETERMINED, 0, None)
            )
            for words, has_letter in zip(_words(texts), letter_mask)
        ]

    def _identify(self, vector: SparseFeatures) -> tuple[str, float, str]:
        family, family_confidence = self.families.winner(vector)
        language, confidence = self.languages[family].winner(vector)
        return language, family_confidence * confidence, family


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and its ``family`` to the ``keep`` columns.

    Each row is classified independently on its full text. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if the model is empty. By default all columns are kept;
    existing columns with the output names are replaced.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*model.predict(texts)))

    schema = "lang_pred string, score double, family string"
    return append_columns(docs, [text], schema, lambda: predict_batch, keep)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, with columns unchanged.

    Noise and texts in unseen languages are also dropped, based on low n-gram vocabulary coverage.
    An empty model cannot score texts, so it drops only those with no letters.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))

    def is_identified(texts: pa.Array) -> list[bool]:
        coverages = map(model.familiarity.share, _words(texts))
        return [
            bool(family) and score >= min_score and coverage >= model.familiarity.floor
            for (_, score, family), coverage in zip(model.predict(texts), coverages)
        ]

    return filter_by_text(docs, text, is_identified)


def train_svm(
    vectors: Sequence[SparseFeatures],
    labels: Sequence[int],
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Train a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The vectors must have unit length. There is no bias, so unseen n-grams favour neither class.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    violation = np.inf
    while violation > tolerance:
        violation = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            (indices, values), label, dual = vectors[i], labels[i], duals[i]
            gradient = label * float(weights.take(indices) @ values) - 1 + ridge * dual
            if dual > 0 or gradient < 0:
                violation = max(violation, abs(gradient))
                duals[i] = max(dual - gradient / (1 + ridge), 0.0)
                weights[indices] += (duals[i] - dual) * label * values
    return weights


def _group_languages_by_family(
    sample: DataFrame, families: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group languages by family. An unlisted one joins the closest related family, or a new one."""
    family_lookup = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    codes = sorted(row.lang for row in sample.select("lang").distinct().collect())
    family_by_code = {}
    for code in codes:
        if family := family_lookup.get(code) or family_lookup.get(
            re.split("[-_]", code.lower())[0]
        ):
            family_by_code[code] = family
    unlisted = [code for code in codes if code not in family_by_code]
    centroids = _compute_language_centroids(sample) if unlisted else {}
    for code in unlisted:
        similarities = [
            (centroids[code] @ centroids[other], family)
            for other, family in family_by_code.items()
        ]
        family_by_code[code] = max([(_KINSHIP, f"like {code}"), *similarities])[1]
    members: dict[str, list[str]] = {}
    for code in codes:
        members.setdefault(family_by_code[code], []).append(code)
    return members


def _compute_language_centroids(sample: DataFrame) -> dict[str, np.ndarray]:
    """Return each language's L2-normalized mean feature vector."""

    def compute_centroid(examples: pa.Table) -> pa.Table:
        total = np.zeros(1 << _FEATURE_BITS)
        for indices, values in map(_vectorize, _words(examples["text"])):
            total[indices] += values
        return pa.table(
            {"lang": examples["lang"][:1], "mean": [total / np.linalg.norm(total)]}
        )

    means = sample.groupBy("lang").applyInArrow(
        compute_centroid, "lang string, mean array<double>"
    )
    return {
        code.as_py(): mean.values.to_numpy()
        for code, mean in zip(*means.toArrow().columns)
    }


def _train_one_vs_one_classifiers(
    sample: DataFrame, class_sets: list[list[list[str]]], cost: float
) -> list[np.ndarray]:
    """Return one-vs-one weights for each set of classes, where a class is a group of languages."""
    pairs_per_classifier = [list(combinations(classes, 2)) for classes in class_sets]
    class_pairs = [pair for pairs in pairs_per_classifier for pair in pairs]
    if len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            f"{len(class_pairs)} machines are too many: name the languages' families"
        )
    label_rows = [
        (svm_id, code, label)
        for svm_id, pair in enumerate(class_pairs)
        for codes, label in zip(pair, (1, -1))
        for code in codes
    ]

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("key", "ascending"), ("text", "ascending")])
        vectors, labels = [], []
        for words, label in zip(_words(examples["text"]), examples["sign"].to_pylist()):
            middle = len(words) // 2
            variants = [
                words,
                *(words[middle : middle + length] for length in _EXCERPT_WORDS),
            ]
            vectors += map(_vectorize, variants)
            labels += [label] * len(variants)
        weights = train_svm(vectors, labels, cost)
        return pa.table({"machine": examples["machine"][:1], "weights": [weights]})

    weights = np.zeros((1 << _FEATURE_BITS, len(class_pairs)), np.float32)
    if class_pairs:
        label_table = pa.table(
            list(zip(*label_rows)), names=["machine", "lang", "sign"]
        )
        labelled = sample.join(
            broadcast(sample.sparkSession.createDataFrame(label_table)), "lang"
        )
        svm_inputs = labelled.withColumn("machine", col("machine").cast("int"))
        svm_inputs = svm_inputs.repartitionById(len(class_pairs), "machine").groupBy(
            "machine"
        )
        trained = svm_inputs.applyInArrow(
            train, "machine int, weights array<float>"
        ).toArrow()
        for svm_id, column in zip(trained["machine"], trained["weights"]):
            weights[:, svm_id.as_py()] = column.values.to_numpy()
    ends = np.cumsum([len(pairs) for pairs in pairs_per_classifier])
    return [part.copy() for part in np.split(weights, ends[:-1], axis=1)]


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.translate(ALPHABETIC).split()
        for text in to_utf8_bytes(normalize_unicode(texts))
    )


def _iter_ngram_hashes(words: list[bytes]) -> Iterator[list[np.ndarray]]:
    """Yield the hashes of the n-grams starting in each chunk of a text, grouped by length."""
    padded = b" ".join([b"", *words, b""]).decode()
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + _LONGEST_NGRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = [code_points * _MULTIPLIER]
        for length in range(1, _LONGEST_NGRAM):
            hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _MULTIPLIER)
        yield [ngram_hashes[:_CHUNK_CHARS] for ngram_hashes in hashes]


def _iter_longest_ngram_hashes(words: list[bytes]) -> Iterator[np.ndarray]:
    return (hashes[-1] >> (32 - _KNOWN_BITS) for hashes in _iter_ngram_hashes(words))


def _vectorize(words: list[bytes]) -> SparseFeatures:
    """Return sparse feature indices and values: square roots of relative n-gram frequencies."""
    bins = (
        np.concatenate(hashes) >> (32 - _FEATURE_BITS)
        for hashes in _iter_ngram_hashes(words)
    )
    counts = reduce(
        np.add, (np.bincount(chunk, minlength=1 << _FEATURE_BITS) for chunk in bins)
    )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices.astype(np.uint16), np.sqrt(nonzero_counts / nonzero_counts.sum())
