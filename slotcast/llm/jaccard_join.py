"""A Jaccard self-join of word shingle sets by vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments, and every set is split accordingly. A pair's
overlap is computed per fragment and summed, so no task sees two whole documents. Candidate pairs
must share one of their rarest shingles (prefix filter) and pass the size and parity filters. For a
high-frequency shingle they must share several. These filters have no false negatives, so the join
is exact except for collisions of the 56-bit shingle hashes.

Two documents are linked if the Jaccard similarity of their sets is at least the threshold. Words
are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width is one
shingle. A null or blank text, or a null id, yields the empty set, which matches nothing. Rows with
the same id are treated as one document with the union of their shingles.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from slotcast.llm.batches import unique_column_name
from slotcast.llm.components import ENTRY_BYTES, connected_components, relabel
from slotcast.llm.crowded_shingles import reach, prune_postings
from slotcast.llm.scratch import store
from slotcast.llm.shingle_sets import PARITY_WORDS, build_shingle_sets
from slotcast.runtime import (
    join_lookup,
    with_join_hint,
    repartition_for_compute,
    task_count,
)

# Target number of sets per salt bucket when comparing sets that share a rare shingle.
SETS_PER_SALT = 2000
# Upper bound on the size of an (id, salt) entry in a broadcast hash table.
_KEY_BYTES = 80


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized shingle sets of a corpus, used to compute links and connected components.

    ``sets`` holds the sets that may have links. ``copies`` gives the ``id`` and ``size`` of each,
    and its ``original``: the canonical (smallest) id with an identical set. ``loners`` has the same
    columns for all other non-empty documents, each of which is its own canonical document.
    """

    ids: DataFrame
    sets: DataFrame
    copies: DataFrame
    loners: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
    ) -> "JaccardJoin":
        """Index full texts as shingles of ``width`` words. ``key`` is an integer column."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
        sets = build_shingle_sets(texts.dropna(), width, exact_threshold)
        candidate_sets = sets.filter(col("digest").isNotNull())
        canonical_ids = store(
            candidate_sets.groupBy("digest").agg(F.min("id").alias("original"))
        )
        copies = store(
            _join_group_summary(candidate_sets, canonical_ids, "digest").select(
                "id", "size", "original"
            )
        )
        singletons = sets.filter(col("digest").isNull()).selectExpr(
            "id", "size", "id AS original"
        )
        return cls(
            texts.select("id"), candidate_sets, copies, singletons, exact_threshold
        )

    @property
    def members(self) -> DataFrame:
        """The ``id``, ``size`` and ``original`` of every non-empty document."""
        return self.copies.union(self.loners)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        Each connected component is labelled with its smallest id. To avoid enumerating all pairs of
        a large cluster, every set is first compared with one representative per rare shingle, and
        then only with sets that are not yet in its component.
        """
        postings = self._postings()
        initial_labels = connected_components(
            self._verified(self._pairs_with_leaders(postings))
        )
        labelled_postings = relabel(
            postings.withColumn("component", col("id")), "component", initial_labels
        )
        cross_edges = self._verified(self._pairs_across(labelled_postings)).select(
            "a", "b"
        )
        merged_labels = connected_components(
            store(
                relabel(
                    relabel(cross_edges, "a", initial_labels), "b", initial_labels
                ).distinct()
            )
        )
        members = self.copies.withColumnRenamed("original", "component")
        members = store(
            relabel(
                relabel(members, "component", initial_labels),
                "component",
                merged_labels,
            )
        )
        min_ids = store(members.groupBy("component").agg(F.min("id").alias("name")))
        assignments = (
            _join_group_summary(members, min_ids, "component")
            .select("id", "size", "name")
            .union(self.loners)
        )
        return self.ids.join(assignments, "id", "left").select(
            col("id").alias("doc_id"),
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce("name", "id").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return each link between canonical documents once: ``a < b``, ``overlap`` and ``union``.

        Together with ``members`` this is the full join result. Unlike ``components``, it grows
        quadratically with the size of a cluster of mutually similar near-duplicates.
        """
        labelled_postings = self._postings().withColumn("component", col("id"))
        return self._verified(self._pairs_across(labelled_postings))

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links`` (its exact and near-duplicate count) per input row."""
        group_sizes = store(self.members.groupBy("original").agg(count("*").alias("n")))
        links = self.links()
        directed_edges = (
            links.select("a", "b").union(links.select("b", "a")).toDF("own", "original")
        )
        counts = _join_group_summary(directed_edges, group_sizes, "original").select(
            "own", "n"
        )
        counts = counts.union(group_sizes.select("original", col("n") - 1)).toDF(
            "original", "n"
        )
        totals = store(counts.groupBy("original").agg(F.sum("n").alias("n")))
        return self.ids.join(
            _join_group_summary(self.members, totals, "original"), "id", "left"
        ).select(col("id").alias("doc_id"), coalesce("n", lit(0)).alias("n_links"))

    def _postings(self) -> DataFrame:
        """Materialize an inverted index of the canonical sets by their rarest shingles.

        ``reach`` is the size of the largest set that a set can match if they share no rarer shingle.
        """
        canonical_sets = self.sets.join(
            self.copies.filter("id = original"), "id", "semi"
        )
        exploded = canonical_sets.select(
            "*", posexplode("rarest").alias("place", "shingle")
        )
        remaining = col("size") - col("unshared") - col("place")
        max_match_size = reach(remaining, self.threshold).alias("reach")
        return store(exploded.select("shingle", "id", "size", max_match_size))

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Pair each set with each of its shingles' representatives (lowest size-to-reach ratio)."""
        sort_key = struct(col("size") / col("reach"), "id")
        representative = min_by(struct("id", "size", "reach"), sort_key).alias("b")
        representatives = postings.groupBy("shingle").agg(
            representative, count("*").alias("n")
        )
        representatives = store(representatives.filter(col("n") > 1))
        entries = postings.select("shingle", struct("id", "size", "reach").alias("a"))
        pairs = _join_group_summary(entries, representatives, "shingle")
        return _distinct_pairs(
            pairs.filter(_passes_size_filter() & (col("a.id") != col("b.id")))
        )

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs of sets that share a shingle but are in different components.

        A shingle's largest component appears only on the right side, so it is never self-joined.
        That side is salted to spread any remaining hot keys over many tasks.
        """
        postings, shingles = prune_postings(postings, self.sets, self.threshold)
        shingles = shingles.withColumn("salts", ceil(col("members") / SETS_PER_SALT))
        in_size_range = (col("reach") >= col("least_size")) & (
            col("size") <= col("most_reach")
        )
        candidates = _join_group_summary(
            postings, shingles.drop("members", "outsiders"), "shingle"
        ).filter(in_size_range)
        candidates = store(
            candidates.join(self.sets.select("id", "unshared", "parity"), "id")
        )

        entry = struct(
            "id", "size", "reach", "component", "largest", "unshared", "parity"
        )
        all_salts = explode(sequence(lit(0).cast("long"), col("salts") - 1))
        outside_largest = candidates.filter(col("component") != col("largest"))
        left = outside_largest.select(
            "shingle", all_salts.alias("salt"), entry.alias("a")
        )
        salt = pmod(xxhash64("id"), col("salts"))
        right = candidates.select("shingle", salt.alias("salt"), entry.alias("b"))
        is_canonical_order = (col("b.component") == col("b.largest")) | (
            col("a.component") < col("b.component")
        )
        pairs = left.join(right, ["shingle", "salt"])
        return _distinct_pairs(
            pairs.filter(
                is_canonical_order & _passes_size_filter() & self._parities_allow()
            )
        )

    def _parities_allow(self) -> Column:
        """Build the parity filter: unshared shingles and parity mismatches each imply a difference."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_difference = col("a.unshared") + col("b.unshared")
        for word in range(PARITY_WORDS):
            min_difference += bit_count(
                col("a.parity")[word].bitwiseXOR(col("b.parity")[word])
            )
        return min_difference * (denominator + numerator) <= (
            col("a.size") + col("b.size")
        ) * (denominator - numerator)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and materialize pairs that meet the threshold.

        Each side is salted by the other's id, spreading a high-degree set's pairs over all tasks.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        n_tasks = lit(task_count(pairs.sparkSession))
        salts = {
            f"salt_{side}": pmod(xxhash64(other), n_tasks)
            for side, other in ("ab", "ba")
        }
        pairs = store(pairs.withColumns(salts))

        def explode_segments(side: str) -> DataFrame:
            join_keys = with_join_hint(
                pairs.select(side, f"salt_{side}").distinct(), _KEY_BYTES
            )
            sets = self.sets.select(col("id").alias(side), "segments").join(
                join_keys, side
            )
            segments = posexplode("segments").alias("fragment", f"of_{side}")
            return sets.select(*join_keys.columns, segments).hint("merge")

        with_a = repartition_for_compute(pairs, "a", "salt_a").join(
            explode_segments("a"), ["a", "salt_a"]
        )
        segment_pairs = with_a.join(explode_segments("b"), ["b", "salt_b", "fragment"])
        fragment_overlap = size(array_intersect("of_a", "of_b"))
        overlaps = segment_pairs.groupBy("a", "b", "sizes").agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        scored = overlaps.select(
            "a", "b", "overlap", (overlaps.sizes - overlaps.overlap).alias("union")
        )
        return store(
            scored.filter(col("overlap") * denominator >= col("union") * numerator)
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, with its columns unchanged.

    Documents with no words or a null id are all kept. Rows sharing an id are deduplicated to one.
    """
    components = JaccardJoin.of(docs, width, threshold, key, text).components()
    id_stats = (
        components.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(count("*").alias("rows"), F.min("component_id").alias("component_id"))
    )
    is_min_id = col("doc_id") == col("component_id")
    duplicate_ids = store(id_stats.filter(~is_min_id | (col("rows") > 1)))
    temp_col = unique_column_name(docs, "listed")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = with_join_hint(ids.select(col("doc_id").alias(temp_col)), _KEY_BYTES)
        return docs.join(ids, col(key) == col(temp_col), how)

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.filter(is_min_id)
    if repeated_ids.isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), coalesce(col(text), lit(""))).alias(temp_col)
    deduplicated = filter_by_ids(repeated_ids, "semi").groupBy(key).agg(max_text_row)
    return unique_docs.union(deduplicated.select(f"{temp_col}.*"))


def _join_group_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join each row to its group's materialized ``summary``, tolerating skewed group sizes."""
    return join_lookup(df, summary, key, row_bytes=ENTRY_BYTES)


def _passes_size_filter() -> Column:
    return (col("a.size") <= col("b.reach")) & (col("b.size") <= col("a.reach"))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("a.id", "b.id").alias("a"),
        greatest("a.id", "b.id").alias("b"),
        (col("a.size") + col("b.size")).alias("sizes"),
    ).distinct()
