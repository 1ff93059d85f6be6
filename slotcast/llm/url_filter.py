"""URL filtering with explicit rules and empirical-Bayes host reputation, without UDFs.

A host's bad-page rate has a beta prior centred on its registered domain. The domain's prior is
centred on its public suffix, and the suffix's on the whole crawl. The prior strength of each level
is estimated from the data. A host is blocked only if the lower credible bound of its rate is too
high, so a few bad pages do not block a host, while a new host in a bad domain inherits a high rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    coalesce,
    col,
    count,
    exp,
    greatest,
    hypot,
    least,
    lit,
    log,
    log1p,
    regexp_extract,
    regexp_replace,
    sequence,
    sinh,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from slotcast.llm.batches import unique_column_name
from slotcast.llm.scratch import store
from slotcast.runtime import join_lookup

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr com.tw edu.au github.io gov.au gov.uk net.au org.au org.uk"
).split()

_LEVELS = ("host", "domain", "suffix")
# Bounds on the prior strength in pages, and the default when too few siblings exist to estimate it.
_PRIOR_STRENGTH_BOUNDS = (1.0, 200.0)
_DEFAULT_PRIOR_STRENGTH = 10.0
# Number of integration steps per posterior, giving quantiles accurate to about 0.002.
_STEPS = 100
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_url_host(url: Column) -> Column:
    """Extract the host (first ``://`` to ``/``, ``?`` or ``#``), lower-casing A-Z; else empty."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no host."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Reputation:
    """Beta posteriors of the bad-page rate.

    ``tables`` maps each level (host, domain, suffix) to the ``name``, ``alpha`` and ``beta`` of its
    labelled nodes. ``strengths`` holds the prior strengths in pages; ``rate`` is the global rate.
    """

    tables: dict[str, DataFrame]
    strengths: dict[str, float]
    rate: float
    suffixes: Sequence[str]

    @classmethod
    def fit(
        cls,
        outcomes: DataFrame,
        url_col: str = "url",
        label_col: str = "bad",
        suffixes: Sequence[str] = PUBLIC_SUFFIXES,
    ) -> "Reputation":
        """Fit the model on labelled pages, skipping rows without a label or host.

        Pages are aggregated map-side, so a host of any size yields one row per task. Counts rolled
        up to the parent level are discounted for overdispersion: a huge host contributes to its
        domain as a single well-observed host. With no labels, every host has a rate of 0.5.
        """
        labelled = outcomes.select(
            _normalize_host(extract_url_host(col(url_col))).alias("name"),
            col(label_col).cast("int").alias("bad"),
        )
        totals = labelled.groupBy("name").agg(
            count("bad").alias("n"), F.sum("bad").alias("k")
        )
        counts, strengths = {}, {}
        for level in _LEVELS:
            parent = _parent_node(level, col("name"), suffixes).alias("parent")
            counts[level] = store(totals.select("*", parent)).filter(
                "n > 0 AND name != ''"
            )
            strengths[level] = _estimate_prior_strength(counts[level])
            weight = _evidence_weight(strengths[level])
            totals = (
                counts[level]
                .groupBy(col("parent").alias("name"))
                .agg(
                    F.sum(weight * col("n")).alias("n"),
                    F.sum(weight * col("k")).alias("k"),
                )
            )
        total_count, bad_count = totals.agg(F.sum("n"), F.sum("k")).first()
        rate = ((bad_count or 0) + 0.5) / ((total_count or 0) + 1)
        parents = totals.select(
            "name",
            (col("k") + 0.5).alias("alpha"),
            (col("n") - col("k") + 0.5).alias("beta"),
        )
        tables = {}
        for level in reversed(_LEVELS):
            parents = tables[level] = store(
                _shrink_to_parent(counts[level], parents, strengths[level])
            )
        return cls(tables, strengths, rate, suffixes)

    def of_hosts(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return each ``host`` with its ``bad_rate`` and that rate's ``lower_bound``.

        A host with no labels gets the prior of a new host under its nearest known ancestor.
        """
        joined = hosts.select("host", _normalize_host(col("host")).alias("name"))
        for level in _LEVELS:
            posterior = struct("alpha", "beta").alias(f"of_{level}")
            joined = join_lookup(
                joined, self.tables[level].select("name", posterior), "name", "left"
            )
            joined = joined.withColumn(
                "name", _parent_node(level, col("name"), self.suffixes)
            )
        prior_mean = coalesce(
            _posterior_mean(joined.of_domain),
            _posterior_mean(joined.of_suffix),
            lit(self.rate),
        )
        strength = self.strengths["host"]
        prior = struct(
            (prior_mean * strength).alias("alpha"),
            ((1 - prior_mean) * strength).alias("beta"),
        )
        scored = joined.select("host", coalesce("of_host", prior).alias("posterior"))
        scored = scored.select(
            "host", _posterior_mean(scored.posterior).alias("bad_rate"), "posterior.*"
        )
        return with_beta_quantile(scored, 1 - confidence, "lower_bound").drop(
            "alpha", "beta"
        )


def judge_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` to each row.

    The longest matching rule applies, and block rules win ties. If no rule matches, the URL is
    blocked when its host's rate exceeds ``max_bad_rate`` with the given confidence. A null URL or
    one without ``://`` has an empty host and path, and is scored as an unknown host. Duplicate rows
    are preserved, and existing columns with the output names are overwritten. Rules compile to a
    single expression, which suits a manually maintained list of up to a few hundred.
    """
    host_col, path_col, score_col = (
        unique_column_name(pages, prefix) for prefix in ("site", "rest", "rated")
    )
    parsed = pages.withColumns(
        {
            host_col: extract_url_host(col(url_col)),
            path_col: extract_url_path(col(url_col)),
        }
    )
    host, path = col(host_col), col(path_col)
    hosts = reputation.of_hosts(
        parsed.select(host.alias("host")).distinct(), confidence
    )
    host_scores = (
        store(hosts)
        .select("host", struct("bad_rate", "lower_bound"))
        .toDF(host_col, score_col)
    )
    rule = _longest_matching_rule(host, path, rules)
    reputation_verdict = when(
        col(score_col).lower_bound > max_bad_rate, "block"
    ).otherwise("allow")
    output_cols = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], reputation_verdict),
        "bad_rate": col(score_col).bad_rate,
        "lower_bound": col(score_col).lower_bound,
    }
    joined = join_lookup(parsed, host_scores, host_col, "left")
    return (
        joined.drop(*output_cols)
        .withColumns(output_cols)
        .drop(host_col, path_col, score_col)
    )


def with_beta_quantile(df: DataFrame, probability: float, output_col: str) -> DataFrame:
    """Add a quantile of each row's Beta(``alpha``, ``beta``); Spark has no built-in for this.

    Closed-form approximations fail for the skewed posteriors of hosts with little data, so the
    density is integrated over the log-odds, in steps that widen with distance from the mode.
    """
    alpha, beta, mode, unit, step = map(col, ("alpha", "beta", "mode", "unit", "step"))
    stddev = sqrt(1 / alpha + 1 / beta)
    half_width = (6 * stddev + 12 / least(alpha, beta)) / unit

    def log_odds(steps: Column) -> Column:
        return mode + unit * sinh((steps - _STEPS / 2) * step)

    def log_density(z: Column) -> Column:
        return alpha * z - (alpha + beta) * (
            greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))
        )

    def step_mass(z: Column) -> Column:
        return exp(log_density(z) - log_density(mode)) * hypot(unit, z - mode)

    def accumulate_step(acc: Column, mass: Column) -> Column:
        fraction = (
            when(acc.left <= 0, 0).when(acc.left >= mass, 1).otherwise(acc.left / mass)
        )
        return struct(
            (acc.left - mass).alias("left"), (acc.steps + fraction).alias("steps")
        )

    midpoints = transform(sequence(lit(1), lit(_STEPS)), lambda i: log_odds(i - 0.5))
    total_mass = aggregate("masses", lit(0.0), lambda acc, x: acc + x)
    initial_state = struct(
        (probability * total_mass).alias("left"), lit(0.0).alias("steps")
    )
    quantile_log_odds = log_odds(
        aggregate("masses", initial_state, accumulate_step).steps
    )
    return (
        df.withColumns({"mode": log(alpha / beta), "unit": least(stddev, lit(1.0))})
        .withColumn("step", 2 * asinh(half_width) / _STEPS)
        .withColumn("masses", transform(midpoints, step_mass))
        .select(*df.columns, (1 / (1 + exp(-quantile_log_odds))).alias(output_col))
    )


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, none of which identifies the host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")


def _parent_node(level: str, name: Column, suffixes: Sequence[str]) -> Column:
    """Return a host's registered domain, a domain's suffix, or the root for a suffix.

    An IP address is its own domain, and all IP addresses share one suffix.
    """
    if level == "suffix":
        return lit(".")
    extra_labels = int(level == "host")
    parent = when(
        name.rlike(_IP_ADDRESS_PATTERN), name if extra_labels else lit("(address)")
    )
    parent = parent.when(name.endswith("."), "(malformed)")
    for num_labels in sorted(
        {suffix.count(".") + 1 for suffix in suffixes}, reverse=True
    ):
        has_known_suffix = substring_index(name, ".", -num_labels).isin(*suffixes)
        parent = parent.when(
            has_known_suffix, substring_index(name, ".", -num_labels - extra_labels)
        )
    return parent.otherwise(substring_index(name, ".", -1 - extra_labels))


def _estimate_prior_strength(counts: DataFrame) -> float:
    """Estimate the prior strength from the overdispersion of sibling rates (method of moments)."""
    n = col("n").cast("double")
    k = col("k").cast("double")
    parent_stats = counts.groupBy("parent").agg(
        (count("*") - 1).alias("freedom"),
        F.sum(n).alias("n"),
        F.sum(k).alias("k"),
        F.sum(k * k / n).alias("squares"),
        F.sum(n * n).alias("n_squared"),
    )
    variance = k / n * (1 - k / n)
    dof = col("freedom")
    excess, scale = parent_stats.agg(
        F.sum(col("squares") - k * k / n - variance * dof),
        F.sum(variance * (n - col("n_squared") / n - dof)),
    ).first()
    if not scale or scale < 1:
        return _DEFAULT_PRIOR_STRENGTH
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return min(max(scale / max(excess, 1e-12) - 1, min_strength), max_strength)


def _evidence_weight(strength: float) -> Column:
    """Return the weight of each of a node's ``n`` pages in its parent's counts."""
    return (strength + 1) / (strength + col("n"))


def _shrink_to_parent(
    counts: DataFrame, parents: DataFrame, strength: float
) -> DataFrame:
    """Compute posteriors with priors centred on the parent's mean, leaving out the node itself."""
    n = col("n")
    k = col("k")
    weight = _evidence_weight(strength)
    prior_mean = (col("alpha") - weight * k) / (col("alpha") + col("beta") - weight * n)
    prior_mean = least(greatest(prior_mean, lit(1e-9)), lit(1 - 1e-9))
    return join_lookup(
        counts, parents.withColumnRenamed("name", "parent"), "parent"
    ).select(
        "name",
        (strength * prior_mean + k).alias("alpha"),
        (strength * (1 - prior_mean) + n - k).alias("beta"),
    )


def _posterior_mean(posterior: Column) -> Column:
    return posterior.alpha / (posterior.alpha + posterior.beta)


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host)
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        best_match = best_match.when(
            matches, struct(name.alias("name"), verdict.alias("verdict"))
        )
    return best_match
