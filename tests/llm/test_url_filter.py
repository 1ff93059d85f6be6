"""Rules override reputation, which shrinks toward domain and suffix priors. Hosts are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slotcast.llm.page_outcomes import OutcomeModel, with_outcomes
from slotcast.llm.queries import SITE_POLICY, read_corpus_table, classify_urls
from slotcast.llm.url_filter import Reputation, Rule, judge_urls, with_beta_quantile
from tests.llm.corpora import collect_sorted_values, generate_text, create_documents_df

OUTCOME_SCHEMA = "url string, bad boolean"


def make_host_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/page", i < n_bad) for i in range(n_bad + n_good)]


def collect_url_verdicts(spark, reputation, urls: list, rules=()) -> list:
    pages_df = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    return sorted(judge_urls(pages_df, reputation, rules).collect())


@pytest.fixture(scope="module")
def reputation(spark) -> Reputation:
    rows = make_host_outcomes("once.fine.co.uk", 1, 0) + make_host_outcomes(
        "rotten.fine.co.uk", 60, 2
    )
    rows += make_host_outcomes("once.junk.co.uk", 1, 0) + make_host_outcomes(
        "huge.mixed.org", 3000, 0
    )
    rows += [(None, True), ("no scheme", True), ("https://h0.fine.co.uk/", None)]
    for i in range(20):
        rows += make_host_outcomes(f"h{i}.fine.co.uk", i % 3, 20)
        rows += make_host_outcomes(f"h{i}.junk.co.uk", 30, i % 2)
        rows += make_host_outcomes(f"h{i}.mixed.org", i % 3, 20)
    return Reputation.fit(spark.createDataFrame(rows, OUTCOME_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, reputation):
    cases = {
        "https://WWW.Example.com/en/A?x=/b#c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "x://net/fr/y://z": ("net", "/fr/y://z", "net/fr/"),
        "http://a.com?q=/en/": ("a.com", "", None),
        "http://É.com:80/a\nb": ("É.com:80", "/a\nb", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
        "http://a.com/" + "x" * 1_000_000: ("a.com", "/" + "x" * 1_000_000, "com/"),
    }
    rows = collect_url_verdicts(spark, reputation, list(cases), SITE_POLICY)
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())
    assert [row.page_id for row in rows if row.verdict == "block"] == [1, 4]


def test_rules_override_reputation_and_ties_resolve_to_block(spark, reputation):
    rules = [
        Rule("allow", "junk.co.uk"),
        Rule("allow", "a.org"),
        Rule("block", "a.org"),
    ]
    rows = collect_url_verdicts(
        spark, reputation, ["http://h0.junk.co.uk/", "http://a.org/"], rules
    )
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_host_rates_shrink_toward_domain_prior(spark, reputation):
    hosts = "once.fine rotten.fine once.junk new.junk new.fine unknown".split()
    urls = [f"https://{host}.co.uk/" for host in hosts]
    urls += ["https://new.mixed.org/", "https://user@ROTTEN.fine.co.uk.:8080/"]
    rows = collect_url_verdicts(spark, reputation, urls)
    (
        once_fine,
        bad_host,
        once_junk,
        new_junk,
        new_fine,
        unknown,
        new_mixed,
        unnormalized_host,
    ) = rows
    assert [row.verdict for row in (once_fine, new_fine, unknown, new_mixed)] == [
        "allow"
    ] * 4
    assert [row.verdict for row in (bad_host, once_junk, unnormalized_host)] == [
        "block"
    ] * 3
    assert new_fine.bad_rate < unknown.bad_rate < new_junk.bad_rate < once_junk.bad_rate
    assert new_mixed.bad_rate < 0.15
    assert all(0 <= row.lower_bound < row.bad_rate < 1 for row in rows)


def test_salted_join_verdicts_match_broadcast_join(spark, reputation, request):
    urls = ["https://rotten.fine.co.uk/", "https://new.junk.co.uk/", None] * 20 + [
        "x://a.org/b"
    ]
    broadcast_verdicts = collect_url_verdicts(spark, reputation, urls)
    request.getfixturevalue("salted_joins")
    assert collect_url_verdicts(spark, reputation, urls) == broadcast_verdicts


def test_posterior_equals_prior_plus_observed_counts(reputation):
    prior_strength = reputation.strengths["host"]
    [host] = reputation.tables["host"].where("name = 'rotten.fine.co.uk'").collect()
    [domain] = reputation.tables["domain"].where("name = 'fine.co.uk'").collect()
    page_weight = (prior_strength + 1) / (prior_strength + 62)
    prior_mean = (domain.alpha - 60 * page_weight) / (
        domain.alpha + domain.beta - 62 * page_weight
    )
    expected = prior_strength * prior_mean + 60, prior_strength * (1 - prior_mean) + 2
    assert (host.alpha, host.beta) == pytest.approx(expected)


def test_fit_recovers_true_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(2, 6, 600)).tolist()
    rows = [
        row
        for i, n_bad in enumerate(bad_counts)
        for row in make_host_outcomes(f"h{i}.a.org", n_bad, 30 - n_bad)
    ]
    model = Reputation.fit(spark.createDataFrame(rows, OUTCOME_SCHEMA))
    assert model.strengths["host"] == pytest.approx(8, rel=0.2)


def test_beta_quantile_approximates_empirical_quantile(spark):
    shapes = [
        (a, b) for a in (0.05, 1.0, 3.0, 40.0, 9e5) for b in (0.05, 1.0, 5.0, 3e5)
    ]
    bounds_df = with_beta_quantile(
        spark.createDataFrame(shapes, ["alpha", "beta"]), 0.05, "bound"
    )
    for a, b, bound in bounds_df.collect():
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_outcome_model_learns_from_labeled_documents(spark, corpus_tables, documents):
    labels_df = read_corpus_table(spark, corpus_tables, "labels")
    is_bad = col("quality") == 0
    model = OutcomeModel.fit(documents, labels_df.where("doc_id % 3 > 0"), is_bad)
    held_out_df = documents.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    bad_rates = (
        with_outcomes(held_out_df, model, "text")
        .toPandas()
        .groupby("quality")
        .bad.mean()
    )
    assert bad_rates[0] > 0.7 and bad_rates[1] < 0.03

    texts = [
        None,
        "",
        "<script>" + "x$$$ " * 200_000,
        "<p>" + "x&amp;&amp;&amp; word### " * 50_000,
    ]
    edge_case_df = create_documents_df(spark, texts).withColumns(
        {"bad": lit("?"), "shown": lit(0)}
    )
    assert collect_sorted_values(with_outcomes(edge_case_df, model, "text"), "bad") == [
        None,
        False,
        False,
        True,
    ]
    untrained_model = OutcomeModel.fit(documents, labels_df.limit(0), is_bad)
    assert (
        collect_sorted_values(
            with_outcomes(edge_case_df, untrained_model, "text"), "bad"
        )
        == [None] * 4
    )


def test_handles_duplicates_column_conflicts_and_empty_input(spark):
    empty_df = spark.createDataFrame([], OUTCOME_SCHEMA)
    empty_reputation = Reputation.fit(empty_df)
    columns = ["url", "site", "rated", "name", "Host", "verdict"]
    pages_df = spark.createDataFrame([("http://a.org/x", 1, 2, 3, 4, 5)] * 2, columns)
    rows = judge_urls(pages_df, empty_reputation).drop("lower_bound").collect()
    assert rows == [("http://a.org/x", 1, 2, 3, "a.org", "/x", None, "allow", 0.5)] * 2
    assert judge_urls(empty_df, empty_reputation).collect() == []


def test_query_avoids_python_udfs_and_matches_reference(spark, corpus_tables, capsys):
    verdicts_df = classify_urls(spark, corpus_tables)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    urls = collect_sorted_values(
        read_corpus_table(spark, corpus_tables, "pages"), "url", "page_id"
    )
    for url, row in zip(urls, sorted(verdicts_df.collect()), strict=True):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in SITE_POLICY if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        matching_rules = {
            r.host + r.path: r.verdict for r in host_rules if path.startswith(r.path)
        }
        rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(
            rule, "block" if row.lower_bound > 0.5 else "allow"
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host.lower(),
            path,
            rule,
            verdict,
        )


def test_query_blocks_hosts_by_content_not_hostname(spark, tmp_path):
    def make_text(seed: int, is_junk: bool) -> str:
        return generate_text(seed, 60).replace(" ", "$$$ " if is_junk else " ")

    serves_junk = {f"h{n}.fine.org": n == 0 for n in range(8)} | {
        "casino.spam.org": False
    }
    hosts = enumerate([*serves_junk] * 20)
    pages = [
        (n, f"http://{host}/", f"<p>{host} {make_text(n, serves_junk[host])}")
        for n, host in hosts
    ]
    docs_df = create_documents_df(
        spark, [make_text(seed, seed % 4 == 0) for seed in range(100)]
    )
    tables = {
        "pages": spark.createDataFrame(pages, ["page_id", "url", "html"]),
        "documents": docs_df,
        "labels": docs_df.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    blocked_df = classify_urls(spark, str(tmp_path)).where("verdict = 'block'")
    assert [row.host for row in blocked_df.collect()] == ["h0.fine.org"] * 20
