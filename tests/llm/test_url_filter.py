"""Tests for URL filtering rules and host reputations. All hosts are fictitious."""

import re
from random import Random

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from wattmill.llm.url_filter import Rule, filter_urls, compute_host_reputations
from wattmill.sources.tables import create_local_dataframe

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def create_pages_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "page_id bigint, url string")


def create_outcomes_df(spark, host_counts):
    """Create labeled URLs from per-host (bad, total) page counts, plus two rows with nulls."""
    rows = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    return create_local_dataframe(
        spark, [*rows, (None, True), ("http://a/", None)], "url string, bad boolean"
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    pages_df = create_pages_df(spark, [(1, "https://a.test/")])
    filter_urls(
        pages_df, create_outcomes_df(spark, {"a.test": (1, 2)}), RULES
    ).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_hosts_rely_on_domain_prior_until_they_have_enough_labels(spark, as_if_huge):
    host_counts = {
        f"h{n}.site{site}.test": (n % 2, 20) for site in range(8) for n in range(3)
    }
    host_counts |= {f"h{n}.spam.co.uk": (18 + n % 3, 20) for n in range(6)} | {
        "ok.spam.co.uk": (0, 30)
    }
    host_counts |= {"unlucky.site0.test": (1, 1), "rogue.site1.test": (95, 100)}
    expected = {
        "h0.site0.test": "allow",
        "unlucky.site0.test": "allow",
        "rogue.site1.test": "block",
        "h0.spam.co.uk": "block",
        "me@new.spam.co.uk:8080": "block",
        "ok.spam.co.uk": "allow",
        "unknown.invalid": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = create_pages_df(
        spark, enumerate(f"https://{host}/x" for host in expected)
    )
    result_df = filter_urls(
        pages_df, create_outcomes_df(spark, host_counts), confidence=0.8
    )
    assert dict(result_df.select("host", "verdict").collect()) == expected


def test_shrinkage_estimates_have_lower_error_than_observed_rates(spark):
    rng = Random(17)
    true_rates = {f"h{n}.site.test": rng.betavariate(4, 16) for n in range(400)}
    host_counts = {
        host: (rng.binomialvariate(10, rate), 10) for host, rate in true_rates.items()
    }
    hosts_df = create_local_dataframe(
        spark, [(host,) for host in true_rates], "host string"
    )
    reputations = compute_host_reputations(
        hosts_df, create_outcomes_df(spark, host_counts)
    ).collect()
    shrinkage_error = sum(
        (row.bad_share - true_rates[row.host]) ** 2 for row in reputations
    )
    observed_error = sum(
        (host_counts[host][0] / 10 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert shrinkage_error < 0.45 * observed_error
    assert sum(
        row.bad_share_bound <= true_rates[row.host] for row in reputations
    ) > 0.92 * len(reputations)


def test_handles_edge_case_rows_without_labels(spark):
    long_path = "/fr/" + "a" * 500_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://example.net?u=y://a.org/fr/", "example.net", "", None, "allow"),
        ("://É.net:80/a\nb", "É.net:80", "/a\nb", None, "allow"),
        ("x://tie.test/", "tie.test", "/", "tie.test/", "block"),
        (f"x://org{long_path}", "org", long_path, "org/fr/", "allow"),
    ] * 2
    rules = [*RULES, Rule("allow", "tie.test", "/"), Rule("block", "tie.test", "/")]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [(None, case[0]) for case in cases]), "host", "Rule"
    )
    actual = filter_urls(pages_df, create_outcomes_df(spark, {}), rules).collect()
    assert_conflicting_columns_unchanged(actual)
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.verdict) for r in actual], cases
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        filter_urls(
            create_pages_df(spark, []), create_outcomes_df(spark, {"a.test": (1, 2)})
        ).collect()
        == []
    )
