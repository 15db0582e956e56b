"""Tests for URL rules and host reputation. All hosts are fictional."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows, records, run_sql, collect_tuples
from tests.llm.rows import with_conflicting_columns
from tillbook.llm.plain_sql import URL_RULES_SQL
from tillbook.llm.queries import URL_RULES, url_verdicts
from tillbook.llm.url_reputation import ALLOW, BLOCK, UrlRule, fit_reputation
from tillbook.operators.stacking import create_local_table


def outcomes(spark, host_counts):
    """Build a DataFrame of labelled pages from the (bad, good) counts of each host."""
    rows = [
        (f"https://{host}/", label)
        for host, (n_bad, n_good) in host_counts.items()
        for label in [True] * n_bad + [False] * n_good + [None]
    ]
    return create_local_table(spark, [*rows, (None, True)], "url string, bad boolean")


def pages(spark, urls):
    return create_local_table(spark, enumerate(urls), "page_id long, url string")


def test_rule_matching_with_edge_case_urls(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://WWW.Example.ORG/es/É?a=://b/": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
            BLOCK,
        ),
        "x://example.org/en/17#/": ("example.org", "/en/17", "example.org/en/1", BLOCK),
        "x://example.org/EN/17": ("example.org", "/EN/17", "org/", ALLOW),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://É.com/de/\n"
        + "a" * 50_000: ("É.com", "/de/\n" + "a" * 50_000, "com/de/", BLOCK),
        "x://com/fr/": ("com", "/fr/", "com/fr/", ALLOW),
    }
    untrained_model = fit_reputation(outcomes(spark, {}))
    pages_df = with_conflicting_columns(
        pages(spark, [*cases] * 2), "address", "found", "belief", "host"
    )
    actual = collect_tuples(
        untrained_model.judge(pages_df, URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == [*cases.values()] * 2
    assert records(untrained_model.judge(pages(spark, []), URL_RULES)) == []


def test_host_estimates_shrink_towards_domain_prior(spark):
    host_counts = {f"h{i}.spam.co.uk": (36 + i % 3, 2) for i in range(6)}
    host_counts |= {f"h{i}.news{i % 4}.co.uk": (1 + i % 3, 40) for i in range(24)}
    host_counts |= {"unlucky.news0.co.uk": (2, 0), "hacked.news1.co.uk": (150, 0)}
    expected_verdicts = {
        "user@new.spam.co.uk:8080/": BLOCK,
        "new.spam.co.uk/vetted/": ALLOW,
        "hacked.news1.co.uk/": BLOCK,
        "unlucky.news0.co.uk/": ALLOW,
        "h1.news1.co.uk/": ALLOW,
        "stranger.co.uk/": ALLOW,
        "10.0.0.1/": ALLOW,
    }
    verdicts_df = fit_reputation(outcomes(spark, host_counts)).judge(
        pages(spark, [f"https://{url}" for url in expected_verdicts]),
        [UrlRule(ALLOW, "spam.co.uk", "/vetted")],
    )
    assert collect_tuples(verdicts_df, "page_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )


def test_fit_recovers_prior_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 600)
    page_counts = rng.integers(2, 60, 600)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [f"h{i}.example.com" for i in range(600)]
    model = fit_reputation(
        outcomes(spark, dict(zip(hosts, zip(bad_counts, page_counts - bad_counts))))
    )
    assert model.prior_pages["site"] == pytest.approx(10, rel=0.25)

    verdicts_df = model.judge(pages(spark, [f"https://{host}" for host in hosts]))
    _, means, lower_bounds = np.array(
        collect_tuples(verdicts_df, "page_id", "bad_rate", "bad_rate_bound")
    ).T
    assert np.mean((means - true_rates) ** 2) < 0.8 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )
    assert np.mean(lower_bounds < true_rates) == pytest.approx(0.95, abs=0.03)


def test_sample_rule_verdicts_match_reference_sql(spark, large_sample_dir):
    verdicts_df = url_verdicts(spark, large_sample_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "*", "IF(rule IS NULL, NULL, verdict) AS rule_verdict"
    )
    assert_same_rows(
        records(rule_verdicts_df), run_sql(large_sample_dir, URL_RULES_SQL)
    )
