import random

import pytest

from rollbook.llm import jobs
from rollbook.llm.url_filter import (
    UrlRule,
    fit_reputation,
    classify_urls,
    with_url_parts,
)
from tests.support import assert_same_rows, collect_sorted_rows

# All hosts and outcomes in this module are synthetic test data.


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/page", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("https://fine0.good.test/", None)],
        "url string, bad boolean",
    )


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://Example.COM/en/1?x#y",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        ("x://net/fr/a\nb://c/", "net", "/fr/a\nb://c/", "net/fr/", "block"),
        ("https://É.example.net:80/es/", "É.example.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    ]
    pages = spark.createDataFrame(
        [(None, case[0]) for case in cases * 2], "page_id bigint, url string"
    )
    empty_reputation = fit_reputation(make_outcomes_df(spark, {}))
    classified = classify_urls(
        pages.selectExpr("*", "0 AS host", "0 AS mean", "0 AS fit"),
        empty_reputation,
        jobs.URL_RULES,
    )
    assert_same_rows(
        collect_sorted_rows(classified, "host", "path", "rule", "verdict"),
        [case[1:] for case in cases * 2],
    )
    assert classify_urls(pages.limit(0), empty_reputation).collect() == []
    with pytest.raises(ValueError):
        UrlRule("deny", "com")


def test_extracts_registered_domain_and_suffix_from_host(spark):
    urls = [
        "http://me@a.b.co.uk.:81/",
        "http://a.b.test",
        "http://localhost",
        "http://10.0.0.1:80",
    ]
    parts = collect_sorted_rows(
        with_url_parts(make_pages_df(spark, urls)),
        "page_id",
        "site",
        "domain",
        "suffix",
    )
    assert [row[1:] for row in parts] == [
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.b.test", "b.test", "test"),
        ("localhost", "localhost", "localhost"),
        ("10.0.0.1", "10.0.0.1", "(address)"),
    ]


def test_small_samples_shrink_to_domain_prior_and_large_samples_override_it(spark):
    host_counts = {f"fine{i}.good.test": (i % 3, 40) for i in range(12)}
    host_counts |= {f"shop{i}.spam.test": (38 - i, 40) for i in range(4)}
    host_counts |= {
        "unlucky.good.test": (1, 1),
        "rogue.good.test": (55, 60),
        "lucky.spam.test": (0, 1),
    }
    hosts = [
        "unlucky.good",
        "rogue.good",
        "new.good",
        "shop0.spam",
        "lucky.spam",
        "new.spam",
    ]
    pages = make_pages_df(spark, [f"http://{host}.test/" for host in hosts])
    classified = classify_urls(
        pages, fit_reputation(make_outcomes_df(spark, host_counts))
    )
    _, verdicts, bad_rates, lower_bounds = zip(
        *collect_sorted_rows(
            classified, "page_id", "verdict", "bad_share", "bad_share_bound"
        )
    )
    assert verdicts[:4] == ("allow", "block", "allow", "block")
    assert bad_rates[2] < bad_rates[0] < 0.5 < bad_rates[4] < bad_rates[5]
    assert all(bound < rate for bound, rate in zip(lower_bounds, bad_rates))


def test_recovers_prior_strength_from_beta_binomial_counts(spark):
    rng = random.Random(13)
    bad_rates = [rng.betavariate(4, 16) for _ in range(400)]
    host_counts = {
        f"h{i}.one.test": (sum(rng.random() < rate for _ in range(50)), 50)
        for i, rate in enumerate(bad_rates)
    }
    assert (
        15 < fit_reputation(make_outcomes_df(spark, host_counts)).strengths["site"] < 27
    )


def test_job_classifies_every_page_without_python_udfs(spark, small_data):
    classified = jobs.url_verdicts(spark, small_data)
    assert (
        classified.count() == spark.read.parquet(f"{small_data}/pages.parquet").count()
    )
    assert not any(
        keyword in classified._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
