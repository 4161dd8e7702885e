"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.llm import reputation
from marketlake.llm.reputation import (
    ReputationPolicy,
    Rule,
    host_reputation,
    classify_urls,
)
from tests.support import assert_rows_equal, collect_sorted_rows, table

OUTCOMES_SCHEMA = "url string, bad boolean"


def outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled pages from per-host (bad, good) page counts."""
    rows = [
        (f"https://{host}/page", is_bad)
        for host, (n_bad, n_good) in counts.items()
        for is_bad in [True] * n_bad + [False] * n_good
    ]
    return table(spark, OUTCOMES_SCHEMA, rows)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = [
        Rule("block", "test"),
        Rule("allow", "site.test", "/en/"),
        Rule("allow", "test"),
    ]
    expected = [
        (
            "http://A.Site.TEST/en/X?q=/1#f",
            "a.site.test",
            "/en/X",
            "site.test/en/",
            "allow",
        ),
        ("http://site.test/de/", "site.test", "/de/", "test/", "block"),
        ("http://mysite.test/en/", "mysite.test", "/en/", "test/", "block"),
        ("http://site.test?to=http://b/en/", "site.test", "", None, "allow"),
        ("://contest/#/x", "contest", "/", None, "allow"),
        ("http://É.example/\n", "É.example", "/\n", None, "allow"),
        ("http://" + "a." * 50_000, "a." * 50_000, "", None, "allow"),
        ("site.test/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    extra_columns = {
        name: F.lit("extra") for name in ("host", "site", "row", "n", "bad")
    }
    pages_df = table(spark, "url string", expected).withColumns(extra_columns)
    classified_df = classify_urls(pages_df, table(spark, OUTCOMES_SCHEMA), rules)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert set(collect_sorted_rows(classified_df, "site", "row", "n", "bad")) == {
        ("extra",) * 4
    }
    with pytest.raises(InvalidInput):
        Rule("ignore", "test")


def test_hosts_inherit_domain_prior_until_enough_labels_override_it(spark):
    counts = {f"h{i}.good{site}.test": (1, 30) for i in range(3) for site in range(4)}
    counts |= {f"h{i}.spam.test": (30, 1) for i in range(8)}
    counts |= {
        "once.good0.test": (1, 0),
        "once.spam.test": (1, 0),
        "hacked.good1.test": (60, 0),
    }
    expected_verdicts = {
        "once.good0.test": "allow",
        "once.spam.test": "block",
        "hacked.good1.test": "block",
        "user@H0.spam.test.:8080": "block",
        "new.spam.test": "block",
        "unknown.example": "allow",
        "h1.spam.test": "allow",
    }
    pages_df = table(
        spark,
        "url string, wanted string",
        [(f"http://{host}/", verdict) for host, verdict in expected_verdicts.items()],
    )
    policy = ReputationPolicy(strength_range=(8, 8))
    rules = [Rule("allow", "h1.spam.test")]
    classified_df = classify_urls(pages_df, outcomes(spark, counts), rules, policy)
    assert collect_sorted_rows(classified_df, "url", "verdict") == collect_sorted_rows(
        pages_df
    )


def test_posterior_matches_manual_calculation(spark):
    counts = {
        "a.x.co.uk": (3, 1),
        "b.x.co.uk": (1, 1),
        "y.co.uk": (0, 4),
        "10.0.0.1": (5, 4),
    }
    invalid_df = table(
        spark,
        OUTCOMES_SCHEMA,
        [(None, True), ("no host", True), ("http://a.x.co.uk", None)],
    )
    policy = ReputationPolicy(z=1, strength_range=(2, 2), default_strength=2)
    reputation_df = host_reputation(
        outcomes(spark, counts).union(invalid_df), invalid_df, policy
    )
    rows_by_site = {row.site: row for row in reputation_df.collect()}
    assert rows_by_site["a.x.co.uk"][1:5] == (4, 3, "x.co.uk", "co.uk")
    assert rows_by_site["10.0.0.1"][1:5] == (9, 5, "10.0.0.1", "")

    suffix_mean = (0 + 2 * 9.5 / 20) / (4 + 2)
    domain_mean = (1 + 2 * suffix_mean) / (2 + 2)
    mean = (3 + 2 * domain_mean) / (4 + 2)
    lower_bound = mean - math.sqrt(mean * (1 - mean) / (4 + 2 + 1))
    assert rows_by_site["a.x.co.uk"][5:] == pytest.approx((mean, lower_bound))


@pytest.mark.parametrize("strength", [3, 30])
def test_recovers_prior_strength_from_labels(spark, strength):
    rng = np.random.default_rng(strength)
    domains = np.arange(6000) // 20
    means = rng.uniform(0.1, 0.6, 300)[domains]
    n = rng.integers(0, 60, len(domains))
    n_bad = rng.binomial(n, rng.beta(strength * means, strength * (1 - means)))
    hosts_df = table(spark, "domain long, n long, n_bad long", zip(domains, n, n_bad))
    assert reputation._estimate_prior_strength(
        hosts_df, ["domain"], ReputationPolicy()
    ) == pytest.approx(strength, rel=0.12)


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            table(spark, "url string"), table(spark, OUTCOMES_SCHEMA)
        ).collect()
        == []
    )
