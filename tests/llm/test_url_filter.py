import random

import numpy as np
import pytest

from tests.llm.corpus import (
    PAGES_SCHEMA,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tieout.llm.beta import beta_quantile
from tieout.llm.host_reputation import host_reputation
from tieout.llm.url_filter import ALLOW, BLOCK, classify_urls
from tieout.llm.urls import suffix_and_domain, parse_suffix_rules

OUTCOMES_SCHEMA = "url string, bad boolean"


def run_url_filter(spark, urls, outcomes=(), rules=None) -> list:
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(n, url, None) for n, url in enumerate(urls)])
    )
    rows_by_id = collect_by_id(
        classify_urls(pages_df, table(spark, OUTCOMES_SCHEMA, outcomes), rules)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(urls))]


def make_url_outcomes(host: str, num_bad: int, num_good: int) -> list[tuple[str, bool]]:
    return [
        (f"https://{host}/{page}", page < num_bad) for page in range(num_bad + num_good)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    rules = {"org/": ALLOW, "a.org/en/1": BLOCK, "w.a.org/en": ALLOW, "com/de/": BLOCK}
    cases = {
        "HTTP://X.A.Org/en/12?q=/de/": ("x.a.org", "/en/12", "a.org/en/1", BLOCK),
        "http://w.a.org/en/12": ("w.a.org", "/en/12", "w.a.org/en", ALLOW),
        "http://a.org/EN/1": ("a.org", "/EN/1", "org/", ALLOW),
        "http://nota.org/en/1#x": ("nota.org", "/en/1", "org/", ALLOW),
        "http://a.org?/en/1": ("a.org", "", None, ALLOW),
        "x://com/de/://b.org/": ("com", "/de/://b.org/", "com/de/", BLOCK),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, ALLOW),
        "a.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://"
        + "a." * 50_000
        + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", BLOCK),
    }
    assert [
        row[1:5] for row in run_url_filter(spark, list(cases), rules=rules)
    ] == list(cases.values())


def test_public_suffix_list_supports_wildcards_and_exceptions(spark):
    suffix_list = "// a comment\n\nuk\nCo.uk and a remark\n*.ck\n!www.ck\n*.kobe.jp\n!city.kobe.jp\n"
    expected = {
        "a.b.co.uk": ("co.uk", "b.co.uk"),
        "a.b.uk": ("uk", "b.uk"),
        "a.b.c.ck": ("c.ck", "b.c.ck"),
        "a.www.ck": ("ck", "www.ck"),
        "a.b.c.kobe.jp": ("c.kobe.jp", "b.c.kobe.jp"),
        "a.city.kobe.jp": ("kobe.jp", "city.kobe.jp"),
        "kobe.jp": ("jp", "kobe.jp"),
        "a.b.unlisted": ("unlisted", "b.unlisted"),
        "192.0.2.1": ("", "192.0.2.1"),
        "": ("", ""),
    }
    hosts_df = table(spark, "host string", [(host,) for host in expected])
    parsed_df = hosts_df.select(
        "host", *suffix_and_domain(hosts_df.host, parse_suffix_rules(suffix_list))
    )
    assert {row.host: row[1:] for row in parsed_df.collect()} == expected


def test_hosts_with_few_labels_inherit_domain_reputation(any_spark):
    outcomes = [(None, True), ("https://fine0.com/", None)]
    for i in range(12):
        outcomes += make_url_outcomes(f"s{i}.spam.co.uk", 19, 1)
        outcomes += make_url_outcomes(f"fine{i}.co.uk", 1, 19)
        outcomes += make_url_outcomes(f"a.fine{i}.com", 1, 19) + make_url_outcomes(
            f"b.fine{i}.com", 1, 19
        )
    outcomes += make_url_outcomes("unlucky.fine0.com", 1, 0) + make_url_outcomes(
        "hacked.fine1.com", 380, 20
    )
    expected = {
        "http://new.spam.co.uk/": BLOCK,
        "http://me@S1.spam.co.uk.:8080/": BLOCK,
        "http://s2.spam.co.uk/ok/": ALLOW,
        "http://stranger.co.uk/": ALLOW,
        "http://unlucky.fine0.com/": ALLOW,
        "http://hacked.fine1.com/": BLOCK,
        "http://a.fine1.com/": ALLOW,
        "http://192.0.2.1/": ALLOW,
    }
    results = run_url_filter(
        any_spark, list(expected), outcomes, {"spam.co.uk/ok/": ALLOW}
    )
    assert [row.verdict for row in results] == list(expected.values())


def test_shrinkage_reduces_mse_and_lower_bound_is_calibrated(spark):
    rng = random.Random(0)
    true_rates = {}
    outcomes = []
    for domain in range(60):
        domain_mean = rng.betavariate(1.5, 3)
        for host in (f"h{i}.d{domain}.com" for i in range(8)):
            true_rates[host] = rng.betavariate(30 * domain_mean, 30 * (1 - domain_mean))
            num_bad = rng.binomialvariate(6, true_rates[host])
            outcomes += make_url_outcomes(host, num_bad, 6 - num_bad)
    hosts = host_reputation(table(spark, OUTCOMES_SCHEMA, outcomes)).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.site]) ** 2 for row in hosts]
    )
    raw_mse = np.mean(
        [(row.bad / row.labelled - true_rates[row.site]) ** 2 for row in hosts]
    )
    assert shrinkage_mse < 0.4 * raw_mse
    assert (
        0.9
        < np.mean([row.bad_rate_bound < true_rates[row.site] for row in hosts])
        < 0.995
    )


@pytest.mark.parametrize("probability", [0.05, 0.5])
def test_beta_quantiles_match_empirical_and_closed_form_values(probability):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1, 3, 40, 1e6) for b in (0.1, 1, 2.5, 30, 1e6, 1e9)
    ]
    rng = np.random.default_rng(0)
    empirical = [np.quantile(rng.beta(a, b, 1_000_000), probability) for a, b in shapes]
    assert beta_quantile(*np.array(shapes).T, probability) == pytest.approx(
        empirical, abs=0.005
    )
    alpha = np.array([0.2, 1, 7, 5000])
    exact = probability ** (1 / alpha)
    assert beta_quantile(alpha, np.ones(4), probability) == pytest.approx(
        exact, abs=1e-8
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    outcomes_df = table(spark, OUTCOMES_SCHEMA, [])
    pages_df = table(spark, PAGES_SCHEMA, [(None, "http://a.test/", None)] * 2)
    verdicts = [row[:5] for row in classify_urls(pages_df, outcomes_df).collect()]
    assert verdicts == [(None, "a.test", "/", None, ALLOW)] * 2
    assert classify_urls(table(spark, PAGES_SCHEMA, []), outcomes_df).isEmpty()
