"""Tests for URL filtering by host rules and weighted terms. All URLs are synthetic."""

import re

import pytest

from starmart.llm.queries import URL_RULES, url_verdicts
from starmart.llm.url_filter import BLOCKING_WEIGHT, TERM_WEIGHTS, Rule, classify_urls
from tests.comparing import tuples
from tests.llm.corpus import read_column_by_key, with_conflicting_columns
from tests.samples import make_df

VERDICTS = ["allow", "block"]


def collect_url_verdicts(spark, urls, *columns, **kwargs):
    df = make_df(spark, [(url,) for url in urls], "url STRING")
    return {
        url: tuple(values)
        for url, *values in classify_urls(df, **kwargs)
        .select("url", *columns)
        .collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/casino": (
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "a://Ä.org/fr/\n#b://net/": ("Ä.org", "/fr/\n", "org/fr/", "allow"),
        "://example.com/de/?q#f": ("example.com", "/de/", "example.com/de/", "block"),
        "example.net/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_url_verdicts(
            spark, expected, "host", "path", "rule", "verdict", rules=URL_RULES
        )
        == expected
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("block", "b.org", "/"), Rule("allow", "org", "/ab")]
    assert collect_url_verdicts(spark, ["x://b.org/ab"], "verdict", rules=rules) == {
        "x://b.org/ab": ("block",)
    }


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_dataframe_and_list_rules_give_same_result(request, session, random):
    spark = request.getfixturevalue(session)
    hosts = [
        "net",
        "a.net",
        "b.a.net",
        "ba.net",
        "c.b.a.net",
        "a.org",
        "",
        ".net",
        "a." * 9999,
    ]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de/"]
    random_rules = {
        Rule(verdict, *map(random.choice, (hosts[:4], paths)))
        for verdict in VERDICTS * 6
    }
    block_first_rules = sorted(random_rules, reverse=True)
    invalid_rules = [("block", None, "/"), (None, "org", "/")]
    rules = [
        (verdict, host, path or None) for verdict, host, path in random_rules
    ] * 2 + invalid_rules
    rules_df = make_df(spark, rules, "verdict STRING, host STRING, path STRING")
    urls = [None, "casino", *(f"x://{host}{path}" for host in hosts for path in paths)]
    urls_df = make_df(
        spark, [(url,) for url in urls + ["x://a.net/en"] * 500], "url STRING"
    )
    urls_df = with_conflicting_columns(urls_df, "rule", "whole", "domain", "_salt")
    actual_df = classify_urls(urls_df, rules_df)
    expected_df = classify_urls(urls_df, block_first_rules)
    columns = ["url", "host", "rule", "verdict", "whole", "_salt"]
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert tuples(actual_df.select(*columns)) == tuples(expected_df.select(*columns))
    assert classify_urls(urls_df, rules_df.limit(0)).where("rule IS NOT NULL").isEmpty()


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.org/CASINO24": (1, 0, "block"),
        "http://a.org/%63asino": (1, 0, "block"),
        "http://essex.org/casinoé/specialist/alphabet": (0, 0, "allow"),
        "http://poker.org/poker/poker": (0, 3, "allow"),
        "http://free-poker.org/": (0, 2, "block"),
        "http://free.org/farm": (0, 2, "allow"),
        "http://free.org/win?cash": (0, 3, "block"),
        "http://a.org/" + "page/" * 200_000 + "viagra": (1, 0, "block"),
    }
    assert (
        collect_url_verdicts(spark, expected, "strict_hits", "soft_hits", "verdict")
        == expected
    )


def test_handles_overlapping_terms_and_empty_vocabulary(spark):
    weights = {"A-B": 3, "b-c": 3, "b": 4}
    assert collect_url_verdicts(
        spark, ["a-b-c"], "terms", "verdict", term_weights=weights
    ) == {"a-b-c": (["a-b", "b", "b-c"], "block")}
    assert collect_url_verdicts(spark, ["casino"], "verdict", term_weights={}) == {
        "casino": ("allow",)
    }


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = make_df(spark, [(None, "x://a.net/")] * 2, "page_id BIGINT, url STRING")
    df = with_conflicting_columns(df, "HOST", "rule", "verdict", "terms")
    result_df = classify_urls(df, URL_RULES).select(
        "page_id", "host", "verdict", "`odd.``name`"
    )
    assert tuples(result_df) == [(None, "a.net", "block", "extra")] * 2
    assert classify_urls(df.limit(0), URL_RULES).isEmpty()


def test_url_verdicts_match_reference(spark, medium_dir):
    def compute_expected_verdict(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        if rule := max(
            matching_rules, key=lambda r: len(r.host + r.path), default=None
        ):
            return host, path, rule.host + rule.path, rule.verdict
        weight = sum(
            TERM_WEIGHTS.get(word, 0) for word in set(re.findall("[a-z]+", url.lower()))
        )
        return host, path, None, "block" if weight >= BLOCKING_WEIGHT else "allow"

    urls = read_column_by_key(medium_dir, "pages", "page_id", "url")
    actual = [row[:5] for row in tuples(url_verdicts(spark, medium_dir))]
    assert actual == sorted(
        (page_id, *compute_expected_verdict(url)) for page_id, url in urls.items()
    )
