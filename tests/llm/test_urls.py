"""Tests for URL filtering rules and the rule index. All URLs are synthetic."""

import random
import re

import pytest

from readerbase.llm import queries
from readerbase.llm.urls import (
    PatternRule,
    SiteRule,
    index_rules,
    classify_urls,
    count_rule_tokens,
)
from tests.llm.corpus import assert_matches_sql, add_conflicting_columns
from tests.support import values


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_default_rules_on_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.com?to=http://b.net/es/": ("a.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://É\n.net/fr/\n": ("É\n.net", "/fr/\n", "net/fr/", "block"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://big-CASINO.org/": ("big-casino.org", "/", None, "block"),
        "http://casinos.org/adult/": ("casinos.org", "/adult/", None, "allow"),
        "http://adult-education.org": ("adult-education.org", "", None, "allow"),
        f"http://a.org{'/banner' * 50_000}": (
            "a.org",
            "/banner" * 50_000,
            None,
            "allow",
        ),
    }
    classified_df = classify_urls(
        add_conflicting_columns(pages(spark, 2 * [*expected]), "host", "rule", "token")
    )
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.url: row[1:] for row in rows} == expected
    )


@pytest.mark.parametrize(
    ("pattern", "fits", "misses"),
    [
        ("||ads^", "http://x.ads.org", "http://x.org/http://ads.org"),
        ("|ftp:", "FTP://x", "sftp://x"),
        (".exe|", "a.exe.exe", "a.exe?b"),
        ("/a/*/b^", "/a/x/bb/b", "/a/b"),
        ("ban*er", "urbanizer", "banned"),
    ],
)
def test_pattern_syntax(pattern, fits, misses):
    regex = PatternRule("block", pattern).regex
    assert re.match(regex, fits) and not re.match(regex, misses)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [SiteRule("block", "shop.org", "/cart/it"), PatternRule("block", "track*")]
    counts = count_rule_tokens(
        pages(spark, ["x://shop.org/cart/cart", "x://SHOP.org/", None]), rules
    )
    assert counts == {"shop": 2, "org": 2, "cart": 1}
    assert index_rules(rules, counts) == {"cart": rules[:1], "": rules[1:]}


def test_index_matches_brute_force_and_evaluates_few_rules(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(150)]
    templates = ("||{}.{}^", "/{}/*{}", "^{}^{}", "{}/{}|", "={}^*{}")
    rules = [
        PatternRule(
            rng.choice(("allow", "block")),
            rng.choice(templates).format(*rng.sample(words, 2)),
        )
        for _ in range(1500)
    ]
    rules.append(PatternRule("block", "w14"))
    urls = ["http://{}.{}/{}?q={}/{}".format(*rng.sample(words, 5)) for _ in range(300)]
    compiled_rules = [(rule, re.compile(rule.regex)) for rule in rules]
    rows = classify_urls(pages(spark, urls), rules).collect()
    for row in rows:
        matching_rules = [
            rule for rule, regex in compiled_rules if regex.match(row.url)
        ]
        priorities = [
            (len(rule.name), rule.verdict == "allow", rule.name)
            for rule in matching_rules
        ]
        _, allowed, name = max(priorities, default=(0, True, None))
        assert (row.pattern, row.verdict == "allow") == (name, allowed)
    assert sum(row.pattern is not None for row in rows) > 50
    assert max(row.n_rules_run for row in rows) < len(rules) / 10


def test_empty_inputs_and_invalid_rules(spark):
    assert classify_urls(pages(spark, [])).collect() == []
    assert values(
        classify_urls(pages(spark, ["http://casino.org"]), []), "verdict"
    ) == ["allow"]
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), [SiteRule("maybe", "org")])


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), "site_rule_matches", data_dir
    )
