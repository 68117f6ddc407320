"""Tests for URL parsing, allow/block lists, and rule mining against brute-force enumeration. All sites are fictional."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm.queries import URL_LIST_RULES, url_verdicts
from tillhouse.llm.urls import RuleMiningConfig, filter_urls, mine_rules

URL_CASES = {
    "HTTP://WWW.Example.NET/en/a?x=1#y": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?a=/b": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://É.example.com/de/x\ny": (
        "É.example.com",
        "/de/x\ny",
        "example.com/de/",
        "block",
    ),
    "a?b://example.org/fr/c://d": ("example.org", "/fr/c://d", "org/fr/", "allow"),
    "http://a.example/"
    + "long/" * 20_000: ("a.example", "/" + "long/" * 20_000, None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def tokens(url):
    host, path = url.removeprefix("http://").split("/", 1)
    return {
        f"{part}:{word}"
        for part, text in (("host", host), ("path", path))
        for word in re.findall("[a-z]+", text)
    }


def make_labelled_urls(seed, count):
    """Generate URLs labelled as blocked for a `casino` host, or a `free` host with a `download` path, with 2% label noise."""
    rng, labelled_urls = Random(seed), []
    for i in range(count):
        host = rng.sample(["free", "news", "shop", "casino", "blog", "wiki", "mail"], 2)
        path = rng.sample(["download", "about", "post", "help"], 2)
        is_blocked = "casino" in host or ("free" in host and "download" in path)
        url = f"http://{'-'.join(host)}.example/{'/'.join(path)}/{i}"
        labelled_urls.append((url, is_blocked != (rng.random() < 0.02)))
    return labelled_urls


def make_labels_df(spark, pairs):
    return spark.createDataFrame(pairs, "url string, blocked boolean").coalesce(2)


def pages(spark, pairs):
    return spark.createDataFrame(pairs, "page_id bigint, url string").coalesce(2)


@pytest.fixture(scope="module")
def mined(spark):
    duplicate_rows = [("http://wiki.example/help", True)] * 500
    invalid_rows = [(None, True), ("http://x/", None)]
    labels_df = with_conflicting_columns(
        make_labels_df(
            spark, [*make_labelled_urls(1, 1000), *duplicate_rows, *invalid_rows]
        ),
        "tokens",
    )
    return mine_rules(labels_df, RuleMiningConfig(min_count=10, min_confidence=0.9))


def brute_force_minimal_rules(labelled_urls, min_count, min_confidence):
    """Return (tokens, support, confidence) for each itemset that meets both thresholds while no proper subset does."""
    totals, support = Counter(), Counter()
    for url, is_blocked in labelled_urls:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens(url)), size)
        ]
        totals.update(itemsets)
        support.update(itemsets * is_blocked)
    strong_rules = [
        rule
        for rule, count in support.items()
        if count >= min_count and count / totals[rule] >= min_confidence
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    return [
        (list(rule), support[rule], support[rule] / totals[rule])
        for rule in sorted(minimal_rules)
    ]


def test_mined_rules_match_brute_force_minimal_rules(mined):
    expected = brute_force_minimal_rules(
        [*make_labelled_urls(1, 1000), ("http://wiki.example/help", True)], 10, 0.9
    )
    assert [rule for rule, *_ in expected] == [
        ["host:casino"],
        ["host:free", "path:download"],
    ]
    assert rows(mined, "tokens", "support", "confidence") == sort_rows(expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_mines_all_rules_when_urls_exceed_basket_size(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng, labelled_urls = Random(4), []
    for i in range(400):
        path = rng.sample("abcdefghijklmnopqrst", rng.randint(2, 18))
        is_blocked = {*"akt"} <= {*path} or {*"bc"} <= {*path} or rng.random() < 0.1
        labelled_urls.append((f"http://site.example/{'/'.join(path)}/{i}", is_blocked))
    expected = brute_force_minimal_rules(labelled_urls, 10, 0.9)
    assert ["path:a", "path:k", "path:t"] in [rule for rule, *_ in expected]
    rules_df = mine_rules(
        make_labels_df(spark, labelled_urls),
        RuleMiningConfig(min_count=10, min_confidence=0.9, basket_tokens=6),
    )
    assert rows(rules_df, "tokens", "support", "confidence") == sort_rows(expected)


def test_mined_rules_classify_unseen_urls_unless_list_rule_matches(spark, mined):
    urls = [url for url, _ in make_labelled_urls(2, 200)]
    rules = [set(row.tokens) for row in mined.collect()]
    expected = [
        "block" if any(rule <= tokens(url) for rule in rules) else "allow"
        for url in urls
    ] + ["allow"]
    verdicts_df = filter_urls(
        pages(spark, enumerate([*urls, "http://casino.example.org/fr/"])),
        URL_LIST_RULES,
        mined,
    )
    assert rows(verdicts_df, "page_id", "verdict") == sort_rows(enumerate(expected))


def test_parses_host_and_path_and_applies_longest_matching_list_rule(spark, mined):
    page_rows = [*enumerate(URL_CASES), (None, "http://net/"), (None, "http://net/")]
    verdicts_df = filter_urls(
        with_conflicting_columns(pages(spark, page_rows), "host", "verdict"),
        URL_LIST_RULES,
        mined,
    )
    assert rows(verdicts_df.drop("mined_rule", "confidence")) == sort_rows(
        (page_id, *URL_CASES[url]) for page_id, url in page_rows
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    assert (
        mine_rules(
            make_labels_df(
                spark, [(f"http://a.example/{path}/{n}", True) for n in range(9)]
            )
        ).count()
        == 2 + 64
    )
    with pytest.raises(ValueError, match="support"):
        RuleMiningConfig(min_support=1e-6)


def test_empty_input_produces_no_rules_or_rows(spark):
    rules_df = mine_rules(make_labels_df(spark, []))
    assert rules_df.isEmpty() and filter_urls(pages(spark, []), [], rules_df).isEmpty()


def test_sample_pages_are_classified_without_python_udfs(spark, samples, capsys):
    verdicts_df = url_verdicts(spark, f"{samples}/sf0.1")
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert (
        verdicts_df.count()
        == spark.read.parquet(f"{samples}/sf0.1/pages.parquet").count()
    )
    assert set(
        rows(verdicts_df.where("rule IS NULL AND host LIKE '%casino%'"), "verdict")
    ) == {("block",)}
