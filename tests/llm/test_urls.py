"""Tests for URL classification. All sites are synthetic test data."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from demandcast.llm import jobs
from demandcast.llm.segmentation import likeliest_words, segment_names, unigram_costs
from demandcast.llm.urls import (
    UrlRule,
    fit_url_model,
    classify_urls,
    extract_visible_text,
)
from tests.llm.support import (
    ascii_lower,
    assert_keeps_other_columns,
    count_by_value,
    documents,
    create_df,
    table,
)

EXAMPLES_SCHEMA = "url string, blocked boolean"
SITES = {
    "http://casino-win.test/play": True,
    "http://free-bets.test/win": True,
    "http://best-casino.test/bets": True,
    "http://city-library.test/books": False,
    "http://free-books.test/city": False,
    "http://garden-news.test/best": False,
    "http://city-news.test/": False,
}


def pages(spark, urls):
    return create_df(spark, enumerate(urls), "page_id long, url string")


def fit(spark):
    costs = unigram_costs(documents(spark, SITES), F.col("text"))
    return fit_url_model(
        create_df(
            spark,
            [*SITES.items(), *SITES.items(), (None, True), ("x", None)],
            EXAMPLES_SCHEMA,
        ),
        costs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def plain_rule(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_viterbi_finds_minimum_cost_segmentation():
    rng = Random(0)
    costs = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.uniform(2, 14)
        for _ in range(25)
    }

    def compute_cost(words):
        return sum(
            min(costs.get(word, math.inf), math.log(100 * 26 ** len(word)))
            for word in words
        )

    for name in ("".join(rng.choices("abcx", k=9)) for _ in range(60)):
        splits = (
            [0, *inner, 9]
            for count in range(9)
            for inner in combinations(range(1, 9), count)
        )
        words = likeliest_words(name, costs)
        assert "".join(words) == name
        assert compute_cost(words) == pytest.approx(
            min(
                compute_cost(name[start:end] for start, end in zip(split, split[1:]))
                for split in splits
            )
        )


def test_segment_names_keeps_unknown_substrings_intact(spark, model):
    names = create_df(
        spark,
        zip(["freecasinobets", "zzqxcasino", "", None, "news" * 3000, "zzqxcasino"]),
        "name string",
    )
    expected = {
        "freecasinobets": ["free", "casino", "bets"],
        "zzqxcasino": ["zzqx", "casino"],
        "": [],
    }
    assert dict(segment_names(names, model.costs).collect()) == expected | {
        "news" * 3000: ["news"] * 3000
    }


def test_unseen_concatenated_hosts_match_naive_bayes_log_odds(shuffling_spark):
    def tokenize(url):
        host, path = url.removeprefix("http://").split("/")
        return [
            (field, word)
            for field, part in enumerate((host, path))
            for word in re.findall("[a-z]+", part)
        ]

    blocked_counts = Counter()
    allowed_counts = Counter()
    for url, blocked in SITES.items():
        (blocked_counts if blocked else allowed_counts).update(tokenize(url))
    smoothing = 1 / (blocked_counts + allowed_counts).total()

    def compute_log_odds(url):
        ratios = [
            (blocked_counts[token] / blocked_counts.total() + smoothing)
            / (allowed_counts[token] / allowed_counts.total() + smoothing)
            for token in tokenize(url)
        ]
        return math.log(4 / 5 * math.prod(ratios))

    hyphenated_urls = [
        "http://free-casino-bets.test/play-play",
        "http://city-garden-books.test/best-42",
    ]
    classified_df = classify_urls(
        pages(shuffling_spark, [url.replace("-", "") for url in hyphenated_urls]),
        fit(shuffling_spark),
    )
    rows = classified_df.orderBy("page_id").collect()
    assert [row.log_odds for row in rows] == pytest.approx(
        list(map(compute_log_odds, hyphenated_urls))
    )
    assert [row.verdict for row in rows] == ["block", "allow"]


def test_url_report_applies_rules_and_falls_back_to_classifier(spark, small_data):
    expected = Counter()
    for page_id, url in table(small_data, "pages", "page_id", "url"):
        host, path, rule, verdict = plain_rule(url)
        fallback_verdict = (
            "block" if re.search("casino|bets|adult|spam|pills", host) else "allow"
        )
        expected[page_id, host, path, rule, verdict or fallback_verdict] += 1
    assert (
        count_by_value(jobs.url_report(spark, small_data).drop("log_odds")) == expected
    )


def test_handles_edge_case_urls(spark, model):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "a://ORG/",
        "a://org",
        "a://xorg/",
        "a://A.Example.ORG/es/?q#f",
    ]
    urls += [
        "a://example.org?/es/",
        "a://example.org/en/12",
        "a://É.com/de/\n://x/",
        "a://com:80/de/",
        "a://org/",
    ] * 2
    classified_df = classify_urls(pages(spark, urls), model, jobs.URL_RULES)
    expected = [
        (n, *rule_match[:3], rule_match[3] or "allow")
        for n, rule_match in enumerate(map(plain_rule, urls))
    ]
    assert count_by_value(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter(expected)


def test_block_rule_takes_precedence_on_tie(spark, model):
    rules = [UrlRule("allow", "test", "/"), UrlRule("block", "test", "/")]
    assert (
        classify_urls(pages(spark, ["http://city.test/"]), model, rules).first().verdict
        == "block"
    )


def test_handles_edge_case_rows(odd_docs, model):
    classified_df = classify_urls(
        odd_docs.withColumn("url", F.concat(F.lit("a://b/"), "text")),
        model,
        id_col="doc_id",
    )
    assert (
        classified_df.filter(F.col("verdict").isin("allow", "block")).count()
        == odd_docs.count()
    )
    assert_keeps_other_columns(classified_df)


def test_handles_empty_input(spark, no_docs, model):
    untrained_model = fit_url_model(
        create_df(spark, [], EXAMPLES_SCHEMA), unigram_costs(no_docs, F.col("text"))
    )
    assert count_by_value(
        classify_urls(pages(spark, SITES), untrained_model), "verdict"
    ) == {("allow",): len(SITES)}
    assert classify_urls(pages(spark, []), model).isEmpty()


def test_extract_visible_text_strips_markup(spark):
    html = '<p class="x">one&amp;two</p><script>var t="</p>";</script>three<style>p{}'
    assert documents(spark, [html]).select(extract_visible_text(F.col("text"))).first()[
        0
    ].split() == ["one", "two", "three"]
