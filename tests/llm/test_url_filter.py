"""Tests for URL rules (hand-written cases) and character n-gram models (pure-Python reference)."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from shoptally.llm.queries import URL_RULES
from shoptally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpus import prose, table
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

# All URLs in this file are synthetic.
RULES = [UrlRule(ALLOW, "good.test", "/"), UrlRule(BLOCK, "bad.test", "/")]
TRAINING_URLS = [
    f"https://good.test/{prose(n, 3).replace(' ', '/')}" for n in range(60)
]
TRAINING_URLS += [f"https://bad.test/win-{n * 7919}-cash?id={n}" for n in range(60)]


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string").withColumn(
        "host", F.lit("clash")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://xwww.example.com/en/": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/\n?u=http://a.com/": ("net", "/fr/\n", "net/fr/", BLOCK),
        "http://example.com": ("example.com", "", None, None),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "http://É.planet/es/": ("É.planet", "/es/", None, None),
        "http://a.org/" + "🙂" * 50_000: ("a.org", "/" + "🙂" * 50_000, None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    classified_df = classify_urls(make_pages_df(spark, rows), URL_RULES)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    expected = [(page_id, *cases[url], True) for page_id, url in rows]
    has_verdict = F.col("verdict").isin(ALLOW, BLOCK)
    assert_rows_equal(
        classified_df.select(
            "page_id", "host", "path", "rule", rule_verdict, has_verdict
        ),
        expected,
    )


def test_log_ratios_match_witten_bell_reference(spark, layout):
    urls = [*TRAINING_URLS, *TRAINING_URLS[:9], "HTTPS://other.test/Win-1", "", "ü"]
    pages_df = make_pages_df(spark, enumerate(urls))
    folds = dict(collect_tuples(pages_df.select("url", F.pmod(F.xxhash64("url"), 5))))

    def extract_ngrams(url):
        padded = "\x02\x02" + url.lower() + "\x03"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    next_char_counts = defaultdict(Counter)
    for url in filter(folds.get, TRAINING_URLS):
        for context, character in extract_ngrams(url):
            for start in range(3):
                next_char_counts["bad" in url, context[start:]][character] += 1

    def log_probability(is_blocked, context, character):
        probability = 1 / 256
        for counts in filter(
            None, (next_char_counts[is_blocked, context[start:]] for start in (2, 1, 0))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    expected = [
        fmean(
            log_probability(True, *ngram) - log_probability(False, *ngram)
            for ngram in extract_ngrams(url)
        )
        for url in urls
    ]
    classified_df = classify_urls(pages_df, RULES, order=2)
    assert_rows_equal(classified_df.select("page_id", "log_ratio"), enumerate(expected))


def test_urls_without_a_matching_rule_are_classified_by_the_model(spark):
    cases = {
        "https://new.test/kalo/mira/situ": ALLOW,
        "https://new.test/win-4242-cash?id=77": BLOCK,
    }
    classified_df = classify_urls(
        make_pages_df(spark, enumerate([*cases, *TRAINING_URLS])), RULES
    )
    assert_rows_equal(
        classified_df.where("rule IS NULL").select("page_id", "verdict"),
        enumerate(cases.values()),
    )
    mean_block_probabilities = dict(
        collect_tuples(classified_df.groupBy("verdict").agg(F.avg("block_chance")))
    )
    assert mean_block_probabilities == pytest.approx({ALLOW: 0, BLOCK: 1}, abs=0.02)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(classified_df))


def test_unmatched_urls_are_allowed_when_training_data_has_one_class(spark):
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(TRAINING_URLS)), RULES[1:]
    )
    counts_df = classified_df.groupBy("verdict", "block_chance").count()
    assert_rows_equal(counts_df, [(ALLOW, 0.5, 60), (BLOCK, 0.5, 60)])
