"""Tests for URL filtering. All URLs are synthetic test data."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpora import with_conflicting_columns
from tickframe.llm.boosting import Boosting
from tickframe.llm.queries import URL_RULES, url_verdicts
from tickframe.llm.url_filter import fit_url_model, classify_urls, generate_seed_labels

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/5?x#y",
            "www.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=/es/", "example.org", "", None, "allow"),
        ("ftp://com/de/\n://x", "com", "/de/\n://x", "com/de/", "block"),
        (
            "http://É.com/fr/" + "a" * 100_000,
            "É.com",
            "/fr/" + "a" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        *(
            (url, "", "", None, "allow")
            for url in ("example.org/es/", "://", "", None, None)
        ),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(None, url) for url, *_ in cases], PAGES_SCHEMA),
        "host",
        "suffix",
        "length",
    )
    classified = classify_urls(
        pages,
        URL_RULES,
        fit_url_model(spark.createDataFrame([], LABELLED_SCHEMA), pages),
    )
    assert_rows_equal(
        classified.select("url", "host", "path", "rule", "verdict", "suffix"),
        [(*case, "mine") for case in cases],
    )


def test_boosted_trees_classify_held_out_urls(spark, rng):
    def generate_url(blocked):
        name = "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 12)))
        if blocked:
            return (
                "http://"
                + name
                + rng.choice(
                    [f"{rng.randrange(10**5)}.test/a", ".test/?a&b&c", ".invalid/a/1"]
                )
            )
        path = f"{name}/{rng.randrange(99)}" + rng.choice(["", "?p=1"])
        return f"https://{name}.{rng.choice(['test', 'example'])}/{path}"

    rows = [
        (generate_url(blocked), blocked)
        for blocked in rng.choices([True, False], k=600)
    ]
    train = spark.createDataFrame([*rows[:400], ("x", None)], LABELLED_SCHEMA)
    test = spark.createDataFrame(rows[400:], LABELLED_SCHEMA)
    classified = classify_urls(
        test, {}, fit_url_model(train, train, Boosting(rounds=3))
    ).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in classified
    ) >= 0.97 * len(classified)


def test_single_stump_takes_one_newton_step(spark):
    df = spark.createDataFrame(
        [(1.0, False)] * 4 + [(2.0, True)] * 4, "x double, y boolean"
    )
    ensemble = Boosting(rounds=1, depth=1, learning_rate=1.0).fit(df, ["x"], "y")
    # Each leaf has a gradient of magnitude 4 * 0.5 and a Hessian of 4 * 0.25; L2 regularization adds 1 to the Hessian.
    expected = [(1.0, 1 / (1 + math.e)), (2.0, 1 / (1 + 1 / math.e))]
    assert_rows_equal(df.select("x", ensemble.probability()).distinct(), expected)


def test_empty_input_returns_no_rows_and_unknown_verdict_raises(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    model = fit_url_model(generate_seed_labels(pages, URL_RULES), pages)
    assert classify_urls(pages, URL_RULES, model).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, {"org/": "maybe"}, model)


def test_query_blocks_spam_hosts_without_python_udfs(spark, data_sets):
    verdicts = url_verdicts(spark, str(data_sets / "sf0.1"))
    assert not re.search("Python|Arrow", get_query_plan(verdicts))
    unmatched = verdicts.filter(F.col("rule").isNull())
    is_spam = F.col("host").rlike("casino|bets|pills|adult|spam|ads-")
    assert (
        unmatched.agg(
            F.avg((is_spam == (F.col("verdict") == "block")).cast("int"))
        ).first()[0]
        > 0.99
    )
