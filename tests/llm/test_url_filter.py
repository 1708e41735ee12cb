"""All URLs and rules in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col

from crewmap.llm.bloom_cascade import BloomCascade
from crewmap.llm.queries import URL_RULES
from crewmap.llm.url_filter import classify_urls
from crewmap.llm.workspace import workspace
from tests.llm.corpus import assert_rows, lower_ascii, with_extra_columns
from tests.support import make_df, values

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


def reference_url_verdict(url, rules, default="allow"):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def test_bloom_cascade_eliminates_single_filter_false_positives(spark):
    universe_df = spark.range(40_000).selectExpr(
        "string(id) AS key", "id % 20 = 0 AS listed"
    )
    with workspace(spark) as materialize:
        cascade = BloomCascade.build(
            universe_df.where("listed").select("key"),
            universe_df.select("key"),
            materialize,
        )
    assert len(cascade.levels) > 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 2000
    assert (
        universe_df.where(
            cascade.levels[0].might_hold(col("key")) != col("listed")
        ).count()
        > 0
    )
    assert universe_df.where(cascade.holds(col("key")) != col("listed")).count() == 0


@pytest.mark.parametrize("rules_per_pass", [5, 1000])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(7)
    hosts = [
        "",
        *"org Example.ORG a.b.example.org badexample.org x.com com.net x.com:80 É.net".split(),
    ]
    paths = [
        "",
        *"/ /es/ /es /ES/ /en/1 /en/12?x=/es/ /fr/a#b /de/ ?/de/ /a://com/de/".split(),
    ]
    urls = [
        f"{rng.choice(['https', ''])}://{host}{path}"
        for host in hosts
        for path in paths
    ]
    urls += [
        None,
        "",
        "example.org/es/",
        urls[0],
        "http://" + "a." * 20_000 + "com/de/\n" + "b" * 50_000,
    ]
    rules = [
        *URL_RULES,
        ("block", "net", ""),
        ("allow", "net", ""),
        ("allow", "x.com", "/d"),
    ]
    edge_case_rules = [
        ("block", "NET", None),
        (None, "org", "/e"),
        ("block", None, "/"),
        ("block", "or", "g/e"),
    ]

    pages_df = with_extra_columns(
        make_df(spark, "url STRING", *((url,) for url in urls)), "HOST", "rule"
    )
    rules_df = with_extra_columns(
        make_df(spark, RULES_SCHEMA, *rules, *rules, *edge_case_rules), "url"
    )
    classified_df = classify_urls(
        pages_df, rules_df, default="unknown", rules_per_pass=rules_per_pass
    )
    expected = [(url, *reference_url_verdict(url, rules, "unknown")) for url in urls]
    assert_rows(classified_df, ["url", "host", "path", "rule", "verdict"], expected)
    assert not re.search(
        "Join|Exchange", classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_urls_or_rules(spark):
    assert not classify_urls(
        make_df(spark, "url STRING"), make_df(spark, RULES_SCHEMA, *URL_RULES)
    ).collect()
    classified_df = classify_urls(
        make_df(spark, "url STRING", ("http://a.org/b",)), make_df(spark, RULES_SCHEMA)
    )
    assert values(classified_df, "rule", "verdict") == [(None, "allow")]
