"""Tests for URL filtering. All hosts and rules are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from daybook.llm import jobs, jobs_sql
from daybook.llm.bloom_cascade import BloomCascade
from daybook.llm.url_filter import apply_url_rules
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = make_df(spark, urls, "page_id long, url string")
    pages_df = pages_df.withColumns(
        {
            name: lit("mine")
            for name in ("host", "path", "rule", "verdict", "match", "key")
        }
    )
    return collect_sorted_tuples(
        apply_url_rules(
            pages_df,
            make_df(spark, rules, "host string, path string, verdict string"),
            **options,
        )
    )


def test_bloom_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(30_000).select(
        (col("id") % 20_000).cast("string").alias("key")
    )
    members_df = spark.range(0, 21_000, 7).select(col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(members_df, universe_df, 20_000)
    assert len(cascade.levels) > 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 3_000
    assert (
        universe_df.where(
            cascade.contains(col("key")) != (col("key").cast("int") % 7 == 0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_rules_per_pass", [40, 1_000])
def test_verdicts_match_brute_force(spark, max_rules_per_pass):
    rng = random.Random(0)

    def random_host_and_path():
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path = rng.choices("x/", k=rng.randrange(5))
        return ".".join(labels), "/" + "".join(path)

    def get_expected_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    url_parts = [random_host_and_path() for _ in range(500)]
    urls = [
        (n, f"https://{host.upper()}{path}?x/")
        for n, (host, path) in enumerate(url_parts)
    ]
    actual = get_url_verdicts(
        spark, urls, rules, default="block", max_rules_per_pass=max_rules_per_pass
    )
    assert actual == [
        (n, *parts, *get_expected_verdict(*parts)) for n, parts in enumerate(url_parts)
    ]


def test_edge_case_urls_and_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://É.Example.ORG/en/12#a://com/de/": (
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://com/DE/\n": ("com", "/DE/\n", None, "allow"),
        f"x://{'a.' * 50_000}com/de/": (
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        "x://a.net": ("a.net", "", "net", "block"),
    }
    rules = [
        *jobs.URL_RULES,
        ("NET", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
        ("co", "m", "block"),
    ]
    actual = get_url_verdicts(
        spark, [*enumerate(cases), (None, None), (None, None)], rules
    )
    assert [row[1:] for row in actual] == [cases[None], cases[None], *cases.values()]


def test_empty_tables(spark):
    assert get_url_verdicts(spark, [], jobs.URL_RULES) == []
    assert get_url_verdicts(spark, [(1, "x://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]


def test_job_matches_reference_sql_without_joins_shuffles_or_python_udfs(spark, sample):
    verdicts_df = jobs.url_verdicts(spark, sample)
    assert not re.search(
        "Join|Exchange|Python|Arrow|html", get_physical_plan(verdicts_df)
    )
    assert_same_rows(verdicts_df.toArrow(), run_sql(sample, jobs_sql.URL_VERDICTS))
