"""Allow or block URLs by host and path rules, without joining the pages to the rules.

A rule's key is its host concatenated with its path. A URL's candidate keys combine its host suffixes
and path prefixes, at the lengths that occur in the rules. One Bloom cascade over the candidate keys of
all pages identifies exactly which keys are rules, and a second identifies the blocking rules. The pages
are never shuffled, so host skew has no effect.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from daybook.llm.bloom_cascade import BloomCascade
from daybook.runtime.workspace import new_folder, stored

ALLOW, BLOCK = "allow", "block"
# Cascades for this many rules add about 10 MB to the query plan. Larger rule sets take multiple passes.
MAX_RULES_PER_PASS = 2_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``; empty if there is no host."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_rules_per_pass: int = MAX_RULES_PER_PASS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and a ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's. Rule paths must be empty, null or start with ``/``. The longest rule takes precedence, then
    the one with the longer host, then a block. Rules without a host or with an unknown verdict are ignored.

    If no rule matches, as with a null or malformed URL, ``rule`` is null and the verdict is ``default``.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    spark = pages.sparkSession
    rules = _prepare_rules(rules)
    url = col("url").cast("string")
    no_match = lit(None).cast(
        "struct<length:int,host_length:int,rule:string,blocks:boolean>"
    )
    urls = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        no_match.alias("match"),
    )

    n_pages = pages.count()
    n_passes = math.ceil(rules.count() / max_rules_per_pass)
    for pass_index in range(n_passes):
        urls = stored(urls, new_folder(spark, "urls")) if pass_index else urls
        pass_rules = rules.where(pmod(xxhash64("key"), lit(n_passes)) == pass_index)
        urls = urls.withColumn(
            "match", greatest("match", _best_match(urls, n_pages, pass_rules))
        )

    verdict = (
        when(col("match").isNull(), default)
        .when(col("match.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return urls.select(
        "page_id",
        "host",
        "path",
        col("match.rule").alias("rule"),
        verdict.alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike("^[^/]+$") & path.rlike("^(/|$)") & col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.where(is_valid).select(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
        (col("verdict") == BLOCK).alias("blocks"),
    )


def _best_match(urls: DataFrame, n_urls: int, rules: DataFrame) -> Column:
    """Return the highest-precedence rule for a row's ``host`` and ``path``, or null if none matches."""
    shapes = rules.select("n_labels", "path_length").distinct().collect()
    shapes_array = from_json(
        lit(str([list(shape) for shape in sorted(shapes)])), "array<array<int>>"
    )

    def build_candidate_key(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(domain, left("path", shape[1]))

    candidate_keys = transform(shapes_array, build_candidate_key)
    rule_cascade = BloomCascade.build(
        rules, urls.select(explode(candidate_keys).alias("key")), n_urls * len(shapes)
    )
    block_cascade = BloomCascade.build(rules.where("blocks"), rules, rules.count())

    def build_match(rule: Column) -> Column:
        host_length = length(substring_index(rule, "/", 1)).alias("host_length")
        blocks = block_cascade.contains(rule).alias("blocks")
        return struct(
            length(rule).alias("length"), host_length, rule.alias("rule"), blocks
        )

    return array_max(
        transform(F.filter(candidate_keys, rule_cascade.contains), build_match)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
