"""Apply host and path allowlists and blocklists without joining or shuffling the pages."""

import re
from collections.abc import Iterable
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    greatest,
    left,
    length,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from kinpath.llm.bloom_cascade import BloomCascade
from kinpath.llm.columns import (
    ascii_lower,
    literal_struct_array,
    literal_table,
    unpack_rows,
    url_host,
    url_path,
)
from kinpath.storage.scratch import apply_materialized_steps, materialize_with_metrics

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
SUSPECT_WORDS = tuple(
    "ads adult bets betting casino malware phishing pills poker porn spam viagra xxx".split()
)


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, with ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = ""


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    return literal_table(spark, rules, "verdict STRING, host STRING, path STRING")


def find_suspect_hosts(
    pages: DataFrame, keywords: Iterable[str] = SUSPECT_WORDS
) -> DataFrame:
    """Return hosts containing any of ``keywords``, as a fallback for a published blocklist."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, keywords))})(?![a-z])"
    return pages.select(url_host("url").alias("host")).where(col("host").rlike(pattern))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    keys_per_cascade: int = 2_000_000,
) -> DataFrame:
    """Return every row with its URL's ``host`` and ``path`` and an allow or block ``verdict``.

    ``rules`` has the columns of ``UrlRule``. The longest matching rule applies and is reported in
    ``rule``; ties prefer the longer host, then block. If no rule matches, a page is blocked when
    its host or a parent domain is in the ``host`` column of ``blocklist``, and that match is
    reported in ``listed_host``. A URL that is null or lacks ``://`` has an empty host and path, and
    is allowed. Entries without a host or a valid verdict are ignored, and a null path is treated as
    empty. The verdict depends only on the URL, so ids and duplicate rows have no effect.

    The entries are encoded in a Bloom filter cascade built over every key these URLs could look up,
    so there are no false positives. Each cascade holds ``keys_per_cascade`` entries at up to 7
    bytes each. Longer lists are hash-partitioned across several cascades, each of which costs one
    more pass over the pages.
    """
    entries, metrics = materialize_with_metrics(
        _entries(rules, blocklist), count="count(*)"
    )
    # Safe to collect: bounded by 3 kinds x the maximum host label count x the maximum path length.
    shapes = entries.selectExpr(
        "kind", "size(split(host, '[.]'))", "length(path)"
    ).distinct()
    candidates = _candidate_entries(sorted(shapes.collect()))
    num_passes = max(1, ceil(metrics["count"] / keys_per_cascade))

    url_parts = [url_host("url").alias("host"), url_path("url").alias("path")]
    universe = (
        pages.select(*url_parts)
        .select(explode_outer(candidates).alias("entry"))
        .dropna()
    )
    listed_entries = entries.select(struct("*").alias("entry"))
    rows = pages.select(struct("*").alias("row"), *url_parts, lit(None).alias("best"))

    def update_best_match(pass_index: int, df: DataFrame) -> DataFrame:
        matches = _filter_listed_entries(
            candidates, listed_entries, universe, pass_index, num_passes
        )
        return df.withColumn("best", greatest("best", array_max(matches)))

    *earlier_passes, last_pass = (
        partial(update_best_match, pass_index) for pass_index in range(num_passes)
    )
    rows = last_pass(apply_materialized_steps(rows, earlier_passes))
    is_rule = col("best.is_rule")
    columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": when(is_rule, concat("best.host", "best.path")),
        "verdict": expr("IF(best.kind != 'allow', 'block', 'allow')"),
        "listed_host": when(~is_rule, col("best.host")),
    }
    return unpack_rows(rows, columns)


def _entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    valid_rules = rules.where("verdict IN ('allow', 'block')")
    entries = valid_rules.selectExpr(
        "verdict AS kind", "host", "coalesce(path, '') AS path"
    ).union(blocklist.selectExpr("'listed'", "host", "''"))
    return (
        entries.withColumn("host", ascii_lower("host")).where("host != ''").distinct()
    )


def _candidate_entries(shapes: list[tuple[str, int, int]]) -> Column:
    """Build one entry per shape that would match a row's URL. Larger structs take precedence."""

    def build_entry(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        path = left("path", shape["path_length"])
        return struct(
            (shape["kind"] != "listed").alias("is_rule"),
            (length(host) + length(path)).alias("length"),
            length(host).alias("host_length"),
            shape["kind"].alias("kind"),
            host.alias("host"),
            path.alias("path"),
        )

    return transform(
        literal_struct_array(shapes, "kind STRING, labels INT, path_length INT"),
        build_entry,
    )


def _filter_listed_entries(
    candidates: Column,
    listed_entries: DataFrame,
    universe: DataFrame,
    pass_index: int,
    num_passes: int,
) -> Column:
    """Return the ``candidates`` that hash to this pass and appear in ``listed_entries``."""

    def build_key(entry: Column) -> Column:
        return concat_ws("?", entry["kind"], entry["host"], entry["path"])

    def is_in_pass(entry: Column) -> Column:
        return pmod(F.hash(build_key(entry)), lit(num_passes)) == pass_index

    def select_keys(entries: DataFrame) -> DataFrame:
        return entries.where(is_in_pass(col("entry"))).select(
            build_key(col("entry")).alias("key")
        )

    cascade = BloomCascade.of(select_keys(listed_entries), select_keys(universe))
    return F.filter(
        candidates, lambda entry: is_in_pass(entry) & cascade.contains(build_key(entry))
    )
