"""Tests for URL rule precedence and Bloom filter cascade exactness over a known key universe."""

import random

from pyspark.sql.functions import col, expr

from kinpath.llm.bloom_cascade import BloomCascade
from kinpath.llm.url_filter import UrlRule, evaluate_urls, rule_table
from tests.llm.support import with_conflicting_columns
from tests.support import make_table, collect_sorted_rows

RULES = [
    UrlRule("block", "Shop.example", "/a"),
    UrlRule("allow", "shop.example", "/a/b"),
    UrlRule("allow", "tie.example"),
    UrlRule("block", "tie.example", None),
    UrlRule("allow", "bad.example", "/ok"),
    UrlRule("block", None, "/"),
    UrlRule("maybe", "example", "/"),
]
# Synthetic URLs with their expected rule, verdict and blocklist entry.
URL_FILTER_CASES = [
    ("http://www.SHOP.example/about", "shop.example/a", "block", None),
    ("http://shop.example/a/b/c?d", "shop.example/a/b", "allow", None),
    ("http://myshop.example/a", None, "allow", None),
    ("http://tie.example", "tie.example", "block", None),
    ("http://a.b.bad.example/", None, "block", "bad.example"),
    ("http://bad.example/ok", "bad.example/ok", "allow", None),
    (
        "http://" + "a." * 50_000 + "bad.example/" + "b/" * 50_000,
        None,
        "block",
        "bad.example",
    ),
    (None, None, "allow", None),
]


def test_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("id", "string(id) AS key")
    members_df = spark.range(0, 21_000, 3).selectExpr("string(id) AS key")
    cascade = BloomCascade.of(members_df, universe_df.select("key"), min_probes=4)
    assert len(cascade.levels) >= 4
    assert universe_df.where(
        cascade.contains(col("key")) != expr("id % 3 = 0")
    ).isEmpty()


def test_rules_override_blocklist_without_joining_pages(spark, capsys):
    pages_df = with_conflicting_columns(
        make_table(spark, [row[:1] for row in URL_FILTER_CASES], "url STRING")
    )
    blocklist_df = make_table(spark, [("BAD.example",), ("",), (None,)], "host STRING")
    for cascade_keys in (3, 1000):
        result_df = evaluate_urls(
            pages_df, rule_table(spark, RULES), blocklist_df, cascade_keys
        )
        verdicts = collect_sorted_rows(
            result_df, "url", "rule", "verdict", "listed_host"
        )
        assert verdicts == sorted(URL_FILTER_CASES, key=repr)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_allows_all_urls_when_rules_and_blocklist_are_empty(spark):
    pages_df = make_table(spark, [("http://a.example/",)], "url STRING")
    result_df = evaluate_urls(
        pages_df, rule_table(spark, []), make_table(spark, [], "host STRING")
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [(None, "allow")]


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(1)

    def make_host_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(2, max_parts)))
        return host, "".join(
            rng.choices(["/x", "/y", "/xy"], k=rng.randrange(max_parts))
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *make_host_path(3)) for _ in range(40)
    ]
    blocked_hosts = {make_host_path(3)[0] for _ in range(12)}
    host_paths = [make_host_path(4) for _ in range(500)]
    expected = []
    for host, path in host_paths:
        domains = {host.split(".", num_splits)[-1] for num_splits in range(4)}
        matching_rules = [
            rule
            for rule in rules
            if rule.host in domains and path.startswith(rule.path)
        ]
        if matching_rules:
            best_rule = max(
                matching_rules,
                key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            )
            expected.append(
                (host, path, best_rule.host + best_rule.path, best_rule.verdict)
            )
        else:
            expected.append(
                (host, path, None, "block" if domains & blocked_hosts else "allow")
            )
    assert len({(rule is None, verdict) for *_, rule, verdict in expected}) == 4
    pages_df = make_table(
        spark, [(f"http://{host}{path}?q",) for host, path in host_paths], "url STRING"
    )
    blocklist_df = make_table(spark, [(host,) for host in blocked_hosts], "host STRING")
    result_df = evaluate_urls(pages_df, rule_table(spark, rules), blocklist_df)
    assert collect_sorted_rows(result_df, "host", "path", "rule", "verdict") == sorted(
        expected, key=repr
    )
