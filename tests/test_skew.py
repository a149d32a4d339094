"""Hot keys are detected and distributed across partitions without changing results."""

import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kinpath.operators.hot_keys import HotKeys
from kinpath.operators.joins import Span, prefilter_by_keys, skew_join, span_join
from kinpath.operators.ordered import (
    OrderedRows,
    lead_scan,
    max_before,
    lag_scan,
    sum_before,
)
from kinpath.settings import HOT_KEY_ROWS, KEY_FILTER_BYTES
from kinpath.storage.scratch import materialize
from tests.support import make_table, collect_sorted_rows


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a DataFrame of 6,000 rows, half of which share one key."""
    configure(HOT_KEY_ROWS.name, 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return materialize(
        spark.range(6000).selectExpr(
            "IF(id % 2 = 0, 'hot', string(id % 301)) AS key",
            "id * id AS seq",
            "md5(string(id)) AS name",
            "nullif(pmod(hash(id), 4), 3) AS value",
        )
    )


def max_hot_row_fraction(df) -> float:
    hot_rows = df.withColumn("task", spark_partition_id()).where("key = 'hot'")
    counts = [count for _, count in hot_rows.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


def test_detects_only_skewed_key_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.where(hot_keys.test(["key"])).select("key").distinct()
    ) == [("hot",)]
    assert not HotKeys.find(skewed, ["name"])


@pytest.mark.parametrize("order", ["seq", "name"])
def test_partitioned_scans_match_window_functions(skewed, order):
    scanned = OrderedRows.by(skewed.union(skewed), ["key"], order).scan(
        before=lag_scan("value"),
        after=lead_scan("value"),
        total=sum_before("value"),
        top=max_before("name"),
    )
    window = f"PARTITION BY key ORDER BY {order}"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected = skewed.selectExpr(
        "*",
        f"lag(value) OVER ({window}) AS before",
        f"lead(value) OVER ({window}) AS after",
        f"coalesce(sum(value) OVER ({preceding_window}), 0) AS total",
        f"max(name) OVER ({preceding_window}) AS top",
    )
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(expected)
    assert max_hot_row_fraction(scanned.rows.where("total >= 0")) < 0.4


def test_ordering_applies_tiebreaker_and_ranks_nulls_lowest(spark, either_size):
    rows = [("k", None, None, "first"), ("k", 0, None, "alone")]
    rows += [
        ("k", position, rank, str(rank))
        for position in range(1, 60)
        for rank in (None, 1, 2)
    ]
    df = make_table(spark, rows, "key STRING, at INT, rank INT, label STRING")
    ordered = OrderedRows.by(df, ["key"], "at", prefer="rank").scan(
        before=lag_scan("label")
    )
    assert set(collect_sorted_rows(ordered.rows, "before", "label")) == {
        (None, "first"),
        ("first", "alone"),
        ("alone", "2"),
        ("2", "2"),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup = make_table(
        spark, [("hot", 1), ("hot", 2), ("7", 3), ("x", 4)], "key STRING, n INT"
    )
    joined = skew_join(skewed, lookup, "key", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )
    if how != "left_anti":
        assert max_hot_row_fraction(joined) < 0.4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_standard_join(spark, as_if_large, how):
    rng = random.Random(5)
    starts = [0, *sorted(rng.sample(range(1, 5000), 300))]
    spans = [("busy", a, b - 1) for a, b in zip(starts, [*starts[1:], 2**63])] + [
        ("calm", 0, 9999)
    ]
    fact_rows = [
        (rng.choice(["busy", "calm", "none", None]), rng.randrange(6000))
        for _ in range(300)
    ]
    fact_rows = [
        (key, start, start + rng.choice([0, 5, 900])) for key, start in fact_rows
    ]
    versions = make_table(spark, spans, "key STRING, since BIGINT, until BIGINT")
    facts = make_table(spark, fact_rows, "key STRING, came BIGINT, went BIGINT")
    fact_span = Span("came", "went")
    version_span = Span("since", "until")
    expected = facts.join(
        versions.withColumnRenamed("key", "other"),
        expr(f"key = other AND {fact_span.overlaps(version_span)}"),
        how,
    )
    joined = span_join(facts, fact_span, versions, version_span, "key", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(expected.drop("other"))


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (0, False)])
def test_filter_keys_are_broadcast_only_within_size_limit(
    spark, skewed, configure, capsys, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(KEY_FILTER_BYTES.name, limit)
    filtered = prefilter_by_keys(
        skewed, make_table(spark, [("7",), ("7",), (None,)], "key STRING"), ["key"]
    )
    filtered.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        skewed.where("key = '7'")
    )
