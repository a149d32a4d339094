"""The approximate queries stay within their error bounds."""

import pytest

from kinpath.operators.activity import hot_parents
from kinpath.operators.similarity import find_similar_parents
from kinpath.plans import catalog, catalog_sql, changelog, changelog_sql
from tests.support import (
    collect_as_dict,
    connect_duckdb,
    make_edge_log,
    collect_sorted_rows,
)


@pytest.fixture(params=["larger_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_subtree_visitors(spark, data_dir):
    exact = dict(connect_duckdb(data_dir).sql(catalog_sql.SUBTREE_VISITORS).fetchall())
    estimated = collect_as_dict(
        catalog.approx_subtree_visitors(spark, data_dir), value="visitors"
    )
    assert estimated == pytest.approx(exact, rel=0.05)


def test_hot_parents(spark, data_dir):
    exact = dict(
        connect_duckdb(data_dir).sql(changelog_sql.UPDATES_PER_PARENT).fetchall()
    )
    total = sum(exact.values())
    reported = collect_as_dict(
        changelog.approx_hot_parents(spark, data_dir), "parent_id", "update_count"
    )
    assert reported.items() <= exact.items()
    assert {
        parent for parent, n in exact.items() if n >= 0.001 * total
    } <= reported.keys()
    assert all(n >= 0.0005 * total for n in reported.values())


def test_hot_parents_ignores_duplicate_updates(spark):
    log = [(n, f"c{n}", "busy" if n < 50 else f"p{n}") for n in range(200)]
    assert collect_sorted_rows(
        hot_parents(make_edge_log(spark, log + log[-1:] * 500), 0.1)
    ) == [("busy", 50)]


def test_tenure_quantiles(spark, data_dir):
    exact = dict(connect_duckdb(data_dir).sql(changelog_sql.TENURES_PER_DAY).fetchall())
    daily_rows = changelog.approx_tenure_quantiles(spark, data_dir).collect()
    assert sorted(row.move_day for row in daily_rows) == sorted(exact)
    for day, move_count, *quantiles in daily_rows:
        assert move_count == len(exact[day])
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, tenure in enumerate(exact[day], 1) if tenure == value
            ]
            assert any(
                abs(rank - fraction * move_count) <= 0.005 * move_count + 1
                for rank in ranks
            )


def test_similar_parents_avoids_pair_explosion_on_skewed_children(spark):
    # A self-join over the 40,000 parents of each skewed child would never finish.
    skewed_updates = spark.range(40_000).selectExpr(
        "id AS seq",
        "explode(array('roams', 'roams too', 'own' || id, 'next' || id DIV 2)) AS child_id",
        "'p' || id AS parent_id",
    )
    similar_pairs = find_similar_parents(skewed_updates, threshold=0.5, min_children=3)
    assert collect_sorted_rows(similar_pairs.groupBy("similarity").count()) == [
        (0.6, 20_000)
    ]
