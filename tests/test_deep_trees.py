"""Tests for rollups, moves and alerts on a chain whose ancestor lists would total 200 million IDs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from kinpath.functions.ids import ROOT
from kinpath.operators import attributes, moves, rollups, trees
from kinpath.operators.lineage import build_lineages
from kinpath.settings import SMALL_TABLE_BYTES
from kinpath.storage.scratch import materialize
from kinpath.streaming.alerts import CycleMonitor
from tests.support import (
    collect_as_dict,
    make_edge_log,
    collect_sorted_rows,
    walk_lineages,
)

CHAIN_LENGTH = 20_000


@pytest.fixture(scope="module")
def chain(spark):
    parent_expr = f"IF(id = 0, '{ROOT}', string(id - 1)) AS parent_id"
    return materialize(
        spark.range(CHAIN_LENGTH).selectExpr("string(id) AS id", parent_expr)
    )


@pytest.fixture(scope="module")
def views(spark):
    columns = (
        "id AS view_id",
        "string(id) AS category_id",
        "id % 7 AS visitor_id",
        "2 AS dwell_ms",
    )
    return spark.range(CHAIN_LENGTH).selectExpr(*columns)


def assert_all_rows_satisfy(df, condition: str, count: int = CHAIN_LENGTH) -> None:
    checks_df = df.selectExpr("*", f"{CHAIN_LENGTH} - int(id) AS size").selectExpr(
        f"{condition} AS ok"
    )
    assert collect_sorted_rows(checks_df.groupBy("ok").count()) == [(True, count)]


def test_subtree_sizes(chain):
    counts_condition = (
        "descendant_count = size - 1 AND child_count = int(size > 1) AND leaf_count = 1"
    )
    assert_all_rows_satisfy(
        trees.compute_subtree_sizes(chain),
        f"{counts_condition} AND height = size - 1 AND depth = int(id)",
    )


def test_nested_sets(chain):
    assert_all_rows_satisfy(
        trees.build_nested_sets(chain),
        "left_no = int(id) + 1 AND right_no = int(id) + 2 * size",
    )


def test_inherited_owners(spark, chain):
    details_df = spark.range(0, CHAIN_LENGTH, 9000).selectExpr(
        "string(id) category_id", "'t' owner_team"
    )
    owners_df = attributes.inherited_owners(chain, details_df)
    assert_all_rows_satisfy(
        owners_df, "distance = int(id) % 9000 AND source_id = int(id) - distance"
    )


def test_view_totals(chain, views):
    totals_df = rollups.roll_up_views(chain, views)
    assert_all_rows_satisfy(
        totals_df, "total_views = size AND total_dwell_ms = 2 * size"
    )


def test_most_viewed_descendants(chain, views):
    ranked_df = rollups.rank_descendants_by_views(
        chain, views.where(f"view_id >= {CHAIN_LENGTH - 9000}"), 2
    )
    top_id_expr = f"greatest(int(ancestor_id) + 1, {CHAIN_LENGTH - 9000})"
    assert_all_rows_satisfy(
        ranked_df, f"int(id) = {top_id_expr} + rank_no - 1", count=2 * CHAIN_LENGTH - 3
    )


def test_distinct_visitor_estimates(chain, views):
    assert_all_rows_satisfy(
        rollups.estimate_visitors(chain, views), "visitors = least(size, 7)"
    )


def test_common_ancestors_and_verdicts_for_moves_under_leaves(spark, chain):
    tree_df = chain.union(chain.selectExpr("'leaf' || id", "id"))
    endpoints_df = spark.range(CHAIN_LENGTH).selectExpr(
        "id AS request_id", f"id * 7919 % {CHAIN_LENGTH} AS other"
    )
    id_columns = "string(request_id) AS child_id", "'leaf' || other AS parent_id"
    requests_df = endpoints_df.selectExpr("request_id", *id_columns)

    def join_endpoints(df):
        return df.join(endpoints_df, "request_id").withColumnRenamed("request_id", "id")

    steps_condition = "child_steps = id - least(id, other) AND parent_steps = other + 1 - least(id, other)"
    ancestors_df = join_endpoints(moves.find_common_ancestors(tree_df, requests_df))
    assert_all_rows_satisfy(
        ancestors_df, f"common_id = string(least(id, other)) AND {steps_condition}"
    )
    verdicts_df = join_endpoints(moves.validate_moves(tree_df, requests_df))
    assert_all_rows_satisfy(verdicts_df, "verdict = IF(id <= other, 'cycle', 'ok')")


def test_cycle_alerts(spark, tmp_path, chain):
    monitor = CycleMonitor(spark, str(tmp_path), str(tmp_path))
    edges_df = chain.selectExpr("0L AS seq", "id AS child_id", "parent_id")
    monitor.process(
        edges_df.union(make_edge_log(spark, [(1, "0", str(CHAIN_LENGTH - 1))])), 0
    )
    monitor.process(make_edge_log(spark, [(2, "77", ROOT)]), 1)
    assert_all_rows_satisfy(
        monitor.alerts(),
        "alert = IF(batch_no = 0, 'entered', 'left')",
        2 * CHAIN_LENGTH,
    )


def test_highly_compressed_lineages_are_not_broadcast(spark, configure, monkeypatch):
    max_bytes = 1 << 20
    original_broadcast = broadcast
    broadcast_sizes = [0]
    configure(SMALL_TABLE_BYTES.name, max_bytes)

    def record_broadcast(df):
        broadcast_sizes.append(
            df.selectExpr("sum(length(to_json(struct(*))))").first()[0] or 0
        )
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    node_ids = [ROOT, *(f"{'category/' * 50}{n}" for n in range(150))]
    updates = list(zip(range(150), node_ids[1:], node_ids))
    assert collect_as_dict(
        build_lineages(make_edge_log(spark, updates))
    ) == walk_lineages(updates)
    assert max(broadcast_sizes) <= max_bytes
