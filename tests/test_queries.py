"""Compare every query that has an exact result against its reference SQL."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from kinpath.plans import (
    catalog,
    catalog_sql,
    changelog,
    changelog_sql,
    cycles,
    cycles_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    lineages,
    lineages_sql,
    moves,
    moves_sql,
    streams,
    streams_sql,
    trees,
    trees_sql,
)
from tests.support import TABLE_FIXTURES, LARGE_INPUT_SETTINGS, assert_matches_sql

REFERENCE_SQL = {
    lineages.lineage: lineages_sql.LINEAGES,
    lineages.lineage_incremental: lineages_sql.NEWEST_DELIVERY_CHANGES,
    lineages.lineage_skip_null_parents: lineages_sql.LINEAGES_WITHOUT_NULL_PARENTS,
    lineages.lineage_seeds: lineages_sql.SEEDS,
    lineages.root_lineage: lineages_sql.ROOT_LINEAGES,
    lineages.self_parent_lineage: lineages_sql.SELF_PARENT_LINEAGES,
    lineages.relation_publish: lineages_sql.RELATIONS_BY_NODE,
    lineages.geo_order_paths: lineages_sql.GEO_ORDER_PATHS,
    ingest.edge_log_scan: ingest_sql.DECODED_RECORDS,
    ingest.edge_rejects: ingest_sql.REJECTED_RECORDS,
    ingest.source_compaction: ingest_sql.COMPACTED_RECORDS,
    ingest.edge_pairs_load: ingest_sql.PARSED_LINES,
    ingest.pair_file_lineage: ingest_sql.PAIR_LINEAGES,
    ingest.pair_file_merge: ingest_sql.MERGE_OUTCOMES,
    changelog.parent_or_root: changelog_sql.CLEAN_UPDATES,
    changelog.self_parent_split: changelog_sql.UPDATE_BRANCHES,
    changelog.current_edges: changelog_sql.CURRENT_EDGES,
    changelog.prior_parent: changelog_sql.PRIOR_PARENTS,
    changelog.parent_changes: changelog_sql.PARENT_CHANGES,
    changelog.child_transitions: changelog_sql.CHILD_TRANSITIONS,
    changelog.parent_intervals: changelog_sql.PARENT_INTERVALS,
    changelog.missing_parents: changelog_sql.MISSING_PARENTS,
    changelog.late_parent_wait: changelog_sql.LATE_PARENT_WAITS,
    changelog.flapping_children: changelog_sql.FLAPPING_CHILDREN,
    changelog.daily_update_profile: changelog_sql.DAILY_PROFILE,
    changelog.delivery_health: changelog_sql.DELIVERY_HEALTH,
    changelog.approx_similar_parents: changelog_sql.SIMILAR_PARENTS,
    feeds.child_sets: feeds_sql.CHILD_SETS,
    feeds.child_count_history: feeds_sql.CHILD_COUNT_HISTORY,
    feeds.children_with_lineage: feeds_sql.CHILDREN_WITH_LINEAGE,
    feeds.cycle_guard: feeds_sql.GUARDED_PARENTS,
    feeds.lineage_fanout: feeds_sql.OFFERED_LINEAGES,
    feeds.lineage_latest: feeds_sql.LATEST_DUMP,
    feeds.lineage_dump_all: feeds_sql.FULL_DUMP,
    feeds.lineage_feed_changes: feeds_sql.FEED_CHANGES,
    feeds.lineage_feed_audit: feeds_sql.LINEAGE_FINDINGS,
    feeds.lineage_feed_repair: feeds_sql.LINEAGE_CORRECTIONS,
    feeds.lineage_propagation_lag: feeds_sql.LAG_PERIODS,
    feeds.membership_audit: feeds_sql.MEMBERSHIP_FINDINGS,
    cycles.cycle_report: cycles_sql.CYCLE_MEMBERS,
    cycles.cycle_fallout: cycles_sql.NODES_BELOW_CYCLES,
    cycles.cycle_repair: cycles_sql.REPAIRED_LINEAGES,
    cycles.cycle_episodes: cycles_sql.CYCLE_EPISODES,
    history.lineage_as_of: history_sql.LINEAGES_AS_OF,
    history.lineage_diff: history_sql.LINEAGE_DIFFERENCES,
    history.lineage_history: history_sql.LINEAGES_BY_DELIVERY,
    history.lineage_versions: history_sql.LINEAGE_VERSIONS,
    history.republish_cost: history_sql.REPUBLISH_COSTS,
    history.subtree_gains_and_losses: history_sql.SUBTREE_GAINS_AND_LOSSES,
    history.views_with_past_lineage: history_sql.VIEWS_WITH_PAST_LINEAGE,
    moves.move_request_check: moves_sql.MOVE_VERDICTS,
    moves.move_plan_preview: moves_sql.PLANNED_CHANGES,
    moves.common_ancestors: moves_sql.COMMON_ANCESTORS,
    moves.subtree_extract: moves_sql.REQUESTED_SUBTREES,
    trees.ancestor_closure: trees_sql.ANCESTOR_CLOSURE,
    trees.level_columns: trees_sql.LEVEL_COLUMNS,
    trees.subtree_sizes: trees_sql.SUBTREE_SIZES,
    trees.tree_profile: trees_sql.TREE_PROFILES,
    trees.nested_set_numbers: trees_sql.NESTED_SETS,
    catalog.breadcrumbs: catalog_sql.BREADCRUMBS,
    catalog.inherited_owner: catalog_sql.INHERITED_OWNERS,
    catalog.visible_hierarchy: catalog_sql.VISIBLE_HIERARCHY,
    catalog.view_rollup: catalog_sql.VIEW_TOTALS,
    catalog.most_viewed_descendants: catalog_sql.MOST_VIEWED_DESCENDANTS,
    streams.stream_lineage: streams_sql.RECORD_LINEAGES,
    streams.stream_lineage_log: streams_sql.LINEAGE_LOG,
    streams.stream_cycle_warnings: streams_sql.CYCLE_WARNINGS,
    streams.stream_topic_publish: streams_sql.DECODED_TOPICS,
    streams.stream_retention: streams_sql.RETAINED_RECORDS,
    streams.stream_pairs_to_dump: streams_sql.PAIR_DUMP,
    streams.stream_current_edges: streams_sql.RECORD_EDGES,
    streams.stream_parent_changes: streams_sql.IN_ORDER_PARENT_CHANGES,
    streams.stream_missing_parents: streams_sql.MISSING_PARENT_ALERTS,
    streams.stream_cycle_alerts: streams_sql.CYCLE_ALERTS,
    streams.lineage_tail: streams_sql.DELIVERED_VERSIONS,
    streams.stream_child_sets: feeds_sql.CHILD_SETS,
    streams.stream_children_with_lineage: streams_sql.SET_LINEAGE_MATCHES,
    streams.stream_closure_sync: streams_sql.ANCESTOR_INDEX,
    streams.stream_view_rollup: streams_sql.DAILY_VIEW_TOTALS,
}

# Together, these queries cover every operator whose plan depends on input size or skew.
SIZE_DEPENDENT_QUERIES = [
    lineages.lineage_incremental,
    lineages.geo_order_paths,
    changelog.parent_intervals,
    changelog.flapping_children,
    changelog.late_parent_wait,
    changelog.delivery_health,
    changelog.approx_similar_parents,
    feeds.child_count_history,
    feeds.lineage_fanout,
    feeds.lineage_feed_audit,
    feeds.lineage_propagation_lag,
    cycles.cycle_episodes,
    history.lineage_versions,
    history.views_with_past_lineage,
    moves.move_request_check,
    moves.common_ancestors,
    trees.nested_set_numbers,
    catalog.inherited_owner,
    catalog.most_viewed_descendants,
    streams.lineage_tail,
    streams.stream_children_with_lineage,
    streams.stream_cycle_warnings,
    streams.stream_cycle_alerts,
    streams.stream_parent_changes,
    streams.stream_child_sets,
    streams.stream_missing_parents,
    streams.stream_closure_sync,
]


class Case(NamedTuple):
    query: Callable
    tables: str
    as_if_large: bool = False

    def __str__(self) -> str:
        return f"{self.query.__name__}-{'large_plans' if self.as_if_large else self.tables}"


CASES = [Case(query, tables) for tables in TABLE_FIXTURES for query in REFERENCE_SQL]
CASES += [
    Case(query, "odd_tables", as_if_large=True) for query in SIZE_DEPENDENT_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases in a thread pool, since each spends most of its time on one core."""
    data_dirs = {tables: request.getfixturevalue(tables) for tables in TABLE_FIXTURES}
    large_input_session = spark.newSession()
    for name, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(name, value)

    def compare(case: Case) -> None:
        result = case.query(
            large_input_session if case.as_if_large else spark, data_dirs[case.tables]
        )
        assert_matches_sql(result, REFERENCE_SQL[case.query], data_dirs[case.tables])

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
