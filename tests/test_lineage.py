"""Lineage tests covering hand-written cases, extreme graph shapes and random logs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kinpath.functions.ids import ROOT, UNDEFINED
from kinpath.operators.lineage import build_lineages
from kinpath.operators.timeline import build_lineage_versions, with_lineage_at
from kinpath.plans.changelog import missing_parent_lookalikes
from kinpath.settings import KEY_FILTER_BYTES, SMALL_TABLE_BYTES
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.state.lineages import LineageStore
from kinpath.storage.scratch import new_scratch_path
from tests.support import (
    collect_as_dict,
    make_edge_log,
    parse_moves,
    collect_sorted_rows,
    walk_lineages,
)

U = UNDEFINED

CASES = {
    "chain": ("a>R b>a c>b", dict(a=[], b=["a"], c=["a", "b"])),
    "missing parent": ("b>a c>b", dict(a=[U], b=[U, "a"], c=[U, "a", "b"])),
    "late parent": ("b>a c>b a>R", dict(a=[], b=["a"], c=["a", "b"])),
    "subtree move": ("a>R x>R b>a c>b b>x", dict(a=[], x=[], b=["x"], c=["x", "b"])),
    "old root demoted": ("a>R b>a c>b b>R a>c", dict(b=[], c=["b"], a=["b", "c"])),
    "repeated update": ("a>R b>a b>a", dict(a=[], b=["a"])),
    "self-parent": ("a>R b>a c>b b>b", dict(a=[], b=[U], c=[U, "b"])),
    "self-parent, then a sibling": ("a>R b>a b>b d>a", dict(a=[], b=[U], d=["a"])),
    "self-parent restored": ("a>R b>a b>b b>a", dict(a=[], b=["a"])),
    "abandoned placeholder": ("a>R b>m b>a", dict(a=[], b=["a"], m=[U])),
    "cycle": ("a>R b>a c>b d>b a>c", dict(a=None, b=None, c=None, d=None)),
    "cycle repaired": ("a>R b>a c>b a>c a>R", dict(a=[], b=["a"], c=["a", "b"])),
    "null parent": ("a>R b>a b>null", dict(a=[], b=[])),
    "reserved ids": ("a>R b>U R>a U>a null>a", dict(a=[])),
}

NODES = st.sampled_from(["", "a", "A", "a ", "b", "c", "d", "e"])
PAIRS = st.lists(st.tuples(NODES, NODES | st.just(ROOT)), min_size=8, max_size=30)
LOGS = PAIRS.map(lambda pairs: [(seq, *pair) for seq, pair in enumerate(pairs)])
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def get_changed_lineages(before: dict, after: dict) -> dict:
    return {
        node: lineage
        for node, lineage in after.items()
        if node not in before or before[node] != lineage
    }


def prefix_node_id(case: str, node: str | None) -> str | None:
    return node if node in (None, ROOT, UNDEFINED) else f"{case}:{node}"


@pytest.fixture(scope="module")
def all_cases(spark):
    """Compute the lineages of all cases together, by full rebuild and by merging one update at a time."""
    log = [
        (seq, prefix_node_id(case, child), prefix_node_id(case, parent))
        for case, (moves, _) in CASES.items()
        for seq, child, parent in parse_moves(moves)
    ]
    updates = get_accepted_updates(make_edge_log(spark, log))
    store = LineageStore(spark, new_scratch_path(spark, "store"))
    for seq in sorted({seq for seq, _, _ in log}):
        store.apply(seq, updates.where(f"seq = {seq}"))
    return {
        "rebuilt": collect_as_dict(build_lineages(updates)),
        "merged": collect_as_dict(store.lineages.read()),
    }


@pytest.mark.parametrize("way", ["rebuilt", "merged"])
@pytest.mark.parametrize("case", CASES)
def test_hand_written_case(all_cases, case, way):
    prefix = prefix_node_id(case, "")
    actual = {
        node.removeprefix(prefix): lineage
        and [ancestor.removeprefix(prefix) for ancestor in lineage]
        for node, lineage in all_cases[way].items()
        if node.startswith(prefix) or node in (ROOT, UNDEFINED)
    }
    assert actual == CASES[case][1]


def test_status_is_derived_from_lineage(spark):
    lineages = build_lineages(make_edge_log(spark, "a>R b>m c>d d>c"))
    assert collect_as_dict(lineages, value="status") == dict(
        a="rooted", b="undefined", m="undefined", c="cycle", d="cycle"
    )


def test_missing_parents_match_existing_ids_after_normalization(spark, tmp_path):
    existing_ids = ["hats", "Hats", "caf\u00e9", "boots"]
    referenced_ids = [" HATS\u00a0", "cafe\u0301", "cafe", "boot s", "boots"]
    pairs = [(node, ROOT) for node in existing_ids] + [
        ("child", node) for node in referenced_ids
    ]
    log = make_edge_log(spark, [(seq, *pair) for seq, pair in enumerate(pairs)])
    log.write.parquet(EDGE_LOG.path_in(tmp_path))
    assert collect_sorted_rows(missing_parent_lookalikes(spark, str(tmp_path))) == [
        (" HATS\u00a0", "Hats", 2),
        ("cafe\u0301", "caf\u00e9", 1),
    ]


def test_null_parents_can_be_ignored(spark):
    log = make_edge_log(spark, "a>R b>a b>null c>null")
    assert collect_as_dict(build_lineages(get_accepted_updates(log, "ignore"))) == dict(
        a=[], b=["a"]
    )
    with pytest.raises(ValueError, match="null_parent"):
        get_accepted_updates(log, "delete")


@pytest.mark.parametrize("length", [7, 8, 9, 64, 65, 600])
def test_resolves_chain_of_any_depth_alongside_a_cycle(spark, length):
    chain = [(n, f"c{n}", f"c{n - 1}" if n else ROOT) for n in range(length)]
    cycle = [(length + n, f"r{n}", f"r{(n + 1) % 50}") for n in range(50)]
    assert collect_as_dict(
        build_lineages(make_edge_log(spark, chain + cycle))
    ) == walk_lineages(chain + cycle)


def test_million_children_of_one_parent(spark):
    star_edges = spark.range(1_000_001).selectExpr(
        "id AS seq",
        "md5(string(id)) AS child_id",
        f"IF(id = 0, '{ROOT}', md5('0')) AS parent_id",
    )
    depth_counts = (
        build_lineages(star_edges)
        .selectExpr("size(lineage) AS depth")
        .groupBy("depth")
        .count()
    )
    assert collect_sorted_rows(depth_counts) == [(0, 1), (1, 1_000_000)]


@hypothesis_settings
@given(log=LOGS.flatmap(st.permutations))
def test_out_of_order_batches_publish_exactly_the_changed_lineages(spark, log):
    store = LineageStore(spark, new_scratch_path(spark, "store"))
    before = {}
    boundaries = [0, len(log) // 2, len(log) - 2, len(log)]
    for batch_id, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        store.apply(batch_id, make_edge_log(spark, log[start:end]))
        after = walk_lineages(log[:end])
        assert collect_as_dict(
            store.lineages.changes.batch(batch_id)
        ) == get_changed_lineages(before, after)
        before = after


def test_merges_small_batch_into_large_store(spark, tmp_path, configure):
    tree = [(n, f"n{n}", f"n{(n - 1) // 3}" if n else ROOT) for n in range(20_000)]
    batch = [(20_000, "n900", "n2"), (20_001, "n2702", "gone"), (3, "n50", "late")]
    store = LineageStore(spark, str(tmp_path))
    store.apply(0, make_edge_log(spark, tree))
    configure(SMALL_TABLE_BYTES.name, 10_000)
    store.apply(1, make_edge_log(spark, batch))
    expected = get_changed_lineages(walk_lineages(tree), walk_lineages(tree + batch))
    assert collect_as_dict(store.changes_in(1)) == expected


def test_batch_with_too_many_moves_to_broadcast(
    spark, tmp_path, as_if_large, configure
):
    configure(KEY_FILTER_BYTES.name, 0)
    log = parse_moves("a>R x>R b>a c>b p>q q>p y>x b>x q>m")
    store = LineageStore(spark, str(tmp_path))
    store.apply(0, make_edge_log(spark, log[:-2]))
    store.apply(1, make_edge_log(spark, log[-2:]))
    assert collect_as_dict(store.lineages.read()) == walk_lineages(log)
    assert set(collect_as_dict(store.changes_in(1))) == set("bcpqm")


def test_point_in_time_lineage_under_frequently_moved_high_fanout_parent(spark):
    # Materializing every lineage version would produce 900 million rows.
    ids = spark.range(30_000)
    children = ids.selectExpr(
        "-1 - id AS seq", "'c' || id AS child_id", "'hub' AS parent_id"
    )
    moves = ids.selectExpr(
        "id AS seq", "'hub' AS child_id", "'p' || id % 3 AS parent_id"
    )
    events = ids.selectExpr("'c' || id AS node", "id AS moment")
    enriched_events = with_lineage_at(
        events, "node", "moment", children.union(moves), "seq"
    )
    checks = enriched_events.selectExpr(
        f"lineage = array('{U}', 'p' || moment % 3, 'hub') AS is_right"
    )
    assert collect_sorted_rows(checks.groupBy("is_right").count()) == [(True, 30_000)]


@hypothesis_settings
@given(log=LOGS)
def test_versions_match_full_rebuild_after_every_update(spark, log):
    expected, before = [], {}
    for seq, child, _ in log:
        after = walk_lineages(log[: seq + 1])
        expected += [
            (node, seq, child, lineage)
            for node, lineage in get_changed_lineages(before, after).items()
        ]
        before = after
    assert collect_sorted_rows(
        build_lineage_versions(make_edge_log(spark, log))
    ) == sorted(expected, key=repr)
