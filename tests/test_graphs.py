"""Check cycle detection, cycle-rejecting replay and connected components against brute force."""

import random

import pytest

from kinpath.functions.ids import ROOT
from kinpath.jobs.cycles import replay_refusing_cycles
from kinpath.operators import refusals
from kinpath.operators.components import find_linked_groups
from kinpath.operators.cycles import (
    find_cycle_episodes,
    find_cycle_descendants,
    report_cycles,
)
from kinpath.operators.edges import get_current_nodes
from kinpath.operators.link_cut import ForestNode
from kinpath.operators.refusals import find_refused_updates
from kinpath.operators.strong_groups import find_strongly_connected_components
from kinpath.plans import cycles, trees
from kinpath.plans.changelog_sql import CLEAN_UPDATES
from kinpath.settings import REPLAY_ROWS
from kinpath.sources.catalog import EDGE_LOG
from kinpath.storage.tables import VersionedTable
from tests.support import (
    TABLE_FIXTURES,
    collect_as_dict,
    connect_duckdb,
    make_edge_log,
    find_connected_components,
    replay_rejecting_cycles,
    collect_sorted_rows,
)


def test_repeated_update_is_not_reported_as_closing_the_cycle(spark):
    updates = make_edge_log(spark, "a>R b>a c>b d>b a>c b>a c>c c>b s>s")
    report = report_cycles(get_current_nodes(updates), updates)
    assert collect_sorted_rows(report) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_long_cycle_whose_descendants_have_smaller_ids(spark):
    cycle = [(n, f"ring{n}", f"ring{(n + 1) % 3000}") for n in range(3000)]
    descendants = [
        (3000 + n, f"below{n}", f"below{n - 1}" if n else "ring77") for n in range(700)
    ]
    updates = make_edge_log(spark, cycle + descendants)
    nodes = get_current_nodes(updates)
    assert set(collect_sorted_rows(report_cycles(nodes, updates))) == {
        (f"ring{n}", "ring2999", 3000) for n in range(3000)
    }
    assert set(collect_sorted_rows(find_cycle_descendants(nodes))) == {
        (f"below{n}", "ring77", n + 1, "ring0") for n in range(700)
    }


def test_recurring_cycle_starts_a_new_episode(spark):
    episodes = find_cycle_episodes(make_edge_log(spark, "a>b b>a b>a a>a a>b c>a b>c"))
    assert collect_sorted_rows(episodes) == [
        (1, "b", 2, 3),
        (4, "a", 2, 6),
        (6, "b", 3, None),
    ]


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_refused_updates_match_sequential_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected, _ = replay_rejecting_cycles(
        connect_duckdb(data_dir).sql(CLEAN_UPDATES).fetchall()
    )
    assert (
        collect_sorted_rows(cycles.cycle_refusing_replay(spark, data_dir)) == expected
    )


def test_strict_replay_stores_the_accepted_edges(spark, odd_tables, tmp_path):
    replay_refusing_cycles(spark, EDGE_LOG.path_in(odd_tables), str(tmp_path))
    _, expected = replay_rejecting_cycles(
        connect_duckdb(odd_tables).sql(CLEAN_UPDATES).fetchall()
    )
    assert (
        collect_as_dict(
            VersionedTable(spark, f"{tmp_path}/edges").read(), "child_id", "parent_id"
        )
        == expected
    )


def test_refused_updates_match_sequential_replay_on_large_dense_graph(
    spark, either_size
):
    rng = random.Random(7)
    nodes = [f"n{n}" for n in range(300)]
    random_edges = [
        (rng.choice(nodes), rng.choice([*nodes, ROOT])) for _ in range(70_000)
    ]
    random_edges += [("n0", f"outside{rng.randrange(50)}") for _ in range(35_000)]
    rng.shuffle(random_edges)
    log = [
        (seq, *pair) for seq, pair in enumerate([("p", "q"), ("q", "p"), *random_edges])
    ]
    assert (
        collect_sorted_rows(find_refused_updates(make_edge_log(spark, log + log[:9])))
        == replay_rejecting_cycles(log)[0]
    )


@pytest.fixture
def replayed_groups(monkeypatch) -> list[int]:
    """Record the row count of each group that is replayed in a task."""
    sizes, original_replay = [], refusals._replay

    def replay_spy(moves):
        sizes.extend(size for _, size in moves.groupBy("group_id").count().collect())
        return original_replay(moves)

    monkeypatch.setattr(refusals, "_replay", replay_spy)
    return sizes


def test_large_group_is_replayed_in_bounded_chunks(spark, configure, replayed_groups):
    configure(REPLAY_ROWS.name, 100)
    rng = random.Random(11)
    nodes = ["", *(f"n{n}" for n in range(60))]
    # Skew the updates so that some nodes move often and others have no updates for entire chunks.
    children = nodes + rng.choices(
        nodes, [1 / (n + 2) for n in range(len(nodes))], k=320
    )
    pairs = [
        ("p", "q"),
        ("q", "p"),
        *((child, rng.choice([*nodes, ROOT])) for child in children),
    ]
    log = [(2**62 + seq, *pair) for seq, pair in enumerate(pairs)]
    expected, _ = replay_rejecting_cycles(log)
    assert len(expected) > 20
    assert (
        collect_sorted_rows(find_refused_updates(make_edge_log(spark, log + log[:9])))
        == expected
    )
    assert len(replayed_groups) >= 5 and max(replayed_groups) <= 100 + len(nodes)


def test_refuses_cycle_through_nodes_not_updated_in_chunk(
    spark, configure, either_size
):
    configure(REPLAY_ROWS.name, 4)
    log = make_edge_log(spark, "a>R b>a c>b d>c a>d a>c a>a a>b")
    expected = [(4, "a", "d", ROOT), (5, "a", "c", ROOT), (7, "a", "b", "a")]
    assert collect_sorted_rows(find_refused_updates(log)) == expected


def test_acyclic_chunks_are_accepted_without_replay(spark, configure, replayed_groups):
    configure(REPLAY_ROWS.name, 2)
    assert find_refused_updates(
        make_edge_log(spark, "b>a c>b b>R c>R a>b b>c a>c a>b")
    ).isEmpty()
    assert replayed_groups == []


def test_cycles_linked_one_way_are_separate_strongly_connected_components(spark):
    log = make_edge_log(
        spark, "a>b b>c c>a c>link link>p p>q q>p q>x x>y y>z z>y y>x z>end"
    )
    groups = collect_as_dict(
        find_strongly_connected_components(log.selectExpr("child_id a", "parent_id b")),
        value="group_id",
    )
    members = {
        "".join(sorted(n for n in groups if groups[n] == group_id))
        for group_id in groups.values()
    }
    assert members - {"link"} == {"abc", "pq", "xyz"}


def test_ancestor_checks_scale_to_deep_forest():
    chain = [ForestNode() for _ in range(30_000)]
    for parent, child in zip(chain, chain[1:]):
        child.move_under(parent)
    assert all(
        node.is_below(chain[0]) and not chain[0].is_below(node) for node in chain[1:]
    )
    chain[100].move_under(None)
    assert chain[-1].is_below(chain[100]) and not chain[-1].is_below(chain[99])


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_linked_groups_match_reference_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = find_connected_components(
        connect_duckdb(data_dir).sql(CLEAN_UPDATES).fetchall()
    )
    assert collect_sorted_rows(trees.linked_groups(spark, data_dir)) == expected


def test_linked_groups_of_path_star_and_isolated_nodes(spark, either_size):
    path = [f"p{n}" for n in random.Random(3).sample(range(40), 40)]
    pairs = [
        *zip(path, path[1:]),
        *((f"s{n}", "zz") for n in range(50)),
        ("", ""),
        ("r", ROOT),
    ]
    log = [(seq, *pair) for seq, pair in enumerate(pairs)]
    assert collect_sorted_rows(
        find_linked_groups(make_edge_log(spark, log))
    ) == find_connected_components(log)
