"""Parent changes, child transitions, child sets and single-step lineage propagation."""

from kinpath.functions.ids import ROOT
from kinpath.operators.child_sets import child_sets
from kinpath.operators.propagation import propagate_lineages, guard_cycles
from kinpath.operators.transitions import child_transitions, parent_changes
from tests.support import (
    collect_as_dict,
    make_edge_log,
    make_table,
    collect_sorted_rows,
)


def make_transition_feed(spark, moves):
    transitions = child_transitions(parent_changes(make_edge_log(spark, moves)))
    return transitions.withColumnRenamed("seq", "record_offset")


def test_parent_changes_exclude_no_op_updates(spark):
    changes = parent_changes(make_edge_log(spark, "b>a b>a b>b b>a b>x b>a"))
    assert collect_sorted_rows(changes) == [
        (0, "b", None, "a"),
        (4, "b", "a", "x"),
        (5, "b", "x", "a"),
    ]


def test_reparenting_emits_removal_and_addition(spark):
    assert collect_sorted_rows(make_transition_feed(spark, "b>a b>x")) == [
        (0, "a", "b", True),
        (1, "a", "b", False),
        (1, "x", "b", True),
    ]


def test_child_sets_retain_empty_sets_and_ignore_self_loops(spark):
    sets = child_sets(make_transition_feed(spark, "a>R x>R b>a c>b b>x c>c"))
    assert set(collect_sorted_rows(sets)) == {
        (ROOT, "a", 2),
        (ROOT, "x", 2),
        ("a", None, 0),
        ("b", "c", 1),
        ("x", "b", 1),
    }


def test_parent_in_its_own_lineage_blocks_propagation(spark):
    feed = make_transition_feed(spark, "b>a c>b d>b a>c")
    published = [("a", ["a", "b", "c"]), ("b", ["a"]), ("c", ["a", "b"])]
    lineages = make_table(spark, published, "id STRING, lineage ARRAY<STRING>")
    assert collect_as_dict(guard_cycles(feed, lineages), value="blocked") == dict(
        a=True, b=False, c=False
    )
    assert collect_sorted_rows(propagate_lineages(feed, lineages)) == [
        ("a", "c", ["a", "b", "c"], False),
        ("c", "b", ["a", "b"], False),
        ("d", "b", ["a", "b"], True),
    ]
