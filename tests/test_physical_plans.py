"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from kinpath.plans import catalog, changelog


@pytest.fixture
def plan_of(spark, sample_tables, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(query) -> str:
        result = query(spark, sample_tables)
        capsys.readouterr()
        result.explain()
        return capsys.readouterr().out

    return explain


def test_validation_filters_and_projection_are_pushed_down(plan_of):
    plan = plan_of(changelog.current_edges)
    assert re.search(r"PushedFilters: \[.*Not\(In\(child_id", plan)
    assert "ReadSchema: struct<seq:bigint,child_id:string,parent_id:string>" in plan
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "query",
    [
        changelog.child_transitions,
        changelog.parent_intervals,
        changelog.flapping_children,
    ],
)
def test_chained_windows_share_one_shuffle_and_one_sort(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_most_viewed_descendants_applies_group_limit_before_shuffle(plan_of):
    plan = plan_of(catalog.most_viewed_descendants)
    assert re.search(
        r"Exchange hashpartitioning\(ancestor_id.*\n.*WindowGroupLimit.*Partial", plan
    )
