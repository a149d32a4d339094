"""The models outperform simple baselines on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, when

from kinpath.functions.ids import ROOT
from kinpath.functions.times import sent_before
from kinpath.models.orphan_parents import suggest_parents
from kinpath.operators.edges import get_current_nodes
from kinpath.plans import lineages_sql, predictions, predictions_sql
from kinpath.sources.catalog import CATEGORY_DETAILS, EDGE_LOG
from kinpath.sources.edge_log import load_updates
from tests.support import (
    collect_as_dict,
    assert_matches_sql,
    connect_duckdb,
    make_edge_log,
    make_table,
)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_move_risk_outperforms_past_move_count_baseline(spark, larger_tables):
    scored = predictions.move_risk_model(spark, larger_tables).toPandas()
    baseline_auc = roc_auc(scored.past_moves, scored.moved)
    assert roc_auc(scored.risk, scored.moved) > baseline_auc + 0.02


@pytest.mark.parametrize(
    "days, rates",
    [(500, np.linspace(0.06, 0.5)), (4, [0.02, 0.8])],
    ids=["long", "short"],
)
def test_move_risk_matches_baseline_auc_on_long_and_short_logs(
    spark, tmp_path, days, rates
):
    rng = np.random.default_rng(0)
    children = np.repeat(
        np.arange(2000), rng.poisson(rng.choice(rates, 2000) * (days + 5))
    )
    moves = pd.DataFrame(
        {"child": children, "day": rng.uniform(-days, 5, len(children))}
    )
    initial_updates = pd.DataFrame({"child": range(2000), "day": -days})
    log = (
        pd.concat([initial_updates, moves])
        .sort_values("day", ignore_index=True)
        .reset_index()
    )
    spark.createDataFrame(pa.Table.from_pandas(log)).selectExpr(
        "index AS seq",
        "'c' || child AS child_id",
        "'p' || index AS parent_id",
        f"timestamp_seconds({predictions.DEFAULT_CUTOFF.timestamp()} + day * 86400) AS sent_at",
    ).write.parquet(EDGE_LOG.path_in(tmp_path))
    scored = predictions.move_risk_model(spark, str(tmp_path)).toPandas()
    baseline_auc = roc_auc(scored.past_moves, scored.moved)
    assert roc_auc(scored.risk, scored.moved) >= baseline_auc - 0.01 > 0.65


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_move_risk_is_a_probability_for_every_known_child(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = predictions.move_risk_model(spark, data_dir).where("risk BETWEEN 0 AND 1")
    assert_matches_sql(scored.drop("risk"), predictions_sql.MOVE_OUTCOMES, data_dir)


def test_move_risk_has_no_leakage_from_data_after_cutoff(
    spark, sample_tables, tmp_path
):
    log = EDGE_LOG.load(spark, sample_tables)
    masked_parent = when(
        sent_before(predictions.DEFAULT_CUTOFF), log.parent_id
    ).otherwise("elsewhere")
    log.withColumn("parent_id", masked_parent).repartition(3).write.parquet(
        EDGE_LOG.path_in(tmp_path)
    )
    risks = [
        collect_as_dict(
            predictions.move_risk_model(spark, data_dir), "child_id", "risk"
        )
        for data_dir in (sample_tables, str(tmp_path))
    ]
    assert risks[0] == risks[1]


def test_parent_suggestions_outperform_majority_baseline_on_held_out_nodes(
    spark, larger_tables
):
    nodes = get_current_nodes(load_updates(spark, larger_tables))
    is_held_out = expr(
        f"crc32(binary(id)) < pow(2, 32) / 20 AND parent_id NOT IN ('{ROOT}', id)"
    )
    true_parents = collect_as_dict(nodes.where(is_held_out), value="parent_id")
    masked_nodes = nodes.withColumn(
        "parent_id", when(is_held_out, None).otherwise(nodes.parent_id)
    )
    suggestions = suggest_parents(
        masked_nodes, CATEGORY_DETAILS.load(spark, larger_tables)
    ).toPandas()
    held_out = suggestions[suggestions.id.isin(true_parents)]
    is_correct = held_out.suggested_parent_id == held_out.id.map(true_parents)
    assert (
        is_correct.mean()
        > 2 * pd.Series(true_parents).value_counts(normalize=True).max()
    )
    assert roc_auc(held_out.confidence, is_correct) > 0.7


def test_suggests_parent_for_unnamed_orphan_from_child_names(spark):
    children_by_parent = {"hats": "abcdefghij", "boots": "klmnopqrst"}
    moves = "hats>R boots>R lost>lost kid>gone " + " ".join(
        f"{child}>{parent}"
        for parent, children in children_by_parent.items()
        for child in children
    )
    names = [
        (c, f"Style{c} {parent}")
        for parent, children in children_by_parent.items()
        for c in children
    ]
    names += [
        ("hats", "Hats"),
        ("boots", None),
        ("lost", " Red BOOTS!"),
        ("kid", "Tall hats"),
    ]
    details = make_table(spark, names, "category_id STRING, display_name STRING")
    suggestions = suggest_parents(
        get_current_nodes(make_edge_log(spark, moves)), details
    )
    assert collect_as_dict(suggestions, value="suggested_parent_id") == {
        "lost": "boots",
        "gone": "hats",
    }


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_every_orphan_gets_a_rooted_parent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lineages = connect_duckdb(data_dir).sql(lineages_sql.LINEAGES).fetchall()
    suggestions = predictions.orphan_parent_suggestion(spark, data_dir)
    suggested_parents = collect_as_dict(suggestions, value="suggested_parent_id")
    assert suggested_parents.keys() == {
        node for node, lineage, _ in lineages if lineage == ["__undef__"]
    }
    assert set(suggested_parents.values()) <= {
        node for node, _, status in lineages if status == "rooted"
    }
