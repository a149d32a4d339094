"""Rewriting and filtering stored tables avoids unnecessary shuffles and writes."""

import pytest
from pyspark.sql import DataFrameWriter

from kinpath.functions.ids import UNDEFINED
from kinpath.operators import incremental
from kinpath.operators.joins import sifted
from kinpath.settings import KEY_FILTER_BYTES
from kinpath.state import lineages
from kinpath.state.keyed import KeyedTable
from tests.support import (
    collect_as_dict,
    make_edge_log,
    make_table,
    parse_moves,
    collect_sorted_rows,
    walk_lineages,
)


def test_snapshot_uses_single_shuffle(spark, tmp_path, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original_save = DataFrameWriter.saveAsTable
    plans = []
    schema = "key STRING, n INT"

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("a", 0), ("a", 3)], []]
    ):
        table.upsert(batch_id, make_table(spark, rows, schema))
    table.retain(3)
    assert [plan.count("Exchange ") for plan in plans] == [1]
    assert collect_sorted_rows(table.log()) == [("a", 0, 2), ("a", 3, 2), ("b", 1, 0)]


def test_ancestor_index_is_deferred_until_indexing_threshold(
    spark, tmp_path, monkeypatch
):
    store = lineages.LineageStore(spark, str(tmp_path))
    moves = parse_moves("a>R b>a c>b x>R b>x x>a")
    store.apply(0, make_edge_log(spark, moves[:3]))
    store.apply(1, make_edge_log(spark, moves[3:4]))
    store.retain(1)
    store.apply(2, make_edge_log(spark, moves[4:5]))
    assert not (tmp_path / "by_ancestor").exists()

    monkeypatch.setattr(lineages, "_WORTH_INDEXING", 0)
    store.apply(3, make_edge_log(spark, moves[5:]))
    assert f"{tmp_path}/by_ancestor/batch_id=0" in {
        folder.path for folder in store.retain(3)
    }
    assert collect_as_dict(store.lineages.read()) == walk_lineages(moves)


@pytest.mark.parametrize("room, most", [(KEY_FILTER_BYTES.default, 1500), (0, 20_000)])
def test_key_filter_has_no_false_negatives(spark, configure, room, most):
    configure(KEY_FILTER_BYTES.name, room)
    filter_keys = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    result_ids = [
        n for (n,) in sifted(spark.range(20_000), filter_keys, ["id"]).collect()
    ]
    assert (
        set(range(0, 20_000, 20)) <= set(result_ids)
        and len(set(result_ids)) == len(result_ids) <= most
    )


def test_lineage_resolution_skips_no_op_updates_and_unneeded_old_lineages(
    spark, tmp_path, as_if_large, monkeypatch
):
    store = lineages.LineageStore(spark, str(tmp_path))
    resolve_inputs = []
    resolve = incremental.resolve_lineages
    monkeypatch.setattr(
        incremental,
        "resolve_lineages",
        lambda df: resolve_inputs.append(df) or resolve(df),
    )
    moves = parse_moves("a>R b>a c>b x>R p>R q>p n>m  q>p b>gone b>x m>m")
    store.apply(0, make_edge_log(spark, moves[:7]))
    store.apply(1, make_edge_log(spark, moves[7:]))
    changed = {"b": ["x"], "c": ["x", "b"], "gone": [UNDEFINED]}
    assert collect_as_dict(store.lineages.changes.batch(1)) == changed
    possibly_changed = {"m": [UNDEFINED], "n": [UNDEFINED, "m"]}
    assert (
        collect_as_dict(resolve_inputs[0], value="old_lineage")
        == dict.fromkeys([*changed, "x"]) | possibly_changed
    )
