"""Dataset writes are atomic and idempotent, and earlier versions remain readable."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from kinpath.settings import COMPACT_AFTER_BATCHES
from kinpath.state.keyed import KeyedTable
from kinpath.storage.scratch import (
    apply_materialized_steps,
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from kinpath.storage.tables import BatchLog, PartitionedTable, VersionedTable
from tests.support import make_table, collect_sorted_rows

SCHEMA = "key STRING, n INT"


@pytest.fixture
def rows(spark):
    return lambda *values: make_table(spark, list(values), SCHEMA)


def test_failed_write_preserves_previous_version(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1), ("b", 2)))
    with pytest.raises(PySparkException):
        table.replace(rows(("c", 0)).selectExpr("key", "int(1 / n) AS n"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.replace(rows(("c", 3)))) == [("c", 3)]


def test_replace_overwrites_only_selected_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "n")
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    table.replace(rows(("x", 1), ("y", 2)), parts=[2, 3])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("y", 2)]
    table.replace(rows(("z", 9)))
    assert collect_sorted_rows(table.read()) == [("z", 9)]


def test_batch_log_writes_are_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    log.append(4, rows(("a", 1)))
    log.append(4, rows(("b", 2)))
    log.sync(rows(("a", 1), ("c", None)))
    log.sync(rows(("a", 1), ("c", None)))
    assert collect_sorted_rows(log.read()) == [("a", 1, 4), ("c", None, 5)]
    assert log.batch_ids() == [4, 5]


@pytest.mark.parametrize("compact_after", [1, 2, 100])
def test_keyed_table_supports_time_travel(
    spark, tmp_path, rows, configure, compact_after
):
    configure(COMPACT_AFTER_BATCHES.name, compact_after)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, rows(("a", 1), ("a", 2), ("b", 1)))
    table.upsert(1, rows(("a", 3)))
    table.upsert(5, rows(("c", 1), ("b", 2)))
    table.upsert(6, rows(("c", None)))
    assert collect_sorted_rows(table.read(before=0)) == []
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1), ("a", 2), ("b", 1)]
    assert collect_sorted_rows(table.read(before=6)) == [("a", 3), ("b", 2), ("c", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("c", None)]
    assert collect_sorted_rows(
        table.lookup(rows(("b", 0)).select("key"), before=5)
    ) == [("b", 1)]
    with pytest.raises(ValueError, match="too late"):
        table.upsert(3, rows(("a", 9)))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_steps_retain_only_input_and_final_result(rows):
    files = []

    def record_input_file(df):
        files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    def double_values(df):
        return record_input_file(
            materialize(record_input_file(df).selectExpr("key", "2 * n AS n"))
        )

    result = apply_materialized_steps(materialize(rows(("a", 1))), [double_values] * 3)
    assert collect_sorted_rows(result) == [("a", 8)]
    assert [file.exists() for file in files] == [True] + [False] * 5
