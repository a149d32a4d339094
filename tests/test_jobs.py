"""Tests for the outputs written by the batch jobs."""

from pathlib import Path

import pytest

from kinpath.cli import main
from kinpath.functions.ids import ROOT
from kinpath.jobs import cycles, feeds, lineages, pair_files, records, relations
from kinpath.operators import incremental
from kinpath.operators.lineage import build_lineages
from kinpath.plans import (
    changelog_sql,
    feeds_sql,
    history_sql,
    ingest_sql,
    lineages_sql,
)
from kinpath.sources.catalog import (
    CHILD_FEED,
    EDGE_LOG,
    LINEAGE_FEED,
    PAIR_LINES,
    SOURCE_RECORDS,
)
from kinpath.sources.edge_log import load_updates
from kinpath.state.lineages import LineageStore
from kinpath.storage.files import Folder
from kinpath.storage.tables import VersionedTable
from tests.odd_tables import write_table
from tests.support import (
    collect_as_dict,
    assert_lines_quarantined,
    assert_matches_sql,
    assert_updates_quarantined,
    connect_duckdb,
    parse_moves,
    collect_sorted_rows,
    corrupt_parquet_files,
)


def read_text_lines(spark, path) -> list[str]:
    files = sorted(Path(VersionedTable(spark, str(path)).current_path()).glob("part-*"))
    return [line for file in files for line in file.read_text("utf-8").splitlines()]


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_rebuild_overwrites_table_and_quarantines_invalid_updates(
    spark, sample_tables, odd_tables, tmp_path
):
    for data_dir in (sample_tables, odd_tables):
        main(["rebuild", EDGE_LOG.path_in(data_dir), str(tmp_path)])
    stored = VersionedTable(spark, f"{tmp_path}/lineages").read()
    assert_matches_sql(stored, lineages_sql.LINEAGES, odd_tables)
    assert_updates_quarantined(
        VersionedTable(spark, f"{tmp_path}/rejected").read(), odd_tables
    )


def test_late_rows_for_merged_delivery_are_merged_on_next_run(spark, tmp_path):
    log_dir = tmp_path / "log"
    output = str(tmp_path / "store")
    log_dir.mkdir()
    rows_per_file = [
        [(0, "a", ROOT, None, 1)],
        [(1, "b", "a", None, 1), (2, "c", "b", None, 2)],
        [(3, "d", "c", None, 1), (4, "c", None, None, 0), (5, None, "a", None, 2)],
    ]
    for index, rows in enumerate(rows_per_file):
        write_table(log_dir / f"{index}.parquet", "edge_log", rows)
        main(["merge", str(log_dir), output, "--null-parent", "ignore"])
    stored = collect_as_dict(LineageStore(spark, output).lineages.read())
    assert stored == dict(a=[], b=["a"], c=["a", "b"], d=["a", "b", "c"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/rejected"), "seq", "reason"
    ) == [(5, "null_child")]


def test_merge_reads_only_files_with_pending_rows(spark, tmp_path):
    log_dir = tmp_path / "log"
    output = str(tmp_path / "store")
    (log_dir / "batch_no=1").mkdir(parents=True)
    (log_dir / "batch_no=2").mkdir()
    first_file, second_file, late_file = (
        log_dir / f"batch_no={n}.parquet" for n in ("1/a [1]", "2/b%", "1/late")
    )

    def run_merge(through: int | None) -> dict:
        return collect_as_dict(
            lineages.merge_deliveries(spark, str(log_dir), output, through)
        )

    write_table(first_file, "edge_log", [(0, "a", ROOT)])
    write_table(second_file, "edge_log", [(2, "b", "a")])
    assert run_merge(through=1) == dict(a=[])
    corrupt_parquet_files(first_file)
    assert run_merge(through=2) == dict(b=["a"])
    corrupt_parquet_files(second_file)
    write_table(late_file, "edge_log", [(1, "c", "b")])
    assert run_merge(through=None) == dict(c=["a", "b"])


def test_interrupted_merge_resumes_with_its_original_input(
    spark, tmp_path, monkeypatch
):
    log_dir = tmp_path / "log"
    output = str(tmp_path / "store")
    original_rename = Folder.rename_to
    log_dir.mkdir()

    def fail_on_lineages_rename(folder, target):
        if "/lineages/" in target.path:
            raise OSError("simulated crash")
        original_rename(folder, target)

    write_table(log_dir / "0.parquet", "edge_log", [(0, "b", "a", None, 0)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(Folder, "rename_to", fail_on_lineages_rename)
        lineages.merge_deliveries(spark, str(log_dir), output)
    write_table(log_dir / "1.parquet", "edge_log", [(1, "a", ROOT, None, 0)])
    changes = lineages.merge_deliveries(spark, str(log_dir), output)
    assert collect_sorted_rows(changes, "id", "is_new", "lineage") == [
        ("a", False, []),
        ("b", False, ["a"]),
    ]


def test_import_quarantines_invalid_lines(spark, odd_tables, tmp_path):
    pair_files.import_lines(spark, PAIR_LINES.path_in(odd_tables), str(tmp_path))
    assert_lines_quarantined(
        VersionedTable(spark, f"{tmp_path}/rejected").read(), odd_tables
    )


def test_merge_deliveries_is_idempotent(spark, odd_tables, tmp_path):
    log_path = EDGE_LOG.path_in(odd_tables)
    store = LineageStore(spark, str(tmp_path))
    lineages.merge_deliveries(spark, log_path, str(tmp_path), through=1)
    changes = collect_sorted_rows(
        lineages.merge_deliveries(spark, log_path, str(tmp_path))
    )
    files_before = list_parquet_files(tmp_path)
    assert (
        collect_sorted_rows(lineages.merge_deliveries(spark, log_path, str(tmp_path)))
        == changes
    )
    assert list_parquet_files(tmp_path) == files_before

    store.apply(99, load_updates(spark, odd_tables))
    assert store.changes_in(99).isEmpty() and store.edges.changes.batch(99).isEmpty()
    assert_matches_sql(store.lineages.read(), lineages_sql.LINEAGES, odd_tables)
    edges = store.edges.read().drop("old_parent_id")
    assert_matches_sql(edges, changelog_sql.CURRENT_EDGES, odd_tables)


def test_backfill_rewrites_only_the_requested_partition(spark, odd_tables, tmp_path):
    log_path = EDGE_LOG.path_in(odd_tables)
    lineages.backfill_history(spark, log_path, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    history = lineages.backfill_history(spark, log_path, str(tmp_path), deliveries=[1])
    assert {
        file.parent.name for file in list_parquet_files(tmp_path) - files_before
    } == {"batch_no=1"}
    assert_matches_sql(history, history_sql.LINEAGES_BY_DELIVERY, odd_tables)


def test_backfill_adds_delivery_incrementally_from_stored_state(
    spark, tmp_path, monkeypatch
):
    unrelated_moves = " ".join(f"n{n}>R" for n in range(50))
    deliveries = {0: f"a>R b>a c>b p>q q>p {unrelated_moves}", 2: "b>m", 3: "q>c n1>R"}
    rows = [
        (100 * batch_no + seq, child, parent, None, batch_no)
        for batch_no, moves in deliveries.items()
        for seq, child, parent in parse_moves(moves)
    ]
    log_path = tmp_path / "edge_log.parquet"
    output = f"{tmp_path}/history"
    write_table(log_path, "edge_log", [row for row in rows if row[-1] == 0])
    main(["history", str(log_path), output])

    original_resolve = incremental.resolve_lineages
    recomputed_ids = set()
    monkeypatch.setattr(
        incremental,
        "resolve_lineages",
        lambda links: recomputed_ids.update(collect_as_dict(links))
        or original_resolve(links),
    )
    write_table(log_path, "edge_log", rows)
    main(["history", str(log_path), output, "--deliveries", "3"])
    history = lineages.history_table(spark, output).read()
    assert_matches_sql(history, history_sql.LINEAGES_BY_DELIVERY, str(tmp_path))
    assert recomputed_ids == set("bcmpq")


def test_publish_writes_only_new_records(spark, odd_tables, tmp_path):
    published = relations.Relations(
        spark, relations.RelationPaths.under(f"{tmp_path}/new")
    )
    updates = load_updates(spark, odd_tables)
    published.publish(updates.where(f"seq < {2**33 + 300}"))
    published.publish(updates)
    assert_matches_sql(published.by_node(), lineages_sql.RELATIONS_BY_NODE, odd_tables)
    files_before = list_parquet_files(tmp_path)
    published.publish(updates)
    assert list_parquet_files(tmp_path) == files_before


def test_merge_lines_is_idempotent(spark, odd_tables, tmp_path):
    output = str(tmp_path)
    lines_path = PAIR_LINES.path_in(odd_tables)
    pair_files.store_edges(spark, EDGE_LOG.path_in(odd_tables), output)
    pair_files.merge_lines(spark, lines_path, output)
    assert_lines_quarantined(
        VersionedTable(spark, f"{output}/rejected").read(), odd_tables
    )
    files_before = list_parquet_files(tmp_path / "edges")
    rerun_outcomes = pair_files.merge_lines(spark, lines_path, output)
    assert set(collect_sorted_rows(rerun_outcomes, "outcome")) == {
        ("confirmed",),
        ("untouched",),
    }
    assert list_parquet_files(tmp_path / "edges") == files_before
    expected_sql = f"SELECT child_id, parent_id FROM ({ingest_sql.MERGE_OUTCOMES})"
    assert_matches_sql(
        pair_files.adjacency_table(spark, output).read(), expected_sql, odd_tables
    )


def test_compaction_is_idempotent(spark, odd_tables, tmp_path):
    compacted = records.compact_source(
        spark, SOURCE_RECORDS.path_in(odd_tables), str(tmp_path)
    )
    recompacted = records.compact_source(
        spark, VersionedTable(spark, str(tmp_path)).current_path(), str(tmp_path)
    )
    assert compacted.dtypes == SOURCE_RECORDS.load(spark, odd_tables).dtypes
    assert collect_sorted_rows(recompacted) == collect_sorted_rows(compacted)


def test_text_dumps(spark, odd_tables, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feed_path = LINEAGE_FEED.path_in(odd_tables)
    all_rows = feeds.dump_all(spark, feed_path, f"{tmp_path}/all").collect()
    assert read_text_lines(spark, tmp_path / "all") == [
        row.line for row in sorted(all_rows)
    ]
    latest_rows = feeds.dump_latest(spark, feed_path, str(tmp_path)).collect()
    assert sorted(read_text_lines(spark, tmp_path / "lines")) == sorted(
        row.line for row in latest_rows
    )


def test_each_blocked_parent_gets_a_warning(spark, odd_tables, tmp_path):
    paths = CHILD_FEED.path_in(odd_tables), LINEAGE_FEED.path_in(odd_tables)
    blocked = collect_sorted_rows(
        feeds.validate_parents(spark, *paths, str(tmp_path)).where("blocked"), "id"
    )
    assert (
        blocked
        and collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read(), "id")
        == blocked
    )


def test_repair_feed_applies_corrections_to_replica(spark, odd_tables, tmp_path):
    feeds.repair_feed(spark, LINEAGE_FEED.path_in(odd_tables), str(tmp_path))
    files_before = list_parquet_files(tmp_path / "lineages")
    corrections = feeds.repair_feed(
        spark, LINEAGE_FEED.path_in(odd_tables), str(tmp_path)
    )
    assert list_parquet_files(tmp_path / "lineages") == files_before
    published = connect_duckdb(odd_tables).sql(
        f"SELECT id, lineage FROM ({feeds_sql.LATEST_DUMP})"
    )
    expected = {**dict(published.fetchall()), **collect_as_dict(corrections)}
    assert (
        collect_as_dict(feeds.lineage_replica_table(spark, str(tmp_path)).read())
        == expected
    )
    edges = collect_as_dict(
        VersionedTable(spark, f"{tmp_path}/edges").read(), "child_id", "parent_id"
    )
    for child, parent in edges.items():
        assert expected[child] is None or [ROOT, *expected[child]][-1] == parent


def test_stored_repairs_remove_all_cycles(spark, odd_tables, tmp_path):
    cycles.repair_cycles(spark, EDGE_LOG.path_in(odd_tables), str(tmp_path))
    repair_updates = (
        VersionedTable(spark, str(tmp_path)).read().selectExpr(f"{2**40}L AS seq", "*")
    )
    repaired_log = load_updates(spark, odd_tables).unionByName(
        repair_updates, allowMissingColumns=True
    )
    assert (
        not repair_updates.isEmpty()
        and build_lineages(repaired_log).where("status = 'cycle'").isEmpty()
    )


def test_cli_runs_named_query(spark, odd_tables, tmp_path):
    main(["query", "parent_changes", odd_tables, str(tmp_path)])
    assert_matches_sql(
        VersionedTable(spark, str(tmp_path)).read(),
        changelog_sql.PARENT_CHANGES,
        odd_tables,
    )
