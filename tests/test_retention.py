"""Retention preserves the data readers need, and folders listed as removable are never read."""

import random
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kinpath.cli import main
from kinpath.jobs.relations import RelationPaths, Relations
from kinpath.jobs.retention import apply_job_retention, retain_store, schedule_retention
from kinpath.operators.edges import get_current_nodes
from kinpath.operators.lineage import with_ancestors
from kinpath.plans import lineages_sql, streams_sql
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import load_updates
from kinpath.sources.records import edge_log_to_records
from kinpath.state.compacted import CompactedLog
from kinpath.state.keyed import KeyedTable
from kinpath.storage import tables
from kinpath.storage.files import Folder
from kinpath.storage.retention import ReaderOffsets
from kinpath.storage.tables import BatchLog, VersionedTable
from kinpath.streaming.alerts import CycleMonitor, MissingParentMonitor
from kinpath.streaming.eager import EagerLineagePublisher
from kinpath.streaming.followers import (
    AncestorIndexer,
    ChildSetLineageJoiner,
    ViewRollup,
)
from kinpath.streaming.lineages import DeliveredLineageService, EdgeMirror
from kinpath.streaming.parent_changes import ParentChangeTracker
from tests.odd_tables import Source, delivery, make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    make_table,
    parse_moves,
    collect_sorted_rows,
    corrupt_parquet_files,
)

SCHEMA = "key STRING, seq BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *values: make_table(spark, list(values), SCHEMA)


def names(removable, root: Path) -> set[str]:
    return {str(Path(folder.path).relative_to(root)) for folder in removable}


def remove(removable) -> None:
    for folder in removable:
        shutil.rmtree(folder.path)


def records(moves: str) -> list[tuple]:
    return [
        (seq, child.encode(), parent.encode(), None)
        for seq, child, parent in parse_moves(moves)
    ]


@pytest.fixture
def run_retained(tmp_path):
    """Run a job on two shuffled halves, then replay the first, deleting expired data after each."""

    def run(make_job, **sources: Source):
        removed = []
        for half in (0, 1, 0):
            for table, source in sources.items():
                input_rows = make_edge_case_rows()[table]
                source.receive(
                    random.Random(2).sample(input_rows, len(input_rows))[half::2]
                )
            make_job().drain()
            removed = apply_job_retention(
                make_job(), f"{tmp_path}/list", needed_from=99
            ).collect()
            remove(removed)
        assert {"changes", "snapshot"} <= {folder.kind for folder in removed}
        assert not list(tmp_path.glob("out/**/changes/batch_id=[01]"))
        return make_job()

    return run


def test_ancestor_index_survives_batch_expiry(
    spark, tmp_path, odd_tables, run_retained
):
    feed = Source(tmp_path, "lineage_feed")
    make_job = partial(AncestorIndexer, spark, feed.path, f"{tmp_path}/out")
    index = run_retained(make_job, lineage_feed=feed).index()
    assert_matches_sql(index, streams_sql.ANCESTOR_INDEX, odd_tables)


def test_join_matches_survive_batch_expiry(spark, tmp_path, odd_tables, run_retained):
    feeds = {table: Source(tmp_path, table) for table in ("child_feed", "lineage_feed")}
    paths = (feed.path for feed in feeds.values())
    joiner = run_retained(
        partial(ChildSetLineageJoiner, spark, *paths, f"{tmp_path}/out"), **feeds
    )
    assert_matches_sql(
        joiner.matches.read(), streams_sql.SET_LINEAGE_MATCHES, odd_tables
    )


def test_replayed_views_are_deduplicated_after_expiry(
    spark, tmp_path, odd_tables, run_retained
):
    nodes = with_ancestors(get_current_nodes(load_updates(spark, odd_tables)))
    hierarchy = KeyedTable(spark, f"{tmp_path}/hierarchy", nodes.schema, ["id"])
    hierarchy.sync(nodes)
    views = Source(tmp_path, "category_views")
    make_job = partial(ViewRollup, spark, views.path, f"{tmp_path}/out", hierarchy)
    totals = run_retained(make_job, category_views=views).totals.read()
    assert_matches_sql(totals, streams_sql.DAILY_VIEW_TOTALS, odd_tables)


def test_cycle_exit_is_reported_after_entry_delivery_expires(spark, tmp_path):
    source = Source(tmp_path, "edge_log")
    monitor = CycleMonitor(spark, source.path, f"{tmp_path}/out")
    updates = [
        (*move, None, n)
        for move, n in zip(parse_moves("a>b b>a c>R a>R"), (0, 0, 1, 2))
    ]
    source.receive(updates[:-1])
    monitor.drain()
    remove(apply_job_retention(monitor, f"{tmp_path}/list", needed_from=99).collect())
    assert not list(tmp_path.glob("out/*/changes/batch_id=0"))
    source.receive(updates[-1:])
    monitor.drain()
    expected = [
        (n, node, alert) for n, alert in [(0, "entered"), (2, "left")] for node in "ab"
    ]
    assert collect_sorted_rows(monitor.alerts()) == expected


def test_eager_publisher_retains_all_waves_of_latest_batch(spark, tmp_path):
    source = Source(tmp_path, "source_records")
    moves = records("a>R x>R b>a c>b b>x")
    publisher = EagerLineagePublisher(spark, source.path, f"{tmp_path}/out")
    for batch in (moves[:-1], moves[-1:]):
        source.receive(batch)
        publisher.drain()
    waves = collect_sorted_rows(publisher.published().where("batch_id = 1"))
    remove(apply_job_retention(publisher, f"{tmp_path}/list", needed_from=99).collect())
    assert not list(tmp_path.glob("out/*/changes/batch_id=0"))

    publisher.process(spark.read.parquet(f"{source.path}/1.parquet"), 1)
    assert collect_sorted_rows(publisher.published().where("batch_id = 1")) == waves
    final = collect_sorted_rows(
        publisher.published().where("is_final"), "id", "lineage"
    )
    assert {node: list(path) for node, path in final} == dict(
        a=[], x=[], b=["x"], c=["x", "b"]
    )


def test_scheduled_retention_runs_at_configured_interval(spark, tmp_path):
    source = Source(tmp_path, "source_records")
    batch_counts = []
    mirror = EdgeMirror(spark, source.path, f"{tmp_path}/out")
    schedule_retention(mirror, f"{tmp_path}/list", keep=2, every=3)
    for record in records("a>p b>q b>r c>s"):
        source.receive([record])
        mirror.drain()
        batch_counts.append(len(list(mirror.edges.changes.newest_ids())))
    assert batch_counts == [1, 2, 3, 2]
    remove(VersionedTable(spark, f"{tmp_path}/list").read().collect())
    edges = collect_sorted_rows(mirror.edges.read(), "child_id", "parent_id")
    assert edges == [("a", "p"), ("b", "r"), ("c", "s")]


def test_scheduled_retention_preserves_deliveries_needed_for_retry(spark, tmp_path):
    source = Source(tmp_path, "edge_log")
    make_job = partial(MissingParentMonitor, spark, source.path, f"{tmp_path}/out")
    first, *remaining = [
        (*move, None, n) for n, move in enumerate(parse_moves("a>p b>q p>R"))
    ]
    source.receive([first])
    make_job().drain()

    monitor = make_job()
    schedule_retention(monitor, f"{tmp_path}/list", keep=1, every=1)
    retention_hook = monitor.after_batch

    def retain_and_crash(processed):
        retention_hook(processed)
        raise OSError("simulated crash")

    monitor.after_batch = retain_and_crash
    source.receive(remaining)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        monitor.drain()
    remove(VersionedTable(spark, f"{tmp_path}/list").read().collect())
    make_job().drain()
    assert list(make_job().deliveries()) == [2, 1] and make_job().late.read().isEmpty()
    assert collect_sorted_rows(make_job().alerts.read()) == [
        ("p", 0, 2),
        ("q", 1, None),
    ]


def test_lineage_service_resumes_after_removable_folders_are_deleted(
    spark, tmp_path, odd_tables
):
    source = Source(tmp_path, "edge_log")
    store_path = f"{tmp_path}/store"
    kinds = set()

    def make_job() -> DeliveredLineageService:
        records = edge_log_to_records(EDGE_LOG.stream(spark, source.path))
        return DeliveredLineageService(
            spark, records, store_path, warn_of_cycles=False, log_source=True
        )

    for batch_no in (0, 1, 4):
        source.receive(delivery(batch_no) + delivery(0)[:1])
        make_job().drain()
        removable = retain_store(
            spark, store_path, f"{tmp_path}/list", needed_from=1
        ).collect()
        kinds |= {folder.kind for folder in removable}
        remove(removable)
    columns = "topic", "id", "int(batch_id) AS batch_no", "seq", "lineage"
    retained = make_job().records().selectExpr(*columns)
    assert_matches_sql(retained, streams_sql.RETAINED_RECORDS, odd_tables)
    assert collect_sorted_rows(make_job().late.read(), "reason") == [
        ("delivery_expired",)
    ]

    def collect_current_state() -> list[list[tuple]]:
        job = make_job()
        return [
            collect_sorted_rows(t.read())
            for t in (job.store.edges, job.store.lineages, job.child_sets)
        ]

    state_before = collect_current_state()
    removable = retain_store(
        spark, store_path, f"{tmp_path}/list", needed_from=99
    ).collect()
    remove(removable)
    assert collect_current_state() == state_before
    assert kinds | {folder.kind for folder in removable} == {
        "changes",
        "snapshot",
        "bookkeeping",
    }
    assert_matches_sql(
        make_job().store.lineages.read(), lineages_sql.LINEAGES, odd_tables
    )


def test_parent_change_tracker_retains_data_missing_from_state_store(spark, tmp_path):
    source = Source(tmp_path, "edge_log")
    store_path = f"{tmp_path}/store"
    tracker = ParentChangeTracker(spark, source.path, store_path)
    for batch in [{0: "a", 1: "b", 2: "c"}, {3: "a"}, {4: "d"}, {5: "b"}]:
        source.receive([(n, child, f"p{n}", None, n) for n, child in batch.items()])
        tracker.drain()
        remove(
            retain_store(
                spark, store_path, f"{tmp_path}/list", needed_from=99
            ).collect()
        )
    changes = collect_sorted_rows(
        tracker.transitions.parent_changes.read(), "child_id", "old_parent_id"
    )
    assert changes == [("a", "p0"), ("b", "p1"), ("b", None), ("c", None), ("d", None)]
    assert not (tmp_path / "store/taken/batch_id=0").exists()


def test_published_batches_expire_as_slowest_reader_advances(
    spark, tmp_path, odd_tables
):
    folder = tmp_path / "published"
    updates = load_updates(spark, odd_tables)
    relations = Relations(spark, RelationPaths.under(str(folder)))
    relations.publish(updates.where(f"seq < {2**33 + 300}"))
    relations.publish(updates)
    rows_before = collect_sorted_rows(relations.by_node().drop("transition_count"))

    def run_retention() -> list:
        main(["retain-published", str(folder), f"{tmp_path}/list"])
        return VersionedTable(spark, f"{tmp_path}/list").read().collect()

    with pytest.raises(ValueError, match="no readers"):
        run_retention()
    main(["advance", str(folder), "search", "1"])
    main(["advance", str(folder), "slow-report", "0"])
    assert run_retention() == []
    ReaderOffsets(spark, str(folder)).retire("slow-report")
    removable = run_retention()
    assert names(removable, folder) == {
        "_readers/reader=slow-report/needs=0",
        "child_transitions/batch_id=0",
        *(
            f"{n}/changes/batch_id=0"
            for n in ("edges", "parent_changes", "child_sets", "lineages")
        ),
    }

    corrupt_parquet_files(*(Path(entry.path) for entry in removable))
    files = set(folder.rglob("*.parquet"))
    relations.publish(updates)
    assert set(folder.rglob("*.parquet")) == files
    assert (
        collect_sorted_rows(relations.by_node().drop("transition_count")) == rows_before
    )


def test_retention_is_crash_safe_and_idempotent(spark, tmp_path, rows, monkeypatch):
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"])
    log = CompactedLog(spark, f"{tmp_path}/log", SCHEMA, "key")
    batches = [rows(("a", 5), ("b", None)), rows(("a", 2)), rows(("a", 9))]
    for batch_id, batch in enumerate(batches):
        table.upsert(batch_id, batch)
        log.append(batch_id, batch)
    all_rows = collect_sorted_rows(log.read())
    original_create = Folder.create

    def crash_on_retention_marker(folder):
        if "_kept" in folder.path:
            raise OSError("simulated crash")
        return original_create(folder)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create", crash_on_retention_marker)
        for dataset in (table, log):
            with pytest.raises(OSError, match="simulated"):
                dataset.retain(2)
    assert (
        collect_sorted_rows(table.log()) == collect_sorted_rows(log.read()) == all_rows
    )

    removable = table.retain(2) + log.retain(2)
    corrupt_parquet_files(*(Path(folder.path) for folder in removable))
    assert table.retain(0) + log.retain(2) == removable
    assert collect_sorted_rows(table.log()) == [
        ("a", 2, 1),
        ("a", 9, 2),
        ("b", None, 0),
    ]
    assert collect_sorted_rows(log.read()) == [("a", 5, 0), ("a", 9, 2), ("b", None, 0)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 2), ("b", None)]
    with pytest.raises(ValueError, match="not been retained"):
        table.read(before=1)


def test_log_retention_expires_index_pages_and_failed_writes(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "_PAGE_BATCHES", 2)
    folder, batch = tmp_path / "log", rows(("a", 1))
    for batch_id in range(7):
        BatchLog(spark, str(folder), SCHEMA).append(batch_id, batch)
    (folder / f"_pending-{'0' * 32}").mkdir()
    removable = BatchLog(spark, str(folder), SCHEMA).retain(5)
    bookkeeping = {"_index/page=0", "_index/page=1", f"_pending-{'0' * 32}"}
    assert names(removable, folder) == {f"batch_id={n}" for n in range(5)} | bookkeeping

    corrupt_parquet_files(*(Path(entry.path) for entry in removable))
    writer = (
        BatchLog(spark, str(folder), SCHEMA)
        .follow()
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/copy").count() == 2

    remove(removable)
    log = BatchLog(spark, str(folder), SCHEMA)
    log.append(7, batch)
    assert list(log.newest_ids()) == [7, 6, 5]
    with pytest.raises(ValueError, match="too late"):
        log.append(2, batch)


def test_compaction_rejects_schema_mismatch(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(2):
        table.upsert(batch_id, rows(("a", batch_id)))
    with pytest.raises(ValueError, match="another kind"):
        KeyedTable(spark, str(tmp_path), "key STRING", ["key"]).retain(1)
