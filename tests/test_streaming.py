"""Streaming jobs handle out-of-order input, crashes and replays."""

import random
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException

from kinpath.cli import main
from kinpath.operators.edges import get_current_nodes
from kinpath.operators.lineage import with_ancestors
from kinpath.plans import feeds_sql, ingest_sql, streams, streams_sql
from kinpath.plans.common_sql import RECORDS
from kinpath.sources.edge_log import load_updates
from kinpath.sources.kafka import (
    MAX_PARTITIONS,
    lineage_feed_from_topic,
    lineages_from_topic,
)
from kinpath.state.keyed import KeyedTable
from kinpath.storage.files import Folder
from kinpath.streaming.alerts import CycleMonitor, MissingParentMonitor
from kinpath.streaming.application import PairApplication
from kinpath.streaming.eager import EagerLineagePublisher
from kinpath.streaming.followers import (
    AncestorIndexer,
    ChildSetMaintainer,
    LineageConsumer,
    ChildSetLineageJoiner,
    ViewRollup,
)
from kinpath.streaming.lineages import EdgeMirror, LineagePublisher, LineageService
from kinpath.streaming.parent_changes import ParentChangeTracker
from kinpath.streaming.sinks import FolderSink, Topics
from tests.odd_tables import Source, delivery, make_edge_case_rows
from tests.support import (
    collect_as_dict,
    assert_lines_quarantined,
    assert_matches_sql,
    assert_updates_quarantined,
    make_table,
    parse_moves,
    collect_sorted_rows,
)

ROWS = make_edge_case_rows()


def make_shuffled_batches(table: str, num_batches: int = 3) -> list[list[tuple]]:
    rows = random.Random(11).sample(ROWS[table], len(ROWS[table]))
    return [rows[batch_index::num_batches] for batch_index in range(num_batches)]


@pytest.fixture
def drain_with_crashes(monkeypatch):
    """Drain a job, injecting a crash before each write is committed and restarting each time."""

    def drain(make_job):
        original_rename = Folder.rename_to
        attempted_paths = set()

        def rename_on_second_attempt(folder, target):
            if target.path not in attempted_paths:
                attempted_paths.add(target.path)
                raise OSError("simulated crash")
            original_rename(folder, target)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "rename_to", rename_on_second_attempt)
            while True:
                try:
                    make_job().drain()
                    break
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)
        assert attempted_paths

    return drain


@pytest.fixture
def run_scrambled(spark, tmp_path, drain_with_crashes):
    """Run a job on a table split into three shuffled batches, injecting crashes in the second."""

    def run(job_class, table, *args):
        source = Source(tmp_path, table)

        def make_job():
            return job_class(spark, source.path, f"{tmp_path}/out", *args)

        for batch_index, batch in enumerate(make_shuffled_batches(table)):
            source.receive(batch)
            if batch_index == 1:
                drain_with_crashes(make_job)
            else:
                make_job().drain()
        return make_job()

    return run


def test_lineage_service(run_scrambled, odd_tables):
    service = run_scrambled(LineageService, "source_records")
    assert_matches_sql(
        service.store.lineages.read(), streams_sql.RECORD_LINEAGES, odd_tables
    )
    rejected_sql = f"SELECT record_offset, reason FROM ({ingest_sql.REJECTED_RECORDS})"
    quarantined = service.rejected.read().select("record_offset", "reason")
    assert_matches_sql(quarantined, rejected_sql, odd_tables)
    latest_parents_sql = f"""WITH {RECORDS} SELECT arg_max(parent_id, seq) AS parent_id, child_id
                      FROM updates WHERE child_id != parent_id GROUP BY child_id"""
    members = service.child_sets.read().select("parent_id", "child_id").dropna()
    assert_matches_sql(members, latest_parents_sql, odd_tables)


def test_edge_mirror(run_scrambled, odd_tables):
    edges = run_scrambled(EdgeMirror, "source_records").edges.read()
    edges = edges.selectExpr("child_id", "parent_id", "seq AS record_offset")
    assert_matches_sql(edges, streams_sql.RECORD_EDGES, odd_tables)


def test_pair_application(spark, run_scrambled, odd_tables, tmp_path):
    application = run_scrambled(PairApplication, "pair_lines")
    assert_matches_sql(application.dump(), streams_sql.PAIR_DUMP, odd_tables)
    assert_lines_quarantined(application.intake.rejected.read(), odd_tables)
    published = application.maintenance.store.lineages.changes.read()
    delivered = spark.read.parquet(f"{tmp_path}/out/delivered")
    assert collect_sorted_rows(delivered, "id", "lineage") == collect_sorted_rows(
        published, "id", "lineage"
    )


def test_pair_application_runs_until_stopped(spark, tmp_path):
    source = Source(tmp_path, "pair_lines")
    application = PairApplication(spark, source.path, f"{tmp_path}/out")
    with application.running("200 milliseconds") as queries:
        source.receive([(1, "b a a __root__")])
        deadline = time.monotonic() + 120
        while not any(progress.numInputRows for progress in queries[-1].recentProgress):
            assert time.monotonic() < deadline
            time.sleep(0.2)
    assert not any(query.isActive for query in queries)
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/out/delivered"), value="line"
    ) == {
        "a": "ID a has parents []",
        "b": "ID b has parents [a]",
    }


def test_lineage_consumer(run_scrambled, odd_tables):
    delivered = (
        run_scrambled(LineageConsumer, "lineage_feed").delivered.read().drop("batch_id")
    )
    assert_matches_sql(delivered, streams_sql.DELIVERED_VERSIONS, odd_tables)


def test_ancestor_indexer(run_scrambled, odd_tables):
    indexer = run_scrambled(AncestorIndexer, "lineage_feed")
    assert_matches_sql(indexer.index(), streams_sql.ANCESTOR_INDEX, odd_tables)


def test_child_set_maintainer_publishes_final_state_of_each_set(
    run_scrambled, odd_tables
):
    maintainer = run_scrambled(ChildSetMaintainer, "child_feed")
    assert_matches_sql(maintainer.sets.read(), feeds_sql.CHILD_SETS, odd_tables)
    published = maintainer.published.read().selectExpr(
        "*", "batch_id = max(batch_id) OVER (PARTITION BY parent_id) AS is_last"
    )
    latest_sets = published.where("is_last").drop("batch_id", "is_last", "part")
    assert_matches_sql(latest_sets, feeds_sql.CHILD_SETS, odd_tables)


def test_view_rollup(spark, run_scrambled, odd_tables, tmp_path, either_size):
    nodes = with_ancestors(get_current_nodes(load_updates(spark, odd_tables)))
    hierarchy = KeyedTable(spark, f"{tmp_path}/hierarchy", nodes.schema, ["id"])
    hierarchy.sync(nodes)
    rollup = run_scrambled(ViewRollup, "category_views", hierarchy)
    assert_matches_sql(rollup.totals.read(), streams_sql.DAILY_VIEW_TOTALS, odd_tables)


def test_joiner_with_one_side_changing_at_a_time(
    spark, tmp_path, odd_tables, drain_with_crashes
):
    sources = {
        table: Source(tmp_path, table) for table in ("child_feed", "lineage_feed")
    }

    def make_job():
        return ChildSetLineageJoiner(
            spark, *(s.path for s in sources.values()), f"{tmp_path}/out"
        )

    for table, batch_index in [
        ("child_feed", 0),
        ("lineage_feed", 0),
        ("lineage_feed", 1),
    ]:
        sources[table].receive(make_shuffled_batches(table, 2)[batch_index])
        make_job().drain()
    sources["child_feed"].receive(make_shuffled_batches("child_feed", 2)[1])
    drain_with_crashes(make_job)
    assert_matches_sql(
        make_job().matches.read(), streams_sql.SET_LINEAGE_MATCHES, odd_tables
    )


@pytest.mark.parametrize(
    "job_class, result, sql",
    [
        (LineagePublisher, LineagePublisher.published, streams_sql.LINEAGE_LOG),
        (CycleMonitor, CycleMonitor.alerts, streams_sql.CYCLE_ALERTS),
        (
            MissingParentMonitor,
            lambda job: job.alerts.read(),
            streams_sql.MISSING_PARENT_ALERTS,
        ),
        (
            ParentChangeTracker,
            lambda job: job.transitions.parent_changes.read().drop("batch_id"),
            streams_sql.IN_ORDER_PARENT_CHANGES,
        ),
    ],
    ids=["lineages", "cycles", "missing parents", "parent changes"],
)
def test_handles_combined_and_duplicate_deliveries(
    spark, tmp_path, odd_tables, drain_with_crashes, job_class, result, sql
):
    source = Source(tmp_path, "edge_log")

    def make_job():
        return job_class(spark, source.path, f"{tmp_path}/out")

    source.receive(delivery(0) + delivery(1))
    make_job().drain()
    source.receive(delivery(4) + delivery(1))
    drain_with_crashes(make_job)
    assert_matches_sql(result(make_job()), sql, odd_tables)
    assert make_job().late.read().isEmpty()
    if job_class is LineagePublisher:
        assert_updates_quarantined(make_job().rejected.read(), odd_tables)


def test_ignores_duplicates_and_quarantines_late_rows(spark, tmp_path):
    source = Source(tmp_path, "edge_log")
    tracker = ParentChangeTracker(spark, source.path, f"{tmp_path}/out")
    for batch in [{1: 1, 3: 1}, {1: 1, 2: 1, 3: 1}, {3: 1, 4: 3}, {5: 2, 6: 1}]:
        source.receive(
            [(seq, f"c{seq}", "p", None, batch_no) for seq, batch_no in batch.items()]
        )
        tracker.drain()
    assert collect_sorted_rows(tracker.transitions.parent_changes.read(), "seq") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_as_dict(tracker.late.read(), "seq", "reason") == {
        2: "delivery_already_applied",
        5: "later_delivery_applied",
        6: "delivery_already_applied",
    }


@pytest.mark.parametrize("lanes, bitmaps", [(1, 3), (MAX_PARTITIONS, 2)])
def test_consumer_delivers_all_records_across_topic_partitions(
    spark, tmp_path, lanes, bitmaps
):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    for partition in range(2):
        rows = [
            (b"a", b'{"lineage": []}', partition, offset, None) for offset in range(3)
        ]
        make_table(spark, rows, schema).write.parquet(
            f"{tmp_path}/topic", mode="append"
        )
        feed = lineage_feed_from_topic(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/topic")
        )
        consumer = LineageConsumer(spark, feed, f"{tmp_path}/out", lanes)
        consumer.drain()
    assert (
        consumer.delivered.read().count() == 6
        and consumer.seen.read().count() == bitmaps
    )


def test_consumer_stores_one_bitmap_per_offset_range(spark, tmp_path):
    consumer = LineageConsumer(spark, str(tmp_path), str(tmp_path))
    bounds = [-(2**63), 2**63 - 1]
    batches = [
        [*range(-40_000, 40_000, 7), *bounds],
        [*range(-9, 9), 32_767, 32_768, *bounds],
        [-1],
    ]
    seen = set()
    for batch_id, offsets in enumerate(batches):
        rows = [(offset, "a", []) for offset in offsets]
        feed = make_table(
            spark, rows, "record_offset BIGINT, id STRING, lineage ARRAY<STRING>"
        )
        consumer.process(feed, batch_id)
        assert (
            set(collect_as_dict(consumer.delivered.batch(batch_id), "record_offset"))
            == set(offsets) - seen
        )
        seen.update(offsets)
    assert (
        consumer.seen.read().count() == 6 and consumer.seen.changes.batch(2).isEmpty()
    )


def test_null_lineage_overwrites_previous_match(spark, tmp_path):
    children = Source(tmp_path, "child_feed")
    lineages = Source(tmp_path, "lineage_feed")
    joiner = ChildSetLineageJoiner(
        spark, children.path, lineages.path, f"{tmp_path}/out"
    )
    children.receive([(0, "a", "b", True)])
    for offset, lineage in enumerate([["top"], None]):
        lineages.receive([(offset, "a", lineage, None)])
        joiner.drain()
    assert collect_sorted_rows(joiner.matches.read()) == [("a", None, 1, 1)]


def test_warnings_and_topics_survive_crashes(spark, tmp_path, drain_with_crashes):
    source = Source(tmp_path, "source_records")
    sink = FolderSink(spark, f"{tmp_path}/topics")
    moves = parse_moves("a>R b>a c>b d>c p>q q>p x>y  a>c c>b y>x y>R q>p b>null")
    records = [
        (seq, child.encode(), parent and parent.encode(), None)
        for seq, child, parent in moves
    ]

    def make_job():
        options = {
            "sink": sink,
            "topics": Topics(lineages="paths"),
            "null_parent": "ignore",
        }
        return LineageService(spark, source.path, f"{tmp_path}/out", **options)

    source.receive(records[:7])
    make_job().drain()
    source.receive(records[7:])
    drain_with_crashes(make_job)
    assert collect_sorted_rows(make_job().warnings.read()) == [
        ("a", 7, ["a", "b", "c"], 4, 1),
        ("q", 5, ["q", "p"], 2, 0),
    ]
    published = collect_as_dict(lineages_from_topic(sink.read("paths")))
    assert published == {**dict.fromkeys("abcdpq"), "x": ["y"], "y": []}
    assert sink.read(Topics().transitions).count() == 12


def test_streaming_job_runs_from_cli(spark, tmp_path, odd_tables):
    source = Source(tmp_path, "source_records")
    for batch in make_shuffled_batches("source_records"):
        source.receive(batch)
        main(["mirror-edges", source.path, f"{tmp_path}/out"])
    edges = EdgeMirror(spark, source.path, f"{tmp_path}/out").edges.read()
    edges = edges.selectExpr("child_id", "parent_id", "seq AS record_offset")
    assert_matches_sql(edges, streams_sql.RECORD_EDGES, odd_tables)


def test_resume_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    source = Source(tmp_path, "source_records")
    source.receive(ROWS["source_records"])
    EdgeMirror(spark, source.path, f"{tmp_path}/out").drain()
    shutil.copytree(tmp_path / "out" / "edges", tmp_path / "copy" / "edges")
    with pytest.raises(FileExistsError, match="checkpoint"):
        EdgeMirror(spark, source.path, f"{tmp_path}/copy").drain()


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_eager_versions_converge_to_resolved_lineages(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    versions = streams.stream_lineage_eager(spark, data_dir)
    final = versions.where("is_final").select("id", "lineage", "status")
    assert_matches_sql(final, streams_sql.RECORD_LINEAGES, data_dir)


def test_eager_publisher_propagates_by_level_and_resends_siblings(
    spark, tmp_path, drain_with_crashes
):
    source = Source(tmp_path, "source_records")
    moves = parse_moves("a>R x>R b>a s>a c>b p>q q>p b>x x>m")
    records = [
        (seq, child.encode(), parent.encode(), None) for seq, child, parent in moves
    ]

    def make_job():
        return EagerLineagePublisher(spark, source.path, f"{tmp_path}/out")

    source.receive(records[:-2])
    make_job().drain()
    source.receive(records[-2:])
    drain_with_crashes(make_job)
    published = make_job().published()
    assert set(
        collect_sorted_rows(published.where("status = 'cycle' AND is_final"), "id")
    ) == {("p",), ("q",)}
    assert collect_sorted_rows(
        published.where("batch_id = 1"), "wave", "id", "lineage", "cause"
    ) == [
        (0, "b", ["x"], "placed"),
        (0, "m", ["__undef__"], "placed"),
        (0, "s", ["a"], "sibling"),
        (1, "c", ["x", "b"], "inherited"),
        (1, "x", ["__undef__", "m"], "inherited"),
        (2, "b", ["__undef__", "m", "x"], "inherited"),
        (3, "c", ["__undef__", "m", "x", "b"], "inherited"),
    ]
