"""Tests that micro-batch cost scales with batch size, regardless of job age or state size."""

import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.classic.dataframe import DataFrame

from kinpath.functions.ids import ROOT
from kinpath.operators.lineage import build_lineages
from kinpath.operators.ordered import OrderedRows
from kinpath.settings import HOT_KEY_ROWS, KEY_FILTER_BYTES, SMALL_TABLE_BYTES
from kinpath.state.keyed import KeyedTable
from kinpath.storage.bucketed import BucketedTable
from kinpath.storage.files import Folder
from kinpath.storage.scratch import materialize
from kinpath.streaming import alerts
from kinpath.streaming.eager import EagerLineagePublisher
from kinpath.streaming.followers import ChildSetMaintainer, LineageConsumer
from kinpath.streaming.lineages import LineageService
from kinpath.streaming.parent_changes import ParentChangeTracker
from kinpath.streaming.sinks import FolderSink
from tests.support import make_edge_log, make_table, collect_sorted_rows

NUM_NODES = 300_000


def measure_read_ratio(spark, output_dir, step: Callable[[], None]) -> float:
    """Return the ratio of file bytes read by ``step`` to those read by a full scan of all snapshots."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getGlobalStorageStatistics()
    bytes_read = [statistics.get("file").getLong("bytesRead")]
    step()
    bytes_read.append(statistics.get("file").getLong("bytesRead"))
    for snapshot_dir in output_dir.glob("*/snapshots"):
        spark.read.parquet(str(snapshot_dir)).write.save(format="noop", mode="append")
    return (bytes_read[1] - bytes_read[0]) / (
        statistics.get("file").getLong("bytesRead") - bytes_read[1]
    )


@pytest.fixture
def countable_reads(configure):
    """Set the small-table threshold to 1 MiB and disable vectored reads, which Hadoop does not count."""
    configure(SMALL_TABLE_BYTES.name, 1 << 20)
    configure("parquet.hadoop.vectored.io.enabled", "false")


@pytest.fixture
def snapshot_scans(monkeypatch, configure):
    """Return a function that runs a step and counts snapshot scans by table and consuming operator."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    scan_counts = Counter()

    def track_scans(action: Callable) -> Callable:
        def wrapper(df_or_writer, *args, **kwargs):
            plan = (
                getattr(df_or_writer, "_df", df_or_writer)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            operators = [line.lstrip(" :+-") for line in plan.splitlines()]
            operators = [
                op
                for op in operators
                if not op.startswith(("Filter", "Project", "Sort "))
            ]
            for parent_op, op in zip(operators, operators[1:]):
                if scan_match := re.search(
                    r"(\w+)(/snapshots)?/batch_id=\d+/buckets=", op
                ):
                    scan_counts[scan_match[1], parent_op.split()[0]] += 1
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    def count_scans(step: Callable[[], None]) -> Counter:
        scan_counts.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameWriter, "parquet", track_scans(DataFrameWriter.parquet)
            )
            for name in ("collect", "count", "isEmpty"):
                patch.setattr(DataFrame, name, track_scans(getattr(DataFrame, name)))
            step()
        # Ignore the "stuck" table (nodes in cycles): it is empty here, so there is nothing to look up.
        return Counter(
            {scan: count for scan, count in scan_counts.items() if scan[0] != "stuck"}
        )

    return count_scans


@pytest.fixture
def tree(spark, countable_reads):
    parent_expr = f"IF(id = 0, '{ROOT}', 'n' || (id - 1) DIV 8) AS parent_id"
    return materialize(
        spark.range(NUM_NODES).selectExpr(
            "id AS seq", "'n' || id AS child_id", parent_expr
        )
    )


def test_directory_listing_cost_is_independent_of_batch_count(
    spark, tmp_path, monkeypatch
):
    df = make_table(spark, [("a", 1)], "key STRING, n INT")
    original_numbers = Folder.numbers
    listed_entries = []

    def record_listing(folder, column):
        partition_values = original_numbers(folder, column)
        listed_entries.extend(partition_values)
        return partition_values

    def measure_listing_cost(num_pages: int) -> tuple[int, int]:
        num_batches = 256 * num_pages + 5
        changes_dir = tmp_path / str(num_pages) / "changes"
        for batch_id in range(num_batches):
            (changes_dir / f"batch_id={batch_id}").mkdir(parents=True)
            (changes_dir / f"_index/page={batch_id // 256}/batch_id={batch_id}").mkdir(
                parents=True
            )
        table = KeyedTable(spark, str(changes_dir.parent), df.schema, ["key"])
        table.snapshots.write(
            num_batches - 3, df.selectExpr("*", "0L AS batch_id"), expected_bytes=0
        )
        listed_entries.clear()
        table.upsert(
            num_batches, table.newer(df.withColumn("n", lit(2)), "n", num_batches)
        )
        assert collect_sorted_rows(table.read()) == [("a", 2)]
        return len(listed_entries), len(table.layers().batches)

    monkeypatch.setattr(Folder, "numbers", record_listing)
    assert measure_listing_cost(num_pages=40) == measure_listing_cost(num_pages=0)


def test_batch_scans_large_state_store_at_most_once(
    spark, tmp_path, tree, snapshot_scans, configure
):
    configure(SMALL_TABLE_BYTES.name, 1 << 17)
    service = LineageService(spark, str(tmp_path), str(tmp_path))
    service.apply(0, tree)

    def make_moves(batch_id: int, num_moves: int) -> DataFrame:
        last_parent = (NUM_NODES - 2) // 8
        pairs = [
            (f"n{last_parent - 7 * n}", f"n{9000 + batch_id * n}")
            for n in range(num_moves)
        ]
        return make_edge_log(
            spark, [(batch_id * NUM_NODES + n, *pair) for n, pair in enumerate(pairs)]
        )

    small_df, medium_df, large_df = (
        make_moves(1, 1),
        make_moves(2, 100),
        make_moves(3, 1000),
    )
    assert measure_read_ratio(spark, tmp_path, lambda: service.apply(1, small_df)) < 0.3
    assert service.store.lineages.changes.batch(1).count() == 8

    tables = "edges lineages by_ancestor last_taken memberships set_sizes".split()
    scans = snapshot_scans(lambda: service.apply(2, medium_df))
    assert scans == {(table, "BroadcastHashJoin"): 1 for table in tables}

    # A key set too large to broadcast, a cycle and a sink must not add any scans or shuffles.
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(KEY_FILTER_BYTES.name, 0)
    large_df = large_df.union(
        make_edge_log(spark, [(4 * NUM_NODES, "n2500", "n20001")])
    )
    sink = FolderSink(spark, f"{tmp_path}/topics")
    service = LineageService(spark, str(tmp_path), str(tmp_path), sink=sink)
    scans = snapshot_scans(lambda: service.apply(3, large_df))
    assert scans == {(table, "SortMergeJoin"): 1 for table in tables}
    warnings = collect_sorted_rows(service.warnings.read(), "members", "affected_count")
    assert warnings == [(["n2500", "n20001"], 73)]
    expected_df = build_lineages(tree.union(small_df).union(medium_df).union(large_df))
    assert service.store.lineages.read().subtract(expected_df).isEmpty()


def test_lookup_skips_non_matching_row_groups(spark, tmp_path, countable_reads):
    df = spark.range(NUM_NODES).selectExpr(
        "id", "sha2(string(id), 512) value", "xxhash64(id) _place"
    )
    path = f"{tmp_path}/table/snapshots"
    matched_rows = []
    BucketedTable.write(
        df, path, df.drop("_place").schema, ["id"], expected_bytes=20_000
    )
    table = BucketedTable(spark, path, df.drop("_place").schema)
    lookup_df = table.lookup(df.where("id < 12"), ["id"])
    # The keys span all three buckets, so any data skipping comes from Parquet, not bucket pruning.
    assert (
        measure_read_ratio(
            spark, tmp_path, lambda: matched_rows.extend(lookup_df.collect())
        )
        < 0.45
    )
    assert sorted(row.id for row in matched_rows) == list(range(12))
    assert spark.sql("SHOW TABLES").isEmpty()


def test_adding_child_to_large_set_avoids_full_scan(spark, tmp_path, countable_reads):
    columns = (
        "id AS record_offset",
        "'hub' AS parent_id",
        "string(id) child_id",
        "true is_add",
    )
    maintainer = ChildSetMaintainer(spark, str(tmp_path), str(tmp_path))
    maintainer.sets.apply(
        0, spark.range(1_000_000).selectExpr(*columns), "record_offset"
    )
    batch_df = spark.range(1_000_000, 1_000_001).selectExpr(*columns)
    assert (
        measure_read_ratio(spark, tmp_path, lambda: maintainer.process(batch_df, 1))
        < 0.1
    )
    published = (
        maintainer.published.batch(1).groupBy("part", "child_count").count().collect()
    )
    assert [
        (child_count, row_count < 1200) for _, child_count, row_count in published
    ] == [(1_000_001, True)]


def test_tracker_updated_key_count_is_independent_of_state_size(spark, tmp_path):
    input_dir, state_metrics = tmp_path / "inbox", []
    input_dir.mkdir()
    tracker = ParentChangeTracker(spark, str(input_dir), f"{tmp_path}/out")
    with tracker.running("50 milliseconds") as query:
        for batch_no, num_children in enumerate([10_000, 100, 100_000, 100]):
            columns = (
                "string(id) child_id",
                f"'p{batch_no}' parent_id",
                f"{batch_no} batch_no",
            )
            batch_df = spark.range(num_children).selectExpr(
                f"{batch_no * NUM_NODES} + id AS seq", *columns
            )
            last_batch_id = query.lastProgress.batchId if batch_no else -1
            Folder(spark, str(input_dir)).publish(str(batch_no), batch_df.write.parquet)
            query.processAllAvailable()
            progress = [
                p
                for p in query.recentProgress
                if p.batchId >= last_batch_id and p.numInputRows
            ]
            state_metrics.append(
                [
                    (s.numRowsUpdated, s.numRowsTotal)
                    for s in progress[-2].stateOperators
                ]
            )
    assert state_metrics[1::2] == [[(100, 10_000)], [(100, 100_000)]]
    changes_df = tracker.transitions.parent_changes.batch(3)
    assert collect_sorted_rows(
        changes_df.groupBy("old_parent_id", "new_parent_id").count()
    ) == [("p2", "p3", 100)]


def test_tracker_splits_hot_key_across_tasks(spark, tmp_path, configure, monkeypatch):
    configure(HOT_KEY_ROWS.name, 50)
    original_by, orderings = OrderedRows.by, []
    monkeypatch.setattr(
        OrderedRows,
        "by",
        lambda *args, **kwargs: orderings.append(original_by(*args, **kwargs))
        or orderings[-1],
    )
    columns = (
        "id AS seq",
        "'hot' AS child_id",
        "string(id DIV 3) AS parent_id",
        "0 AS batch_no",
    )
    spark.range(30_000).selectExpr(*columns).write.parquet(f"{tmp_path}/inbox")
    tracker = ParentChangeTracker(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
    tracker.drain()
    assert (
        orderings[0].tasks > 1
        and tracker.transitions.parent_changes.read().count() == 10_000
    )


def test_cycle_monitor_searches_only_moved_nodes_and_ancestors(
    spark, tmp_path, tree, monkeypatch
):
    monitor = alerts.CycleMonitor(spark, str(tmp_path), str(tmp_path))
    monitor.process(tree, 0)
    find_cycle_members = alerts.cycle_members
    node_counts = []
    monkeypatch.setattr(
        alerts,
        "cycle_members",
        lambda df: node_counts.append(df.count()) or find_cycle_members(df),
    )
    for batch_id, parent in enumerate(["n73", "n2"], start=1):
        monitor.process(
            make_edge_log(spark, [(NUM_NODES + batch_id, "n1", parent)]), batch_id
        )
    batch_alerts = [(1, "entered"), (2, "left")]
    expected = [
        (n, node, alert) for n, alert in batch_alerts for node in ("n1", "n73", "n9")
    ]
    assert collect_sorted_rows(monitor.alerts()) == expected and node_counts == [4, 5]


def test_cycle_monitor_skips_leaf_nodes(spark, tmp_path, tree, monkeypatch):
    monitor = alerts.CycleMonitor(spark, str(tmp_path), str(tmp_path))
    find_cycle_members = alerts.cycle_members
    node_counts = []
    monkeypatch.setattr(
        alerts,
        "cycle_members",
        lambda df: node_counts.append(df.count()) or find_cycle_members(df),
    )
    monitor.process(tree.union(make_edge_log(spark, "a>b b>a")), 0)
    leaves_df = tree.where(f"seq >= {NUM_NODES // 2}").selectExpr(
        f"seq + {NUM_NODES}", "child_id", "'n1'"
    )
    monitor.process(
        make_edge_log(spark, [(2, "a", "n1"), (3, "b", "n1")]).union(leaves_df), 1
    )
    expected = [
        (n, node, alert) for n, alert in enumerate(["entered", "left"]) for node in "ab"
    ]
    assert (
        collect_sorted_rows(monitor.alerts()) == expected
        and max(node_counts) < NUM_NODES / 6
    )


def test_propagation_wave_reads_only_affected_edges(spark, tmp_path, tree):
    publisher = EagerLineagePublisher(spark, str(tmp_path), str(tmp_path))
    publisher.apply(0, tree)
    batch_df = make_edge_log(spark, [(NUM_NODES, f"n{(NUM_NODES - 2) // 8}", "n9000")])
    assert (
        measure_read_ratio(spark, tmp_path, lambda: publisher.apply(1, batch_df)) < 0.3
    )
    assert (
        publisher.published().where("batch_id = 1 AND cause = 'inherited'").count() == 7
    )


def test_highly_compressed_propagation_wave_is_not_broadcast(
    spark, tmp_path, monkeypatch
):
    original_broadcast, row_counts = broadcast, []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    parent_expr = "repeat('hub', 1000) AS parent_id"
    siblings_df = spark.range(10_000).selectExpr(
        "id AS seq", "string(id) AS child_id", parent_expr
    )
    publisher = EagerLineagePublisher(spark, str(tmp_path), str(tmp_path))
    publisher.apply(0, materialize(siblings_df))
    bytes_on_disk = sum(
        file.stat().st_size for file in tmp_path.glob("lineages/**/*.parquet")
    )
    assert bytes_on_disk < SMALL_TABLE_BYTES.default and max(row_counts) == 1
    assert publisher.published().count() == 10_001


def test_consumer_drops_late_duplicate_without_scanning_history(
    spark, tmp_path, countable_reads
):
    columns = "1000 * id AS record_offset", "'a' AS id", "array('top') AS lineage"
    consumer = LineageConsumer(spark, str(tmp_path), str(tmp_path))
    consumer.process(spark.range(NUM_NODES).selectExpr(*columns), 0)
    batch_df = spark.range(0, NUM_NODES + 1, NUM_NODES).selectExpr(*columns)
    assert (
        measure_read_ratio(spark, tmp_path, lambda: consumer.process(batch_df, 1)) < 0.3
    )
    assert collect_sorted_rows(consumer.delivered.batch(1), "record_offset") == [
        (1000 * NUM_NODES,)
    ]


def test_large_batch_reuses_edge_scan_across_propagation_waves(
    spark, tmp_path, as_if_large, monkeypatch
):
    publisher = EagerLineagePublisher(spark, str(tmp_path), str(tmp_path))
    original_lookup = BucketedTable.lookup
    lookup_calls = []
    monkeypatch.setattr(
        BucketedTable,
        "lookup",
        lambda *args: lookup_calls.append(args) or original_lookup(*args),
    )
    publisher.apply(0, make_edge_log(spark, "a>R b>a c>b"))
    published = collect_sorted_rows(publisher.published(), "wave", "id", "lineage")
    assert (
        published == [(0, "a", []), (1, "b", ["a"]), (2, "c", ["a", "b"])]
        and not lookup_calls
    )
