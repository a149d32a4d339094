"""Result comparison helpers and naive reference implementations of the algorithms."""

import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from kinpath import settings
from kinpath.functions.ids import ROOT, UNDEFINED
from kinpath.plans.common_sql import PAIRS, UPDATES
from kinpath.storage.scratch import materialize

Update = tuple[int, str, str]

# Fixtures that each provide a directory of input tables.
TABLE_FIXTURES = ["sample_tables", "odd_tables", "empty_tables"]

# Force small tables to use the query plans intended for large, skewed inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.SMALL_TABLE_BYTES.name: 0,
    settings.HOT_KEY_ROWS.name: 5,
    settings.BUSY_NODE_SPANS.name: 8,
    settings.DEPTH_BAND_HEIGHT.name: 4,
    settings.HUB_ROWS.name: 4,
    settings.COMPACT_AFTER_BATCHES.name: 2,
}

_ID_ALIASES = {"R": ROOT, "U": UNDEFINED, "null": None}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    connection.sql(sql).create("expected")
    connection.from_arrow(actual_df.toArrow()).create("actual")
    expected = connection.table("expected")
    actual = connection.table("actual")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
    assert connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []


def assert_updates_quarantined(rejected_df: DataFrame, data_dir: str) -> None:
    """Assert that exactly the invalid edge log rows are quarantined with a reason."""
    expected_sql = (
        f"WITH {UPDATES} SELECT seq FROM edge_log EXCEPT SELECT seq FROM updates"
    )
    assert_matches_sql(
        rejected_df.dropna(subset="reason").select("seq").distinct(),
        expected_sql,
        data_dir,
    )


def assert_lines_quarantined(rejected_df: DataFrame, data_dir: str) -> None:
    """Assert that exactly the incomplete lines and pairs misusing reserved IDs are quarantined."""
    expected_sql = f"""WITH {PAIRS}
        SELECT line_no, 'incomplete_line' AS reason FROM tokenized WHERE len(tokens) % 2 = 1
        UNION ALL
        SELECT line_no, CASE WHEN child_id IN ('{ROOT}', '{UNDEFINED}') THEN 'reserved_child'
                             WHEN parent_id = '{UNDEFINED}' THEN 'reserved_parent' END AS reason
        FROM pairs WHERE reason IS NOT NULL"""
    assert_matches_sql(rejected_df.select("line_no", "reason"), expected_sql, data_dir)


def corrupt_parquet_files(*paths: Path) -> None:
    """Zero out Parquet files so that any read fails, preserving their sizes and modification times."""
    for file in (
        f for path in paths for f in [path, *path.rglob("*.parquet")] if f.is_file()
    ):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def collect_as_dict(df: DataFrame, key: str = "id", value: str = "lineage") -> dict:
    pairs = df.select(key, value).collect()
    assert len(pairs) == len(dict(pairs)), f"{key} is not unique"
    return dict(pairs)


def parse_moves(moves: str) -> list[Update]:
    """Parse moves such as ``"b>a a>R"`` into ``(seq, child_id, parent_id)`` updates.

    ``R``, ``U`` and ``null`` are aliases for ``ROOT``, ``UNDEFINED`` and ``None`` (no parent).
    """
    pairs = (move.split(">") for move in moves.split())
    return [
        (seq, *(_ID_ALIASES.get(node, node) for node in pair))
        for seq, pair in enumerate(pairs)
    ]


def make_edge_log(spark: SparkSession, updates: str | Iterable[Update]) -> DataFrame:
    rows = parse_moves(updates) if isinstance(updates, str) else list(updates)
    return make_table(spark, rows, "seq BIGINT, child_id STRING, parent_id STRING")


def make_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def walk_lineages(updates: Iterable[Update]) -> dict[str, list[str] | None]:
    """Compute each node's lineage from accepted updates by following parent pointers."""
    updates = sorted(updates)
    parents = {child: parent for _, child, parent in updates}

    def find_ancestors(node: str) -> list[str] | None:
        path = [node]
        while (parent := parents.get(path[0], path[0])) != ROOT:
            if parent == path[0]:
                return [UNDEFINED, *path[:-1]]
            if parent in path:
                return None
            path.insert(0, parent)
        return path[:-1]

    return {
        node: find_ancestors(node)
        for _, *endpoints in updates
        for node in endpoints
        if node != ROOT
    }


def replay_rejecting_cycles(
    updates: Iterable[Update],
) -> tuple[list[tuple], dict[str, str]]:
    """Replay updates in order, rejecting any that would create a cycle.

    Return the rejected updates and the final child-to-parent mapping.
    """
    parents, rejected = {}, []
    for seq, child, parent in sorted(set(updates)):
        ancestors, node = set(), parent
        while node not in ancestors:
            ancestors.add(node)
            node = parents.get(node, node)
        if child != parent and child in ancestors:
            rejected.append((seq, child, parent, parents.get(child)))
        else:
            parents[child] = parent
    return sorted(rejected, key=repr), parents


def find_connected_components(updates: Iterable[Update]) -> list[tuple]:
    """Find connected components by merging sets, and return ``(id, group_id, group_size)`` rows."""
    components: dict[str, set[str]] = {}
    for _, *endpoints in updates:
        merged = set().union(
            *(components.get(node, {node}) for node in endpoints if node != ROOT)
        )
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        ((node, min(members), len(members)) for node, members in components.items()),
        key=repr,
    )
