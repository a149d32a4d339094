"""Batch jobs that dump, validate and repair externally published feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from kinpath.functions.lineages import format_dump_line
from kinpath.operators.feed import (
    compact_feed,
    compute_lineage_corrections,
    get_published_lineages,
    recover_edges,
)
from kinpath.operators.propagation import guard_cycles
from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import CHILD_FEED, LINEAGE_FEED
from kinpath.state.keyed import KeyedTable
from kinpath.storage.scratch import materialize, materialize_with_metrics
from kinpath.storage.tables import VersionedTable

_logger = logging.getLogger(__name__)


def dump_latest(spark: SparkSession, feed_path: str, output: str) -> DataFrame:
    """Write the latest record per id to ``output/feed``, and as text to ``output/lines``."""
    latest = compact_feed(LINEAGE_FEED.read(spark, feed_path))
    dump = (
        VersionedTable(spark, f"{output}/feed")
        .replace(latest)
        .withColumn("line", format_dump_line())
    )
    VersionedTable(spark, f"{output}/lines").replace_with_text(dump.select("line"))
    return dump.selectExpr("id", "record_offset", "lineage", "line")


def dump_all(spark: SparkSession, feed_path: str, output: str) -> DataFrame:
    """Write all distinct records as text, sorted by offset across files in filename order."""
    records = LINEAGE_FEED.read(spark, feed_path).withColumn("line", format_dump_line())
    dump = materialize(records.selectExpr("record_offset", "id", "line").distinct())
    VersionedTable(spark, output).replace_with_text(
        dump.orderBy("record_offset").select("line")
    )
    return dump


def validate_parents(
    spark: SparkSession, child_feed_path: str, lineage_feed_path: str, output: str
) -> DataFrame:
    """Check which parents can propagate their lineage, and write a warning for each blocked one."""
    published = get_published_lineages(LINEAGE_FEED.read(spark, lineage_feed_path))
    parents, metrics = materialize_with_metrics(
        guard_cycles(CHILD_FEED.read(spark, child_feed_path), published),
        blocked="count_if(blocked)",
    )
    warning = format_string(
        "%s is in its own lineage; its children are left as they are", "id"
    )
    warnings_table = VersionedTable(spark, output)
    warnings_table.replace(
        parents.where("blocked").select("id", "lineage", warning.alias("warning"))
    )
    if metrics["blocked"]:
        _logger.warning(
            "%d parents are blocked; see %s",
            metrics["blocked"],
            warnings_table.current_path(),
        )
    return parents


def lineage_replica_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the replica of the latest lineages that ``repair_feed`` maintains in ``output``."""
    return KeyedTable(
        spark, f"{output}/lineages", "id STRING, lineage ARRAY<STRING>", ["id"]
    )


def repair_feed(spark: SparkSession, feed_path: str, output: str) -> DataFrame:
    """Recover a feed's ``edges``, repair its ``lineages`` replica and return the corrections."""
    published = materialize(get_published_lineages(LINEAGE_FEED.read(spark, feed_path)))
    replica = lineage_replica_table(spark, output)
    corrections, _ = run_concurrently(
        spark,
        lambda: materialize(compute_lineage_corrections(published)),
        lambda: VersionedTable(spark, f"{output}/edges").replace(
            recover_edges(published)
        ),
    )
    if replica.is_unwritten():
        replica.upsert(0, published)
        replica.upsert(1, corrections)
    else:
        # Sync in one batch so readers never see a previously corrected lineage revert.
        unchanged = published.join(corrections, "id", "left_anti")
        replica.sync(unchanged.unionByName(corrections.drop("old_lineage")))
    return corrections.selectExpr("id", "old_lineage", "lineage")
