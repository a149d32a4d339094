"""Streaming consumers for feeds that may contain late or duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr

from kinpath.functions.ids import UNDEFINED
from kinpath.functions.lineages import format_dump_line
from kinpath.functions.times import utc_date
from kinpath.operators.latest import aggregate_by
from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import CATEGORY_VIEWS, CHILD_FEED, LINEAGE_FEED
from kinpath.state.child_sets import MEMBERS_PER_PART, ChildSetStore
from kinpath.state.keyed import KeyedTable
from kinpath.state.seen import SeenNumbers
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.scratch import materialize
from kinpath.storage.tables import BatchLog
from kinpath.streaming.base import Source, StreamJob, open_stream

_VERSION_SCHEMA = "record_offset BIGINT, id STRING, lineage ARRAY<STRING>"


class LineageConsumer(StreamJob):
    """Appends each published lineage version and its dump line to ``delivered`` exactly once.

    Delivered offsets are tracked as bitmaps in ``seen``. Offsets from a Kafka topic are interleaved
    across partitions, so for such a feed set ``lanes`` to ``kafka.MAX_PARTITIONS`` from the start.
    """

    reads = LINEAGE_FEED

    def __init__(
        self, spark: SparkSession, source: Source, output: str, lanes: int = 1
    ) -> None:
        super().__init__(spark, source, output)
        self.delivered = BatchLog(
            spark, f"{output}/delivered", f"{_VERSION_SCHEMA}, line STRING"
        )
        self.seen = SeenNumbers(spark, f"{output}/seen", "record_offset", lanes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.select("record_offset", "id", "lineage")
        bitmaps = self.seen.bitmaps_for(batch_id, records)
        new_records = self.seen.unseen(records, bitmaps).withColumn(
            "line", format_dump_line()
        )
        run_concurrently(
            self.spark,
            lambda: self.delivered.append(batch_id, new_records),
            lambda: self.seen.remember(batch_id, records, bitmaps),
        )


class ChildSetMaintainer(StreamJob):
    """Maintains each parent's child set and appends changed sets to ``published``.

    For sets with more than ``part_members`` children, only each changed ``part`` is appended.
    An empty part or set is written as one row with a null child.
    """

    reads = CHILD_FEED

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        part_members: int = MEMBERS_PER_PART,
    ) -> None:
        super().__init__(spark, source, output)
        self.sets = ChildSetStore(spark, output, part_members)
        schema = "parent_id STRING, child_id STRING, child_count BIGINT, part BIGINT"
        self.published = BatchLog(spark, f"{output}/published", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parts = self.sets.apply_and_list(batch_id, batch, "record_offset")
        self.published.append(
            batch_id, parts.withColumn("child_id", explode_outer("children"))
        )


class ChildSetLineageJoiner(StreamJob):
    """Maintains ``matches``, the lineage and child count of each id present in both feeds."""

    def __init__(
        self,
        spark: SparkSession,
        child_source: Source,
        lineage_source: Source,
        output: str,
    ) -> None:
        # Read both feeds in one query so that a single checkpoint tracks the progress of each.
        combined = open_stream(spark, CHILD_FEED, child_source).unionByName(
            open_stream(spark, LINEAGE_FEED, lineage_source), allowMissingColumns=True
        )
        super().__init__(spark, combined, output)
        self._sets = ChildSetStore(spark, output)
        self._lineages = KeyedTable(
            spark, f"{output}/lineages", _VERSION_SCHEMA, ["id"]
        )
        match_schema = "id STRING, lineage ARRAY<STRING>, lineage_offset BIGINT, child_count BIGINT"
        self.matches = KeyedTable(spark, f"{output}/matches", match_schema, ["id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = batch.where("id IS NOT NULL").selectExpr(
            "record_offset", "id", "lineage"
        )
        updated_sizes, updated_lineages = run_concurrently(
            self.spark,
            lambda: self._sets.apply(
                batch_id, batch.where("id IS NULL"), "record_offset"
            ),
            lambda: self._lineages.upsert(
                batch_id, self._lineages.newer(versions, "record_offset", batch_id)
            ),
        )
        updated_ids = updated_lineages.select("id").union(
            updated_sizes.select("parent_id")
        )
        sizes = self._sets.sizes.near(updated_ids.toDF("parent_id"), batch_id + 1)
        lineages_and_sizes = self._lineages.near(updated_ids, batch_id + 1).unionByName(
            sizes.withColumnRenamed("parent_id", "id"), allowMissingColumns=True
        )
        update_flags = updated_ids.selectExpr("id", "true AS is_touched")
        current = aggregate_by(
            lineages_and_sizes.unionByName(update_flags, allowMissingColumns=True),
            ["id"],
            lineage="max_by(lineage, record_offset)",
            lineage_offset="max(record_offset)",
            child_count="max_by(child_count, batch_id) FILTER (WHERE child_count IS NOT NULL)",
            is_touched="any(is_touched)",
        )
        matched = current.where("is_touched").dropna(
            subset=["lineage_offset", "child_count"]
        )
        self.matches.upsert(batch_id, matched)

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire earlier batches, keeping each id's latest memberships, lineage and match."""
        return apply_retention(
            self.spark, needed_from, self._sets, self._lineages, self.matches
        )


class AncestorIndexer(StreamJob):
    """Maintains one index row per node and ancestor. A newer lineage replaces the node's rows."""

    reads = LINEAGE_FEED

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        super().__init__(spark, source, output)
        schema = "id STRING, record_offset BIGINT, distance BIGINT, ancestor_id STRING"
        self._index = KeyedTable(spark, f"{output}/index", schema, ["id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Every version writes a sentinel row at distance 0. It records the latest applied offset
        # and replaces the older rows even when the new lineage has no ancestors.
        sentinel_rows = self._index.near(batch, batch_id).where("distance = 0")
        stored_offsets = sentinel_rows.selectExpr("id", "record_offset AS to_beat")
        latest = aggregate_by(
            batch.unionByName(stored_offsets, allowMissingColumns=True),
            ["id"],
            lineage="max_by(lineage, record_offset)",
            record_offset="max(record_offset)",
            to_beat="max(to_beat)",
        )
        index_rows = latest.where(
            "to_beat IS NULL OR record_offset > to_beat"
        ).selectExpr(
            "id",
            "record_offset",
            "posexplode(concat(array(NULL), reverse(coalesce(lineage, array())))) "
            "AS (distance, ancestor_id)",
        )
        self._index.upsert(
            batch_id, index_rows.where(f"NOT ancestor_id <=> '{UNDEFINED}'")
        )

    def index(self) -> DataFrame:
        """Return ``id, distance, ancestor_id`` rows, where the parent is at distance 1."""
        return self._index.read().where("distance > 0").drop("record_offset")

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire earlier batches, keeping the rows for each node's latest lineage."""
        return self._index.retain(needed_from)


class ViewRollup(StreamJob):
    """Maintains ``totals``, the daily view count of each category including its descendants.

    ``hierarchy`` holds the ``ancestors`` of each ``id``. Each view is counted exactly once, no
    matter how late it arrives.
    """

    reads = CATEGORY_VIEWS

    def __init__(
        self, spark: SparkSession, source: Source, output: str, hierarchy: KeyedTable
    ) -> None:
        super().__init__(spark, source, output)
        self._hierarchy = hierarchy
        self._counted = SeenNumbers(spark, f"{output}/seen", "view_id")
        total_schema = "id STRING, view_day DATE, total_views BIGINT"
        self.totals = KeyedTable(
            spark, f"{output}/totals", total_schema, ["id", "view_day"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        views = batch.select(
            "view_id",
            expr("category_id AS id"),
            utc_date("viewed_at").alias("view_day"),
        )
        bitmaps = self._counted.bitmaps_for(batch_id, views)
        self._counted.remember(batch_id, views, bitmaps)
        increments = materialize(
            self._counted.unseen(views, bitmaps)
            .groupBy("id", "view_day")
            .count()
            .join(self._hierarchy.lookup(views.select("id").distinct()), "id")
            .selectExpr(
                "explode(array_append(ancestors, id)) AS id", "view_day", "count"
            )
            .groupBy("id", "view_day")
            .agg(expr("sum(count) AS count"))
        )
        stored_totals = self.totals.near(increments, batch_id)
        totals = (
            increments.unionByName(stored_totals, allowMissingColumns=True)
            .groupBy("id", "view_day")
            .agg(
                expr(
                    "sum(count) + coalesce(max_by(total_views, batch_id), 0) AS total_views"
                )
            )
        )
        self.totals.upsert(batch_id, totals.where("total_views IS NOT NULL"))

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire earlier batches, keeping totals and seen view ids. Leaves ``hierarchy`` as is."""
        return apply_retention(self.spark, needed_from, self._counted, self.totals)
