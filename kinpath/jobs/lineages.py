"""Batch jobs that build and update stored lineages."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinpath.functions.lineages import format_dump_line
from kinpath.operators.history import build_delivery_versions, with_next_batch_no
from kinpath.operators.joins import matching
from kinpath.operators.lineage import build_lineages, with_status
from kinpath.operators.timeline import build_lineage_spans, span_end
from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import EDGE_LOG, FileFormat
from kinpath.sources.edge_log import (
    NullParentPolicy,
    get_accepted_updates,
    get_rejected_updates,
)
from kinpath.state.ledger import FileLedger
from kinpath.state.lineages import LineageStore
from kinpath.storage.scratch import cleans_up, materialize, materialize_with_metrics
from kinpath.storage.tables import BatchLog, PartitionedTable, VersionedTable

_HISTORY_SCHEMA = (
    "id STRING, batch_no INT, next_batch_no INT, lineage ARRAY<STRING>, status STRING"
)


@cleans_up
def rebuild_lineages(
    spark: SparkSession,
    log_path: str,
    output: str,
    null_parent: NullParentPolicy = "root",
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Rebuild ``lineages`` from the full edge log and quarantine invalid rows in ``rejected``."""
    edge_log = EDGE_LOG.read(spark, log_path, file_format)
    updates = get_accepted_updates(edge_log, null_parent)
    lineages, _ = run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output}/lineages").replace(
            build_lineages(updates)
        ),
        lambda: VersionedTable(spark, f"{output}/rejected").replace(
            get_rejected_updates(edge_log).distinct()
        ),
    )
    return lineages


def merge_deliveries(
    spark: SparkSession,
    log_path: str,
    output: str,
    through: int | None = None,
    null_parent: NullParentPolicy = "root",
) -> DataFrame:
    """Merge new rows into the store at ``output`` and return the latest batch's lineage changes.

    New rows are applied as one batch, up to delivery ``through`` if set. The store tracks the log's
    files in a ledger, so only files with unmerged rows are read. Late-arriving rows for an earlier
    delivery are included in the next batch. Invalid rows are quarantined in ``rejected``.
    """
    store = LineageStore(spark, output)
    ledger = FileLedger(spark, output)
    rejected = BatchLog(
        spark, f"{output}/rejected", f"{EDGE_LOG.schema}, reason STRING"
    )

    @cleans_up
    def apply_batch(spark: SparkSession, batch_id: int, plan: pa.Table) -> None:
        # Write the plan first so that an interrupted batch is retried with the same input.
        ledger.plans.append(batch_id, spark.createDataFrame(plan).coalesce(1))
        batch_df = ledger.rows(log_path, plan)
        run_concurrently(
            spark,
            lambda: store.apply(batch_id, get_accepted_updates(batch_df, null_parent)),
            lambda: rejected.append(
                batch_id, get_rejected_updates(batch_df).distinct()
            ),
            lambda: ledger.sign_off(batch_id, log_path, plan),
        )

    last_batch_id = ledger.plans.next_batch_id() - 1
    output_logs = (
        store.edges.changes,
        store.lineages.changes,
        rejected,
        ledger.receipts.changes,
    )
    if last_batch_id < 0 and not store.lineages.is_unwritten():
        raise FileExistsError(
            f"{output} holds lineages but no ledger of the files merged"
        )
    if last_batch_id >= 0 and not all(log.has(last_batch_id) for log in output_logs):
        apply_batch(spark, last_batch_id, ledger.plans.batch(last_batch_id).toArrow())
    if len(plan := ledger.due(log_path, through)) or last_batch_id < 0:
        last_batch_id += 1
        apply_batch(spark, last_batch_id, plan)
    return store.changes_in(last_batch_id)


def dump_store(spark: SparkSession, store_path: str, output: str) -> DataFrame:
    """Write a store's latest lineages as text and return ``id, line`` (null line for cycles)."""
    lines = (
        LineageStore(spark, store_path)
        .lineages.read()
        .select("id", format_dump_line().alias("line"))
    )
    VersionedTable(spark, output).replace_with_text(lines.select("line").dropna())
    return lines


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table written by ``backfill_history``, partitioned by delivery."""
    return PartitionedTable(spark, path, _HISTORY_SCHEMA, "batch_no")


@cleans_up
def backfill_history(
    spark: SparkSession,
    log_path: str,
    output: str,
    deliveries: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill the full lineage history, or only the given ``deliveries``.

    Writes each node's lineage for every delivery that changed it. Individual deliveries are
    reprocessed or added on top of the stored earlier history, which is not recomputed. If a
    correction affects later deliveries, include those too.
    """
    history = history_table(spark, output)
    updates = get_accepted_updates(EDGE_LOG.read(spark, log_path))
    if deliveries is None:
        spans = build_lineage_spans(updates, "batch_no")
        validity_columns = {
            "batch_no": expr("int(valid_from)"),
            "next_batch_no": span_end().cast("int"),
        }
        history.replace(with_status(spans.withColumns(validity_columns)))
    elif deliveries:
        _reprocess_deliveries(history, updates, deliveries)
    return history.read()


def _reprocess_deliveries(
    history: PartitionedTable, updates: DataFrame, deliveries: Sequence[int]
) -> None:
    """Overwrite the requested partitions, missing earlier ones, and those that reference them."""
    earlier_deliveries = (
        updates.where(f"batch_no < {max(deliveries)}").select("batch_no").distinct()
    )
    to_reprocess = {
        *deliveries,
        *({batch_no for (batch_no,) in earlier_deliveries.collect()} - history.parts()),
    }
    is_reprocessed = col("batch_no").isin(sorted(to_reprocess))

    stored_versions = history.read()
    versions = stored_versions.where(~is_reprocessed)
    for delivery in sorted(to_reprocess):
        delivery_versions = materialize(
            build_delivery_versions(versions, updates, delivery)
        )
        versions = versions.unionByName(delivery_versions, allowMissingColumns=True)

    affected_ids = (
        versions.unionByName(stored_versions).where(is_reprocessed).select("id")
    )
    linked_versions, metrics = materialize_with_metrics(
        with_next_batch_no(matching(versions, affected_ids, ["id"])),
        relinked="collect_set(IF(is_relinked, batch_no, NULL))",
    )
    updated_history = versions.join(affected_ids, "id", "left_anti").unionByName(
        linked_versions.drop("is_relinked")
    )
    history.replace(updated_history, sorted({*to_reprocess, *metrics["relinked"]}))
