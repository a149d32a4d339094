"""Retention jobs that prevent unbounded store growth.

A dataset supports one writer at a time, so run these between batches of the job that owns the
store, or use ``schedule_retention`` to have the job run them itself. They do not delete anything;
they write a list of the folders that are safe to delete.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.relations import RelationPaths, Relations
from kinpath.state.child_sets import ChildSetStore
from kinpath.state.edges import source_log
from kinpath.state.ledger import FileLedger
from kinpath.state.lineages import LineageStore
from kinpath.state.seen import SeenNumbers
from kinpath.state.transitions import TransitionStore
from kinpath.storage.retention import ReaderOffsets, SupportsRetention, apply_retention
from kinpath.storage.scratch import cleans_up
from kinpath.storage.tables import VersionedTable
from kinpath.streaming.base import StreamJob, received_log
from kinpath.streaming.parent_changes import StagedUpdateLog


def retain_store(
    spark: SparkSession, store_path: str, output: str, needed_from: int | None = None
) -> DataFrame:
    """Compact a store's logs and write the list of expired folders to ``output``.

    Supports the lineage service's store and the partial stores of merge jobs, edge mirrors, lineage
    publishers, change trackers, child set maintainers and lineage consumers. Batches from
    ``needed_from`` onward, batches still needed according to the store's ``ReaderOffsets``, and the
    latest batch are retained in full. Earlier batches are compacted to the latest update, parent
    change, child set and lineage per id, and their child transitions expire. Quarantined records,
    warnings and the downstream output of maintainers and consumers are always retained.
    """
    dataset_classes = (
        LineageStore,
        TransitionStore,
        ChildSetStore,
        FileLedger,
        StagedUpdateLog,
    )
    datasets = [
        factory(spark, store_path)
        for factory in (*dataset_classes, source_log, received_log)
    ]
    datasets.append(SeenNumbers(spark, f"{store_path}/seen", "record_offset"))
    return _apply_retention(spark, store_path, datasets, output, needed_from)


def apply_job_retention(
    job: StreamJob, output: str, needed_from: int | None = None
) -> DataFrame:
    """Apply a streaming job's own retention logic, falling back to ``retain_store``."""
    if isinstance(job, SupportsRetention):
        return _apply_retention(job.spark, job.output, [job], output, needed_from)
    return retain_store(job.spark, job.output, output, needed_from)


def schedule_retention(job: StreamJob, output: str, keep: int, every: int) -> None:
    """Schedule ``apply_job_retention`` after each batch whose id is a multiple of ``every``.

    The last ``keep`` batch ids are retained in full, along with everything needed to retry the
    micro-batch. Each run rewrites the tables, so set ``every`` to run it about once a day.
    """
    if keep < 1 or every < 1:
        raise ValueError("keep and every must be at least 1")

    def apply_retention_if_due(batch_ids: list[int]) -> None:
        if any(batch_id % every == 0 for batch_id in batch_ids):
            apply_job_retention(
                job, output, min(batch_ids[0], batch_ids[-1] - keep + 1)
            )

    job.after_batch = apply_retention_if_due


def retain_relations(
    spark: SparkSession,
    published: str | RelationPaths,
    output: str,
    needed_from: int | None = None,
) -> DataFrame:
    """Compact published relations and write the list of expired folders to ``output``.

    Works like ``retain_store``, treating each publication as a batch. If the five paths are given
    individually, reader offsets are read from the lineages path.
    """
    is_base_path = isinstance(published, str)
    relations = Relations(
        spark, RelationPaths.under(published) if is_base_path else published
    )
    store_path = published if is_base_path else published.lineages
    return _apply_retention(spark, store_path, [relations], output, needed_from)


@cleans_up
def _apply_retention(
    spark: SparkSession,
    home: str,
    datasets: list[SupportsRetention],
    output: str,
    needed_from: int | None,
) -> DataFrame:
    reader_offsets = ReaderOffsets(spark, home)
    cutoffs = [
        cutoff
        for cutoff in (needed_from, reader_offsets.low_water_mark())
        if cutoff is not None
    ]
    if not cutoffs:
        raise ValueError(
            f"{home} has no readers, so name the oldest batch that is still needed"
        )
    expired_folders = (
        apply_retention(spark, min(cutoffs), *datasets)
        + reader_offsets.outdated_notes()
    )
    schema = pa.schema([("kind", pa.string()), ("path", pa.string())])
    manifest = pa.Table.from_pylist(
        [folder._asdict() for folder in sorted(expired_folders)], schema
    )
    return VersionedTable(spark, output).replace(
        spark.createDataFrame(manifest).coalesce(1)
    )
