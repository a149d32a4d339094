"""Intermediate tables, written under the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, keeps the plans of iterative jobs short, and
gives the optimizer a true size to choose joins by.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, TypeVar
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kinpath.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

T = TypeVar("T")

# Snappy without dictionary encoding keeps a table's on-disk size within a fixed factor of its
# in-memory size, so file size is a reliable basis for deciding whether to broadcast it.
SNAPPY_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}
# For large tables that are never broadcast, where on-disk size need not reflect in-memory size.
ZSTD_OPTIONS = {**SNAPPY_OPTIONS, "compression": "zstd"}
_WRITE_OPTIONS = {
    **SNAPPY_OPTIONS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the temp folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master == "local" or context.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _application_folders_lock:
        if key not in _application_folders:
            folder = TemporaryFolder(spark, root, "kinpath")
            folder.remove_at_exit()
            _application_folders[key] = folder.path
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the current scope, or else at application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def cleans_up(job: Callable[..., T]) -> Callable[..., T]:
    """Run a job in a ``scratch_scope``. Its return value must read only from the job's output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> T:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize an operator's result as a scratch table and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "table")
        with scratch_scope(rows.sparkSession):
            return _write_table(operator(rows, *args, **kwargs), path)

    return wrapper


def apply_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and then deleting the previous one.

    Each step's intermediate tables are deleted too. At most two results exist at a time.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = TemporaryFolder(
            spark, _scope_folder.get() or _get_application_folder(spark), "step"
        )
        with scratch_scope(spark):
            rows = _write_table(step(rows), f"{folder.path}/table")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a scan of it. No-op if already materialized."""
    return (
        rows
        if rows in _materialized_dfs
        else _write_table(rows, new_scratch_path(rows.sparkSession, "table"))
    )


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to ``rows`` as metrics; return the DataFrame and its ``Observation``."""
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the SQL aggregates observed during the write."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df), observation.get
