"""Per-file ingestion progress for a growing edge log.

Pending work is determined from the log's file listing and this ledger alone, so a merge skips files
that have nothing to ingest. Files are identified by path, size and modification time: late-arriving
rows are picked up regardless of their delivery, and a rewritten file is treated as a new one.
"""

import re
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kinpath.sources.catalog import EDGE_LOG
from kinpath.state.keyed import KeyedTable
from kinpath.storage.files import Folder
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.tables import BatchLog, empty_dataframe

_FILE_SCHEMA = "file STRING, version STRING"
_FILE_VERSION_EXPR = "length || ' ' || unix_millis(modificationTime) AS version"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class FileLedger:
    """Tracks the files each batch will read (``plans``) and has processed (``receipts``).

    A plan gives the inclusive range of deliveries, ``first`` to ``last``, to read from each file;
    null means unbounded. A receipt records a file's lowest pending delivery, or null if the file is
    fully processed.
    """

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        self._spark = spark
        plan_schema = f"{_FILE_SCHEMA}, path STRING, first INT, last INT"
        self.plans = BatchLog(spark, f"{store_path}/plans", plan_schema)
        receipt_schema = f"{_FILE_SCHEMA}, next_delivery INT"
        self.receipts = KeyedTable(
            spark, f"{store_path}/receipts", receipt_schema, ["file"]
        )

    def due(self, log_path: str, max_delivery: int | None) -> pa.Table:
        """Return a plan covering all unmerged data, through ``max_delivery`` if given."""
        # The binaryFile source opens a file only if its content column is selected.
        files_df = self._spark.read.load(
            log_path, "binaryFile", recursiveFileLookup="true"
        )
        receipts_df = self.receipts.read().selectExpr("*", "true AS is_known")
        pending_df = (
            files_df.selectExpr(
                "_metadata.file_path AS file", _FILE_VERSION_EXPR, "path"
            )
            .join(receipts_df, ["file", "version"], "left")
            .withColumns(
                {"first": col("next_delivery"), "last": lit(max_delivery).cast("int")}
            )
            .where("is_known IS NULL OR first <= coalesce(last, first)")
        )
        return pending_df.select(self.plans.schema.names).toArrow()

    def rows(self, log_path: str, plan: pa.Table) -> DataFrame:
        """Read the rows covered by a plan, pushing the delivery bounds down to the scan."""
        paths_by_filter = defaultdict(list)
        for entry in plan.to_pylist():
            bounds = {">=": entry["first"], "<=": entry["last"]}
            predicates = (
                f"batch_no {op} {bound}"
                for op, bound in bounds.items()
                if bound is not None
            )
            paths_by_filter[" AND ".join(["true", *predicates])].append(entry["path"])
        dfs = [
            self._open(log_path, paths).where(condition)
            for condition, paths in paths_by_filter.items()
        ]
        return reduce(
            DataFrame.unionByName,
            dfs or [empty_dataframe(self._spark, EDGE_LOG.schema)],
        )

    def sign_off(self, batch_id: int, log_path: str, plan: pa.Table) -> None:
        """Commit a batch's receipts. Files are rescanned only if the plan has an upper bound."""
        receipts_df = self.plans.batch(batch_id)
        if len(plan) and (max_delivery := plan["last"][0].as_py()) is not None:
            remaining_df = self._open(log_path, plan["path"].to_pylist()).where(
                f"batch_no > {max_delivery}"
            )
            by_file = remaining_df.groupBy(expr("_metadata.file_path AS file"))
            next_deliveries_df = by_file.agg(expr("min(batch_no) AS next_delivery"))
            receipts_df = receipts_df.join(next_deliveries_df, "file", "left")
        self.receipts.upsert(batch_id, receipts_df)

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        return apply_retention(self._spark, needed_from, self.plans, self.receipts)

    def _open(self, log_path: str, paths: list[str]) -> DataFrame:
        """Read the given log files, with partition values from folders such as ``batch_no=3``."""
        options = (
            {"basePath": log_path} if Folder(self._spark, log_path).is_folder() else {}
        )
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        return EDGE_LOG.read(self._spark, escaped_paths, **options)
