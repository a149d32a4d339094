"""Output and state tables stored as numbered Parquet folders.

Every write atomically adds one folder and never modifies or deletes an earlier one. Readers
therefore never see a partial write, and a rerun job finds what it already wrote. Each dataset
supports one writer at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from kinpath.storage.files import Folder
from kinpath.storage.retention import (
    MIN_BATCH_ID,
    ExpiredFolder,
    abandoned,
    find_superseded_partitions,
)
from kinpath.storage.scratch import (
    SNAPPY_OPTIONS,
    materialize_with_metrics,
    observe_metrics,
)

BATCH_ID = "batch_id"
VERSION = "version"

# Number of batches per page of a log's index.
_PAGE_BATCHES = 256


def to_nullable_schema(schema: str | StructType) -> StructType:
    """Return the schema with every field nullable, as it is when read back from Parquet."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH_ID, LongType())])


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in to_nullable_schema(schema)
    ]
    return spark.range(1).where("false").selectExpr(*null_exprs)


def find_missing_rows(rows: DataFrame, stored: DataFrame) -> DataFrame | None:
    """Return the distinct ``rows`` that are not in ``stored``, or None if there are none."""
    missing_rows, metrics = materialize_with_metrics(
        rows.selectExpr(*stored.columns).subtract(stored), rows="count(*)"
    )
    return missing_rows if metrics["rows"] else None


class VersionedTable:
    """A dataset that is fully replaced on each write. The highest ``version=N`` folder is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def current_path(self) -> str:
        versions = self._folder.numbers(VERSION)
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return f"{self._folder.path}/{VERSION}={versions[-1]}"

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.current_path())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a new version and return a DataFrame that reads it."""
        self._folder.publish(_next_version(self._folder), rows.write.parquet)
        return self._spark.read.schema(rows.schema).parquet(self.current_path())

    def replace_with_text(self, lines: DataFrame) -> str:
        """Write one string column as a new version of text files and return their folder."""
        self._folder.publish(_next_version(self._folder), lines.write.text)
        return self.current_path()


def _next_version(folder: Folder) -> str:
    return f"{VERSION}={max(folder.numbers(VERSION), default=0) + 1}"


class PartitionedTable:
    """A dataset partitioned by an integer column, with per-partition reads and overwrites.

    A partition's current data is in the highest ``version=N`` folder that contains it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = to_nullable_schema(schema)
        self._column = column

    def _current_paths(self) -> dict[int, str]:
        versions = [
            self._folder / f"{VERSION}={n}" for n in self._folder.numbers(VERSION)
        ]
        return {
            partition: f"{version.path}/{self._column}={partition}"
            for version in versions
            for partition in version.numbers(self._column)
        }

    def parts(self) -> set[int]:
        return set(self._current_paths())

    def read(self) -> DataFrame:
        """Read all partitions. Filtering on the partition column enables partition pruning."""
        paths = self._current_paths().values()
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).selectExpr(*self._schema.names)

    def replace(self, rows: DataFrame, parts: Sequence[int] | None = None) -> None:
        """Overwrite the given partitions (all by default) with the matching ``rows``."""
        if parts is None:
            parts = list(self._current_paths())
        else:
            rows = rows.where(col(self._column).isin(list(parts)))

        def write_partitions(path: str) -> None:
            rows.to(self._schema).write.partitionBy(self._column).parquet(path)
            for partition in parts:
                Folder(self._spark, f"{path}/{self._column}={partition}").create()

        self._folder.publish(_next_version(self._folder), write_partitions)


class BatchLog:
    """An append-only dataset with one ``batch_id=N`` folder per batch, in ascending order.

    Each batch also adds an empty marker folder to a page of ``_index``. A streaming job queries
    only the latest batches, so it lists a page or two however long it has been running. Batches
    below the retention cutoff that ``retain`` records in ``_kept`` are treated as expired, even if
    their folders still exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._index = self._folder / "_index"
        self._kept = self._folder / "_kept"
        self._last_page = 0
        self.schema = to_nullable_schema(schema)

    def batch_ids(self) -> list[int]:
        """Return the ids of all retained batches."""
        cutoff = self.kept_from()
        return [n for n in self._folder.numbers(BATCH_ID) if n >= cutoff]

    def newest_ids(self, before: int | None = None) -> Iterator[int]:
        """Return the retained ids below ``before`` in descending order, listing pages lazily."""
        cutoff = self.kept_from()
        pages = (
            map(self._page, self._pages()[::-1])
            if self._index.exists()
            else [self._folder]
        )
        ids = (n for page in pages for n in page.numbers(BATCH_ID)[::-1])
        return (
            n
            for n in takewhile(lambda n: n >= cutoff, ids)
            if before is None or n < before
        )

    def has(self, batch_id: int) -> bool:
        return next(self.newest_ids(batch_id + 1), None) == batch_id

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Append a batch unless it already exists. Return whether ``rows`` were written."""
        return self.add(
            batch_id, rows.to(self.schema).write.options(**SNAPPY_OPTIONS).parquet
        )

    def append_measured(
        self, batch_id: int, rows: DataFrame, **aggregates: str
    ) -> dict[str, Any]:
        """Append a batch and return its SQL aggregates, observed during the write if it is new."""
        observed_df, observation = observe_metrics(rows, **aggregates)
        if self.append(batch_id, observed_df):
            return observation.get
        return dict(
            zip(
                aggregates,
                self.batch(batch_id).selectExpr(*aggregates.values()).first(),
            )
        )

    def sync(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append the ``rows`` not yet in the log as ``batch_id``, which defaults to the next id."""
        batch_ids = self.batch_ids()
        missing_rows = (
            find_missing_rows(rows, self.read().drop(BATCH_ID)) if batch_ids else rows
        )
        if missing_rows is not None:
            self.append(
                self.next_batch_id() if batch_id is None else batch_id, missing_rows
            )

    def next_batch_id(self) -> int:
        return next(self.newest_ids(), -1) + 1

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._spark.read.schema(self.schema).parquet(self.path_of(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all retained ones by default) with a ``batch_id`` column."""
        paths = [
            self.path_of(n)
            for n in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        schema = with_batch_id(self.schema)
        if not paths:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def follow(self) -> DataFrame:
        """Read the log as a stream, starting from the first retained batch."""
        reader = self._spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        stream = reader.parquet(self._folder.create().path)
        cutoff = self.kept_from()
        batch_id_expr = (
            f"bigint(regexp_extract(_metadata.file_path, '{BATCH_ID}=([^/]+)/[^/]+$'))"
        )
        return (
            stream
            if cutoff == MIN_BATCH_ID
            else stream.where(f"{batch_id_expr} >= {cutoff}")
        )

    def kept_from(self) -> int:
        return max(self._kept.numbers("from"), default=MIN_BATCH_ID)

    def mark_for(self, needed_from: int) -> int:
        """Return the cutoff for ``retain``. The latest batch is retained, as it may be replayed."""
        cutoff = self.kept_from()
        return max(cutoff, min(needed_from, next(self.newest_ids(), cutoff)))

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire the batches before ``needed_from`` and return all folders eligible for deletion."""
        cutoff = self.mark_for(needed_from)
        if next(self.newest_ids(cutoff), None) is not None:
            (self._kept / f"from={cutoff}").create()
        *full_pages, last_page = self._pages()
        retained_pages = (
            n for n in full_pages if self._page(n).numbers(BATCH_ID)[-1] >= cutoff
        )
        if first_page := next(retained_pages, last_page):
            (self._kept / f"page={first_page}").create()
        return [
            *find_superseded_partitions(self._folder, BATCH_ID, cutoff, "changes"),
            *find_superseded_partitions(self._index, "page", first_page, "bookkeeping"),
            *find_superseded_partitions(self._kept, "page", first_page, "bookkeeping"),
            *find_superseded_partitions(
                self._kept, "from", self.kept_from(), "bookkeeping"
            ),
            *abandoned(self._folder),
        ]

    def path_of(self, batch_id: int) -> str:
        return f"{self._folder.path}/{BATCH_ID}={batch_id}"

    def add(self, batch_id: int, write: Callable[[str], None]) -> bool:
        """Like ``append``, but write the batch by calling ``write`` with a target path."""
        name = f"{BATCH_ID}={batch_id}"
        latest_id = next(self.newest_ids(), None)
        is_new = not (self._folder / name).exists()
        if latest_id is None or batch_id > latest_id:
            self._folder.publish(name, write)
            self._enter_in_index(batch_id)
        elif not self.has(batch_id):
            raise ValueError(
                f"batch {batch_id} comes too late: {latest_id} has been applied"
            )
        return is_new

    def _enter_in_index(self, batch_id: int) -> None:
        def write_first_page(path: str) -> None:
            for existing_id in self.batch_ids():
                Folder(self._spark, f"{path}/page=0/{BATCH_ID}={existing_id}").create()

        if not self._index.exists():
            self._folder.publish("_index", write_first_page)
            return
        last_page = self._pages()[-1]
        is_full = len(self._page(last_page).numbers(BATCH_ID)) >= _PAGE_BATCHES
        (self._page(last_page + is_full) / f"{BATCH_ID}={batch_id}").create()

    def _page(self, page_number: int) -> Folder:
        return self._index / f"page={page_number}"

    def _pages(self) -> range:
        """Return the range of retained pages, using exponential search from the last known page."""
        first_page = max(self._kept.numbers("page"), default=0)
        last_page = max(first_page, self._last_page)
        step = 1
        while step:
            page_exists = self._page(last_page + step).exists()
            last_page, step = (
                (last_page + step, step * 2) if page_exists else (last_page, step // 2)
            )
        self._last_page = last_page
        return range(first_page, last_page + 1)
