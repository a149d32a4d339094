"""Retention utilities for expiring batches that no reader still needs.

Retention never deletes data. A dataset first persists any state that must outlive its old batches,
then records a watermark below which nothing is read again, and finally lists the folders its owner
may delete. Each step is a single rename or folder creation, so a run can be safely interrupted or
retried at any point.
"""

from functools import partial
from typing import Literal, NamedTuple, Protocol, runtime_checkable

from pyspark.sql import SparkSession

from kinpath.parallel import run_concurrently
from kinpath.storage.files import Folder

MIN_BATCH_ID = -(2**63)
_MAX_BATCH_ID = 2**63 - 1


class ExpiredFolder(NamedTuple):
    """A folder that will not be read again and is safe to delete."""

    kind: Literal["changes", "snapshot", "bookkeeping"]
    path: str


@runtime_checkable
class SupportsRetention(Protocol):
    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Keep all batches from ``needed_from`` onward intact, and always keep the latest one.

        Return every folder that is now safe to delete. The watermark never moves backward.
        """


def apply_retention(
    spark: SparkSession, needed_from: int, *datasets: SupportsRetention
) -> list[ExpiredFolder]:
    """Call ``retain`` on several datasets concurrently and return all expired folders."""
    results = run_concurrently(
        spark, *(partial(dataset.retain, needed_from) for dataset in datasets)
    )
    return [folder for folders in results for folder in folders]


def find_superseded_partitions(
    folder: Folder, column: str, cutoff: int, kind: str
) -> list[ExpiredFolder]:
    """List the ``column=n`` partition folders with ``n`` less than ``cutoff``."""
    expired_values = (n for n in folder.numbers(column) if n < cutoff)
    return [ExpiredFolder(kind, f"{folder.path}/{column}={n}") for n in expired_values]


def abandoned(folder: Folder) -> list[ExpiredFolder]:
    """List the staging folders left by failed writes. Assumes ``folder`` has no active writer."""
    return [ExpiredFolder("bookkeeping", path) for path in folder.unpublished()]


class ReaderOffsets:
    """Tracks each named reader's offset in a store. Retention keeps what the slowest one needs."""

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        self._folder = Folder(spark, f"{store_path}/_readers")

    def advance(self, name: str, needed_from: int) -> None:
        """Commit the oldest batch id a reader needs. An offset below its current one is ignored."""
        if not (name.isascii() and name.replace("-", "_").isidentifier()):
            raise ValueError(
                f"a reader's name takes letters, digits and dashes, unlike {name!r}"
            )
        (self._folder / f"reader={name}/needs={needed_from}").create()

    def retire(self, name: str) -> None:
        """Record that a reader no longer needs any batches."""
        self.advance(name, _MAX_BATCH_ID)

    def position(self, name: str) -> int:
        """Return the oldest batch id that the given reader needs."""
        return max(
            (self._folder / f"reader={name}").numbers("needs"), default=MIN_BATCH_ID
        )

    def low_water_mark(self) -> int | None:
        """Return the oldest batch id that any reader needs, or None if there are no readers."""
        return min(map(self.position, self._names()), default=None)

    def outdated_notes(self) -> list[ExpiredFolder]:
        offsets = (
            (self._folder / f"reader={name}", self.position(name))
            for name in self._names()
        )
        return [
            expired
            for folder, offset in offsets
            for expired in find_superseded_partitions(
                folder, "needs", offset, "bookkeeping"
            )
        ]

    def _names(self) -> list[str]:
        return [
            name.removeprefix("reader=")
            for name in self._folder.names(r"reader=[\w-]+")
        ]
