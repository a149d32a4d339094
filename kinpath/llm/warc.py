"""Archive pages as WARC records in seekable Zstandard bundles, with a record index.

An archive is a directory. Tasks write ``bundles/*.warc.zst`` directly to it, using unique file names
for each attempt. The Parquet table ``index`` is committed by Spark and determines which bundles are
valid, so orphaned files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kinpath.llm.seekable_zstd import SeekableReader, SeekableWriter
from kinpath.llm.warc_records import decode_record, encode_record
from kinpath.llm.words import slice_by_bytes, use_small_batches
from kinpath.operators.joins import join_lookup_table
from kinpath.storage.files import Folder
from kinpath.storage.scratch import materialize, scratch_scope

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleLayout:
    """Bundle settings. Larger frames compress better; smaller ones make random access cheaper."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 256 << 20
    bundle_records: int = 100_000
    compression_level: int = 3


class Archive:
    """A WARC archive. Its path must be accessible to both Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._bundles = Folder(spark, path) / "bundles"
        self._index_path = f"{path}/index"

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        date: str = "1970-01-01T00:00:00Z",
        layout: BundleLayout = BundleLayout(),
    ) -> None:
        """Write one record per row, dated ``date``, with the UTF-8 encoded HTML as its payload.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
        largest ``page_id`` becomes a response and the others become revisits of it. Rows that tie
        for that id are all responses, and null ids sort lowest. Null HTML is stored as an empty
        payload, and null ids and URLs are read back as null. Duplicate rows are all stored, under
        the same record id. Archives are write-once; a second write raises an error.
        """
        bundles_uri = self._bundles.create().uri

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sub_batches = (
                batch[chunk]
                for batch in batches
                for chunk in slice_by_bytes(batch["payload"])
            )
            rows = chain.from_iterable(
                sub_batch.to_pylist() for sub_batch in sub_batches
            )
            for first_row in rows:
                yield _write_bundle(bundles_uri, chain([first_row], rows), date, layout)

        with scratch_scope(self._spark):
            records = _with_revisit_references(pages, min_revisit_bytes)
            index = records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))
            index.write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Return ``record_id, page_id, bundle, frame, offset, length``; offsets are per frame."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index_path
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given ``index`` rows (default: all), fetching only their frames.

        The result has ``record_id, page_id, url, record_type, refers_to`` (the page id of a
        revisit's response), ``payload_bytes, payload_digest`` and ``payload`` (null for revisits).
        """
        bundles_uri = self._bundles.uri

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = _file_system(bundles_uri)
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for bundle, bundle_entries in groupby(rows, itemgetter("bundle")):
                with fs.open_input_file(f"{path}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        records = (
                            reader.read(frame, e["offset"], e["length"])
                            for e in frame_entries
                        )
                        yield pa.RecordBatch.from_pylist(
                            [*map(decode_record, records)], _RECORD_SCHEMA
                        )

        location_cols = ["bundle", "frame", "offset", "length"]
        # Index entries are far smaller than their records, so Spark must not size partitions by them.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            (self.index() if entries is None else entries)
            .select(*location_cols)
            .repartition(
                num_partitions, "bundle", expr(f"frame DIV {_FRAMES_PER_READ}")
            )
            .sortWithinPartitions(*location_cols)
            .mapInArrow(read_records, from_arrow_schema(_RECORD_SCHEMA))
        )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the rows to encode, with each revisit referencing its original record.

    Digests are aggregated first, so pages are joined only against digests that have duplicates.
    """
    use_small_batches(pages)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", unhex(sha2("payload", 256)))
    records = payloads.withColumn("record_id", _record_id())
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, record_id)) AS original"),
            expr("count(*) AS copies"),
        )
        .where("copies > 1")
    )
    is_revisit = "original.page_id IS NOT NULL AND NOT page_id <=> original.page_id"
    return join_lookup_table(
        records, materialize(originals), "digest", "left"
    ).selectExpr(
        "record_id",
        "page_id",
        "url",
        "payload",
        f"IF({is_revisit}, original.record_id, NULL) AS original_id",
        f"IF({is_revisit}, original.page_id, NULL) AS refers_to",
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, so that task retries produce the same ids."""
    hex_digest = md5(to_json(struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_bundle(
    bundles_uri: str, rows: Iterator[dict], date: str, layout: BundleLayout
) -> pa.RecordBatch:
    """Write ``rows`` to a new bundle until it is full, and return their index entries."""
    fs, path = _file_system(bundles_uri)
    bundle_name = f"{uuid.uuid4().hex}.warc.zst"
    entries = []
    with fs.open_output_stream(f"{path}/{bundle_name}", compression=None) as file:
        writer = SeekableWriter(file, layout.frame_bytes, layout.compression_level)
        for row in rows:
            record = encode_record(row, date)
            frame, offset = writer.add(record)
            entries.append(
                (
                    row["record_id"],
                    row["page_id"],
                    bundle_name,
                    frame,
                    offset,
                    len(record),
                )
            )
            if (
                file.tell() >= layout.bundle_bytes
                or len(entries) >= layout.bundle_records
            ):
                break
        writer.finish()
    return pa.record_batch([*map(list, zip(*entries))], schema=_INDEX_SCHEMA)
