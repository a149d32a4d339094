"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kinpath.sources.text_records import TextFormat, parse_lines, text_format

FileFormat = str | TextFormat


@dataclass(frozen=True)
class InputTable:
    """An input table definition. The schema is never inferred, so reading triggers no Spark job.

    CSV and JSON Lines files go through ``parse_lines``, which flags malformed records and sets
    their fields to null. A record missing a ``required`` value is treated as malformed.
    """

    name: str
    schema: str
    required: tuple[str, ...] = ()

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load this table by name from a directory of Parquet tables."""
        return self.read(spark, self.path_in(data_dir))

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        file_format: FileFormat = "parquet",
        **options: str,
    ) -> DataFrame:
        return self._open(spark.read.options(**options), path, file_format)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = "parquet",
        **options: str,
    ) -> DataFrame:
        """Stream files from ``path`` recursively, passing ``options`` to the file source."""
        reader = spark.readStream.option("recursiveFileLookup", "true").options(
            **options
        )
        return self._open(reader, path, file_format)

    def _open(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str | list[str],
        file_format: FileFormat,
    ) -> DataFrame:
        if line_format := text_format(file_format):
            return parse_lines(
                reader.format("text").load(path),
                line_format,
                self.schema,
                self.required,
            )
        return reader.schema(self.schema).format(file_format).load(path)


EDGE_RECORDS = InputTable(
    "edge_records", "seq BIGINT, child_id STRING, parent_id STRING", required=("seq",)
)
EDGE_LOG = InputTable(
    "edge_log",
    f"{EDGE_RECORDS.schema}, sent_at TIMESTAMP, batch_no INT",
    required=("seq", "batch_no"),
)
SOURCE_RECORDS = InputTable(
    "source_records",
    "record_offset BIGINT, record_key BINARY, record_value BINARY, sent_at TIMESTAMP",
    required=("record_offset",),
)
SOURCE_ARRIVALS = InputTable("source_arrivals", "record_offset BIGINT, batch_no INT")
DELIVERED_RECORDS = InputTable(
    "delivered_records", f"{SOURCE_RECORDS.schema}, batch_no INT"
)
PAIR_LINES = InputTable("pair_lines", "line_no BIGINT, line STRING")
MOVE_REQUESTS = InputTable(
    "move_requests", "request_id BIGINT, child_id STRING, parent_id STRING"
)
CHILD_FEED = InputTable(
    "child_feed",
    "record_offset BIGINT, parent_id STRING, child_id STRING, is_add BOOLEAN",
    required=("record_offset", "parent_id", "child_id", "is_add"),
)
LINEAGE_FEED = InputTable(
    "lineage_feed",
    "record_offset BIGINT, id STRING, lineage ARRAY<STRING>, published_at TIMESTAMP",
    required=("record_offset", "id"),
)
CATEGORY_DETAILS = InputTable(
    "category_details",
    "category_id STRING, display_name STRING, owner_team STRING, is_hidden BOOLEAN",
)
CATEGORY_VIEWS = InputTable(
    "category_views",
    "view_id BIGINT, category_id STRING, visitor_id BIGINT, viewed_at TIMESTAMP, dwell_ms INT",
)

# Only the key columns are read from the sales tables.
REGION = InputTable("region", "r_regionkey BIGINT")
NATION = InputTable("nation", "n_nationkey BIGINT, n_regionkey BIGINT")
CUSTOMER = InputTable("customer", "c_custkey BIGINT, c_nationkey BIGINT")
ORDERS = InputTable("orders", "o_orderkey BIGINT, o_custkey BIGINT")
