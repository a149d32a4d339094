"""Column expressions shared across operators."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

# Matches a sequence of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The document key's type as read back from a table. Any mismatch, even in nullability, would add a
# cast to the join key and cause an extra shuffle in the next step.
KEY_TYPE = "STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, treating null as an empty string."""
    return translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)


def normalized_words(text: Column | str) -> Column:
    """Tokenize ``text`` into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment, or an empty string if there is none."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def document_key() -> Column:
    """Build a ``key`` column that identifies documents even if their ids are null or duplicated.

    Rows with the same id and text are the same document. Keys sort by id, with null ids last.
    """
    fields = struct(isnull("doc_id"), coalesce("doc_id", lit(0)), xxhash64("text"))
    return fields.cast(KEY_TYPE).alias("key")


def doc_id_from_key(key_col: str) -> Column:
    """Extract the nullable document id from a ``document_key`` column."""
    return when(~col(f"{key_col}.unnamed"), col(f"{key_col}.doc_id"))


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``key, row``, nesting the input columns in ``row`` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, appending or replacing columns with ``extra_columns``."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def literal_struct_array(rows: Iterable[tuple], schema: str) -> Column:
    """Build a literal array of structs from a small number of rows."""
    structs = [struct(*map(lit, row)) for row in rows]
    return array(*structs).cast(f"ARRAY<STRUCT<{schema}>>")


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )
