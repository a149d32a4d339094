"""Parse lines of the form ``child parent child parent ...``. Pairs are applied left to right."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, rtrim, split

from kinpath.functions.ids import is_valid_edge
from kinpath.operators.joins import join_lookup_table
from kinpath.sources.edge_log import get_rejected_updates
from kinpath.storage.scratch import materialize

# ASCII whitespace characters. Each one ends a token, so consecutive separators produce an empty id.
SEPARATORS = "\t\n\x0b\x0c\r "

PAIR_SEQ_TYPE = "STRUCT<line_no: BIGINT, pair_no: INT>"
PAIRS_SCHEMA = "line_no BIGINT, pair_no INT, child_id STRING, parent_id STRING"
REJECTED_INPUT_SCHEMA = f"{PAIRS_SCHEMA}, line STRING, reason STRING"

_IS_COMPLETE = "(size(tokens) % 2 = 0)"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no, line``, numbering lines from 1 across files in name order.

    Each task numbers the lines in its own blocks, so the cumulative sum needs one count per block.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "value AS line",
            "struct(_metadata.file_path, _metadata.file_block_start) AS block",
            "monotonically_increasing_id() AS position",
        )
    )
    block_offsets = (
        lines.groupBy("block")
        .agg(expr("count(*) AS lines"), expr("max(position) AS last"))
        .selectExpr("block", "sum(lines) OVER (ORDER BY block) - last AS shift")
    )
    lines_with_offsets = join_lookup_table(lines, materialize(block_offsets), "block")
    return lines_with_offsets.selectExpr("position + shift AS line_no", "line")


def _tokenize(lines: DataFrame) -> DataFrame:
    """Add a ``tokens`` column. A blank line has one empty token, which makes it incomplete."""
    trimmed = rtrim("line", lit(SEPARATORS))
    return lines.withColumn("tokens", split(trimmed, f"[{SEPARATORS}]"))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse complete lines into one ``line_no, pair_no, child_id, parent_id`` row per pair."""
    pair_numbers = f"IF({_IS_COMPLETE}, sequence(1, int(size(tokens) / 2)), NULL)"
    return (
        _tokenize(lines)
        .selectExpr("line_no", "tokens", f"explode({pair_numbers}) AS pair_no")
        .selectExpr(
            "line_no",
            "pair_no",
            "tokens[2 * pair_no - 2] AS child_id",
            "tokens[2 * pair_no - 1] AS parent_id",
        )
    )


def get_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are blank or have an odd token count. None of their pairs are accepted."""
    return _tokenize(lines).where(f"NOT {_IS_COMPLETE}").drop("tokens")


def get_accepted_pairs(lines: DataFrame) -> DataFrame:
    """Return the pairs that pass edge validation."""
    return parse_pairs(lines).where(is_valid_edge())


def get_rejected_input(lines: DataFrame) -> DataFrame:
    """Return incomplete lines and pairs that misuse a reserved id, with line number and reason."""
    incomplete = get_incomplete_lines(lines).withColumn(
        "reason", lit("incomplete_line")
    )
    return get_rejected_updates(parse_pairs(lines)).unionByName(
        incomplete, allowMissingColumns=True
    )


def pair_updates(pairs: DataFrame) -> DataFrame:
    """Convert accepted pairs to updates, using the line number and pair number as ``seq``."""
    return pairs.selectExpr("struct(line_no, pair_no) AS seq", "child_id", "parent_id")
