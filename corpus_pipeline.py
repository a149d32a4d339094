"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages but the last preserve the input columns, including extra ones. Empty input produces empty
output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from kinpath.llm.columns import unpack_rows
from kinpath.llm.decontamination import drop_contaminated
from kinpath.llm.near_duplicates import drop_near_duplicates
from kinpath.llm.packing import pack_pieces
from kinpath.llm.quality import drop_low_quality, fit_line_model
from kinpath.llm.queries import PACKING_TOKENIZER, SEQUENCE_LENGTH
from kinpath.llm.repeated_spans import remove_repeated_spans
from kinpath.llm.sources import BENCHMARK, DOCUMENTS, LABELS, resolve_vocabulary_file
from kinpath.llm.tokens import tokenize_pieces
from kinpath.session import session_builder
from kinpath.storage.scratch import apply_materialized_steps


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or mostly boilerplate documents, including those with null text.

    The line model is fitted on the stored documents because the labels refer to them.
    """
    model = fit_line_model(DOCUMENTS.load(spark, sf_dir), LABELS.load(spark, sf_dir))
    return drop_low_quality(docs, model)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on 5-word shingles), keeping each group's smallest id.

    Null ids sort last. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans after their first occurrence and drop documents that become empty.

    Texts that were already null or empty are kept. Rows with the same id are not deduplicated
    against each other.
    """
    updated_columns = [name for name in ("text", "n_chars") if name in docs.columns]
    packed = docs.select("doc_id", *updated_columns, struct("*").alias("row"))
    deduplicated = remove_repeated_spans(packed).where(
        "n_removed_chars = 0 OR text != ''"
    )
    return unpack_rows(deduplicated, {name: col(name) for name in updated_columns})


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into pieces of token ``ids`` and pack them into 2,048-token sequences.

    Null text produces only an end token. ``assemble_sequences`` concatenates each sequence's pieces.
    """
    pieces = tokenize_pieces(
        docs, resolve_vocabulary_file(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and deleted once the next stage's is written.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_materialized_steps(DOCUMENTS.load(spark, sf_dir), steps)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
