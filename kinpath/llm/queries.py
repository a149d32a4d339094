"""Queries that apply each operator to a full table, with the signature ``(spark, data_dir)``.

``queries_sql`` provides reference queries for the tests, where the result is expressible in SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, size

from kinpath.llm.decontamination import find_contamination
from kinpath.llm.language import fit_language_model, identify_languages, read_pieces
from kinpath.llm.license_texts import BASE_PHRASES
from kinpath.llm.licenses import scan_licenses
from kinpath.llm.minhash import MinHash
from kinpath.llm.near_duplicates import near_duplicate_groups
from kinpath.llm.packing import pack_pieces
from kinpath.llm.piece_codec import decode_ids, encode_texts
from kinpath.llm.piece_model import PieceModel
from kinpath.llm.quality import fit_line_model, evaluate_quality
from kinpath.llm.repeated_spans import remove_repeated_spans
from kinpath.llm.site_templates import extract_main_text
from kinpath.llm.sources import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PAGES,
    resolve_vocabulary_file,
)
from kinpath.llm.tokens import tokenize_pieces
from kinpath.llm.url_filter import (
    UrlRule,
    evaluate_urls,
    rule_table,
    find_suspect_hosts,
)
from kinpath.llm.warc import Archive
from kinpath.storage.scratch import new_scratch_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans from each document and report how much text was removed."""
    return remove_repeated_spans(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed_spans").cast("bigint").alias("n_removed_spans"),
        "n_removed_chars",
        (col("n_removed_chars") > 0).alias("has_repeats"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(PAGES.load(spark, data_dir))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return find_contamination(documents, BENCHMARK.load(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 2-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), MinHash(shingle_words=2)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new archive with deduplicated payloads and read the records back."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write(PAGES.load(spark, data_dir))
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``. If no rule matches, block only suspect hosts."""
    pages = PAGES.load(spark, data_dir).select("page_id", "url")
    return evaluate_urls(
        pages, rule_table(spark, URL_RULES), find_suspect_hosts(pages)
    ).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    documents = DOCUMENTS.load(spark, data_dir)
    pieces = tokenize_pieces(
        documents, resolve_vocabulary_file(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line model to the labels and return each document's metrics and ``kept`` flag."""
    documents = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    model = fit_line_model(documents, LABELS.load(spark, data_dir))
    return evaluate_quality(documents, model).drop("text", "boilerplate_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training for evaluation."""
    held_out = expr("crc32(string(doc_id)) % 5 <=> 0")
    documents = DOCUMENTS.load(spark, data_dir).withColumn("held_out", held_out)
    pieces = read_pieces(resolve_vocabulary_file(LANGUAGE_VOCABULARY))
    model = fit_language_model(
        documents.where("doc_id IS NOT NULL AND NOT held_out"), pieces
    )
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document cites and the positions of its base phrase matches."""

    def labels_sql(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    scanned = scan_licenses(DOCUMENTS.load(spark, data_dir))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        f"{labels_sql('base')} AS base_labels",
        f"{labels_sql('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = PieceModel.read(resolve_vocabulary_file(PIECE_MODEL))
    encoded = encode_texts(DOCUMENTS.load(spark, data_dir), model).select(
        "doc_id", "ids"
    )
    return decode_ids(encoded, model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
