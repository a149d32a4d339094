"""Synthetic texts and tables for testing the corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_table

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": dict(
        doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
    ),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
    "benchmark": dict(item_id=_LONG, text=_TEXT),
    "labels": dict(doc_id=_LONG, quality=pa.int32()),
}

# Column names that the operators use internally or add to their input.
_CONFLICTING_COLUMNS = (
    "key row found best cuts hash node group words number host path kept score n_words offset "
    "digest payload subtrees matches original _salt"
).split()


def make_sentence(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "é"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_text(seed: int, num_sentences: int = 10) -> str:
    """Generate a text of nine-word sentences. Texts with different seeds share no sentences."""
    rng = random.Random(seed)
    return " ".join(make_sentence(rng, 9) for _ in range(num_sentences))


def make_templated_texts(count: int, values: int, seed: int = 6) -> list[str]:
    """Generate 120-word texts that differ only in 12 slots, each with ``values`` variants."""
    rng = random.Random(seed)
    return [
        " ".join(
            f"w{n}" if n % 10 != 5 else f"w{n}-{rng.randrange(values)}"
            for n in range(120)
        )
        for _ in range(count)
    ]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as id."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return make_table(spark, pairs, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in _CONFLICTING_COLUMNS}
    )


def write_corpus(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def odd_corpus() -> dict[str, list[tuple]]:
    """Return tables with nulls in all columns, duplicate rows and ids, and empty and long texts."""
    texts = [
        None,
        "",
        " \t\n\x0b",
        "one",
        "ONE",
        "É",
        "é",
        "!!!",
        "a\x00b c\x01",
        "a\u00a0b\x1cc",
    ]
    texts += [
        "\u212a İ 🌳 cc by nc CC-BY-NC",
        "x\r\nx\r\nx\n\n\nx",
        "a a a a a",
        "x" * 5000,
    ]
    texts += [
        make_text(1),
        make_text(1),
        make_text(1).upper(),
        make_text(1) + " More.",
        make_text(2, 3000),
    ]
    texts += [
        f"{make_text(3)}\nUnder the MIT license; Apache License, Version 2.0\n{make_text(50, 2)}"
    ]
    documents = [
        (n, text, ["en", "de", None][n % 3], None, None) for n, text in enumerate(texts)
    ]
    documents += [(30, make_text(4), "en", "web", 7)] * 3 + [
        (30, make_text(5), "de", "web", 7)
    ]
    documents += [
        (None, make_text(6), "en", None, 0),
        (None, make_text(4), None, None, 0),
    ]
    documents += [
        (-(2**63), make_text(7), "en", "", 1),
        (2**63 - 1, make_text(8), "en", "", 1),
    ]

    urls = [
        None,
        "",
        "no scheme/net/",
        "://",
        "http://NET",
        "http://a.net?x=/",
        "http://a.NET/",
    ]
    urls += [
        "http://www.example.net/en/a#b",
        "http://myexample.net/en/",
        "http://example.net/EN/",
    ]
    urls += [
        "x://example.com/de/://a.org/fr/",
        "http://a.org:80/fr/",
        "http://É.org/fr/\r\n b",
    ]
    urls += ["http://big-casino.com/", "http://big-casino.org/fr/", "http://roads.com/"]
    htmls = [
        None,
        "",
        "<p>é🌳</p>",
        "<p>é🌳</p>",
        "\r\n\r\nWARC/1.1\r\n",
        "<b>" + make_text(9, 9000),
    ]
    pages = [(n, url, htmls[n % len(htmls)]) for n, url in enumerate(urls)]

    items = [
        (10, make_text(50, 2)),
        (9, make_text(50, 2)),
        (9, "One!"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    return {
        "documents": documents,
        "pages": pages + pages[-2:],
        "benchmark": items + [(None, "é"), (5, "a a"), (5, "a a")],
        "labels": [
            (14, 1),
            (14, 1),
            (19, 1),
            (12, 0),
            (0, 0),
            (None, 1),
            (30, None),
            (99, 0),
        ],
    }
