"""Corpus input tables and vocabulary file lookup."""

import os
from pathlib import Path

from kinpath.sources.catalog import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = InputTable("pages", "page_id BIGINT, url STRING, html STRING")
BENCHMARK = InputTable("benchmark", "item_id BIGINT, text STRING")
LABELS = InputTable("labels", "doc_id BIGINT, quality INT")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
)


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
