"""Tests that each pipeline stage affects exactly the documents it targets."""

import corpus_pipeline
from kinpath.llm.sources import DOCUMENTS
from kinpath.storage.scratch import materialize
from tests.llm.support import (
    make_documents,
    make_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_as_dict, collect_sorted_rows


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    passage = make_text(100, 7)
    question = make_text(101, 2)
    texts = {
        1: f"{make_text(1, 20)} {passage}",
        2: make_text(2, 20),
        3: " ### ".join(make_text(3).split()),
        4: None,
        5: f"{make_text(2, 20)} Again.",
        6: f"{make_text(6)} {passage}",
        7: passage,
        8: f"{make_text(8)} {question}",
    }
    rows = [(n, text, "en", None, text and len(text)) for n, text in texts.items()]
    tables = {
        "documents": rows,
        "labels": [(1, 1), (3, 0)],
        "benchmark": [(0, question)],
    }
    data_dir = write_corpus(tmp_path, tables)

    docs, ids_per_stage = with_conflicting_columns(DOCUMENTS.load(spark, data_dir)), []
    *filters, (_, packing) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_per_stage.append(sorted(collect_as_dict(docs, "doc_id", "text")))
    assert ids_per_stage == [
        [1, 2, 5, 6, 7, 8],
        [1, 2, 6, 7, 8],
        [1, 2, 6, 8],
        [1, 2, 6],
    ]
    assert collect_as_dict(docs, "doc_id", "text") == {
        1: texts[1],
        2: texts[2],
        6: make_text(6),
    }
    assert docs.where("n_chars != length(text)").isEmpty()
    assert {piece.doc_id for piece in packing(spark, docs, data_dir).collect()} == {
        1,
        2,
        6,
    }


def test_downstream_stages_accept_null_and_empty_texts(spark, odd_corpus_tables):
    docs = make_documents(spark, [None, None, "", " "])
    _, *filters, (_, packing) = corpus_pipeline.STAGES
    for _, stage in filters:
        assert collect_sorted_rows(
            stage(spark, docs, odd_corpus_tables)
        ) == collect_sorted_rows(docs)
    pieces = packing(spark, docs, odd_corpus_tables)
    assert collect_sorted_rows(pieces, "doc_id", "length") == [(n, 1) for n in range(4)]


def test_handles_edge_case_rows(spark, odd_corpus_tables):
    pieces = corpus_pipeline.run(spark, odd_corpus_tables).where("piece = 0").collect()
    expected = [-(2**63), 14, 16, 18, 30, 30, 2**63 - 1, None]
    assert sorted((piece.doc_id for piece in pieces), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_tables(spark, empty_corpus_tables):
    assert corpus_pipeline.run(spark, empty_corpus_tables).isEmpty()
