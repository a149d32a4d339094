"""Tests for corpus queries against reference SQL on sample, edge-case and empty tables.

Only the columns returned by the reference SQL are compared.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kinpath.llm import queries, queries_sql
from kinpath.storage.scratch import materialize
from tests.support import assert_matches_sql, connect_duckdb

TABLE_FIXTURES = ["sample_tables", "odd_corpus_tables", "empty_corpus_tables"]

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.contamination: queries_sql.CONTAMINATION,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.document_quality: queries_sql.QUALITY_MEASURES,
    queries.document_licenses: queries_sql.BASE_LICENSE_PHRASES,
    queries.span_dedup: "SELECT doc_id FROM documents",
    queries.document_languages: "SELECT doc_id FROM documents",
    queries.main_text: "SELECT page_id, url FROM pages",
}
CASES = {
    f"{query.__name__}-{tables}": (query, tables)
    for query in REFERENCE_SQL
    for tables in TABLE_FIXTURES
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases in a small thread pool, since each mostly uses a single core."""
    data_dirs = {tables: request.getfixturevalue(tables) for tables in TABLE_FIXTURES}

    def compare(query, tables) -> None:
        sql = REFERENCE_SQL[query]
        data_dir = data_dirs[tables]
        sql_columns = connect_duckdb(data_dir).sql(sql).columns
        assert_matches_sql(
            materialize(query(spark, data_dir)).select(sql_columns), sql, data_dir
        )

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, *CASES[case]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
