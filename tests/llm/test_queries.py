"""Compare query results on the generated corpus with their reference SQL."""

import pytest

from rollcall.llm import queries, sql

SQL_BY_QUERY = {
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.repeated_lines: sql.REPEATED_LINES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(corpus, query):
    corpus.assert_matches(query, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [queries.page_main_text, queries.benchmark_overlap, queries.encoded_documents],
)
def test_row_wise_queries_do_not_shuffle(corpus, model_path, capsys, query):
    corpus.run(query).explain()
    assert "Exchange" not in capsys.readouterr().out
