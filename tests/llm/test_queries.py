"""Test the corpus queries against their reference SQL."""

import duckdb
import pytest

from pitscore.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_exports, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{sample_exports}/{name}.parquet'"
            )
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, sample_exports), expected)


def test_flags_all_documents_containing_benchmark_items(spark, sample_exports):
    docs = queries.read_table(spark, sample_exports, "documents").collect()
    benchmark_items = queries.read_table(spark, sample_exports, "benchmark").collect()
    expected_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text in doc.text for item in benchmark_items)
    }
    report = queries.benchmark_contamination(spark, sample_exports).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(expected_ids)
    )
