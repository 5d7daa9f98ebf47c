"""Test the built-in corpus queries against reference SQL and on edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

from journeylens.llm import plain_sql, queries
from journeylens.llm.recipe import read_table
from tests.comparison import assert_tables_equal
from tests.llm.corpus import query_duckdb

QUERIES_WITH_SQL = {
    queries.deduplicated_lines: plain_sql.DEDUPLICATED_LINES_SQL,
    queries.similar_documents: plain_sql.SIMILAR_DOCUMENTS_SQL,
    queries.similar_embeddings: plain_sql.SIMILAR_EMBEDDINGS_SQL,
    queries.quality_verdicts: plain_sql.TEXT_COUNTS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.curriculum_mix,
    queries.packed_sequences,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.token_shards,
]


@pytest.fixture(params=["medium_dir", "odd_corpus"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = query_duckdb(data_dir, QUERIES_WITH_SQL[query])
    assert_tables_equal(query(spark, data_dir).select(*expected.column_names), expected)


def test_url_rules_match_reference_sql_and_tree_classifies_unmatched_urls(
    spark, data_dir
):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.isnotnull("rule"), verdicts_df.verdict).alias("verdict"),
    )
    assert_tables_equal(
        rule_verdicts_df, query_duckdb(data_dir, plain_sql.URL_VERDICTS_SQL)
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_preserves_edge_case_documents(spark, odd_corpus, query):
    expected = {
        row.doc_id for row in read_table(spark, odd_corpus, "documents").collect()
    }
    assert {row.doc_id for row in query(spark, odd_corpus).collect()} == expected


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL, queries.url_verdicts]
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, medium_dir, query, label, least_accuracy
):
    held_out = (
        query(spark, medium_dir)
        .filter("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in held_out
    )
    assert (
        sum(row.predicted == row[label] for row in held_out)
        >= least_accuracy * len(held_out)
        > 0
    )
