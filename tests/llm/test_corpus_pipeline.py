from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from journeylens.llm.recipe import read_table
from tests.llm.corpus import split_words


def test_each_stage_consumes_previous_stage_output(
    spark, odd_corpus, tokenizer, tmp_path
):
    chunks = corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == read_table(spark, odd_corpus, "documents").dtypes
        for stage_df in stage_dfs
    )
    filtered, cleaned, deduplicated, mixed = (
        stage_df.collect() for stage_df in stage_dfs
    )

    clean_ids = set(range(40))
    low_quality_ids = set(range(40, 52))
    duplicate_ids = {52, 54}
    assert {row.doc_id for row in filtered} & (
        clean_ids | low_quality_ids | duplicate_ids
    ) == clean_ids | duplicate_ids
    assert {row.doc_id for row in cleaned} == {row.doc_id for row in filtered}
    assert all(
        "rights" not in row.text and row.n_chars == len(row.text) for row in cleaned
    )
    assert {row.doc_id for row in deduplicated} & (
        clean_ids | duplicate_ids
    ) == clean_ids
    assert set(mixed) <= set(deduplicated) <= set(cleaned)
    assert max(Counter(mixed).values()) in (2, 3)
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        sum(len(split_words(row.text)) for row in deduplicated), rel=0.06
    )

    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for chunk in chunks:
        packed_token_counts[chunk.doc_id] += chunk.length
    for row in mixed:
        expected_token_counts[row.doc_id] += (
            len(tokenizer.encode(row.text, add_special_tokens=False).ids) + 1
        )
    assert packed_token_counts.keys() == expected_token_counts.keys()
    assert all(
        packed_token_counts[doc_id] == expected_token_counts[doc_id]
        for doc_id in clean_ids
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_duplicate_rows_null_ids_and_extra_columns(
    spark, odd_corpus, name, stage
):
    docs_df = read_table(spark, odd_corpus, "documents")
    conflicting_cols = dict.fromkeys(
        ["score", "doc", "row", "size", "position", "n_dropped", "phase"], F.lit("x")
    )
    input_df = (
        docs_df.union(docs_df)
        .union(docs_df.withColumn("doc_id", F.lit(None)))
        .withColumns(conflicting_cols)
    )
    result_df = stage(spark, input_df, odd_corpus)
    assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    assert len(result_df.collect()) >= 40


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
