from __future__ import annotations

import pytest

from reloadable.llm import queries
from reloadable.sources.datasets import read_dataset
from tests.support import bag, run_duckdb_query


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, medium_data, query):
    expected = run_duckdb_query(
        medium_data, getattr(queries, f"{query.__name__.upper()}_SQL")
    )
    result_df = query(spark, medium_data)
    assert result_df.columns == expected.column_names
    assert bag(result_df) == bag(expected)


def test_toxicity_f1_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.score_toxicity(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(read_dataset(spark, data_dir, "labels"), "doc_id")
    (f1,) = labelled_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()
    assert f1 > 0.85


def test_language_predictions_match_labels_and_cover_all_pages(spark, medium_data):
    predictions_df = queries.identify_languages(spark, medium_data)
    labelled_df = predictions_df.join(
        read_dataset(spark, medium_data, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(language = lang))").first()[0] > 0.95
    assert (
        predictions_df.where("page_id IS NOT NULL").count()
        == read_dataset(spark, medium_data, "pages").count()
    )


def test_flags_all_verbatim_benchmark_matches_as_contaminated(spark, medium_data):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_ids = bag(run_duckdb_query(medium_data, sql))
    flagged_ids = bag(
        queries.find_benchmark_leaks(spark, medium_data)
        .where("contaminated")
        .select("doc_id")
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and flagged_ids.total() < 2 * verbatim_ids.total()
    )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (queries.deduplicated_passages, "documents"),
        (queries.source_mix, "documents"),
        (queries.url_verdicts, "pages"),
        (queries.fluency_scores, "documents"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, small_data, query, dataset):
    input_df = read_dataset(spark, small_data, dataset)
    key_column = input_df.columns[0]
    assert bag(query(spark, small_data).select(key_column)) == bag(
        input_df.select(key_column)
    )
