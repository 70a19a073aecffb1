from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reloadable import storage
from reloadable.llm import language_id
from reloadable.operators import joins
from tests.llm.support import DOCUMENTS_SCHEMA, TextGenerator, add_conflicting_columns

TEXT_GENERATOR = TextGenerator(16)
BENCHMARK_ITEM = TEXT_GENERATOR.text(30)
# Dummy value for testing; not a real credential.
SECRET = "0f1e2d3c4b5a69788796a5b4"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    clean_texts = [TEXT_GENERATOR.text(80) for _ in range(30)]
    texts = dict(enumerate(clean_texts)) | {30: TEXT_GENERATOR.text(60_000)}
    texts |= {100: None, 101: "", 102: "совсем другой язык и другие буквы"}
    texts |= {200: clean_texts[0], 201: TEXT_GENERATOR.edited(clean_texts[1], 1)}
    texts |= {
        300: f"{TEXT_GENERATOR.text(50)} {BENCHMARK_ITEM}",
        400: f"{TEXT_GENERATOR.text(50)} token={SECRET}",
    }
    rows = [
        (i, text, None if i % 3 == 0 else "xx", f"s{i % 2}", None)
        for i, text in texts.items()
    ]
    rows += [rows[5], (None, TEXT_GENERATOR.text(40), None, None, None)]
    path = tmp_path_factory.mktemp("corpus")
    add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run with broadcast joins enabled, then disabled to simulate a corpus too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(
            joins, "broadcast_size", lambda _: F.lit(joins.MAX_BROADCAST_BYTES + 1)
        )
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_each_stage_affects_only_expected_rows(spark, folder, either_join):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, affected_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, storage.written(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        affected_ids[name] = {row.doc_id for row in input_df.exceptAll(docs).collect()}
    assert affected_ids == {
        "language_id": {100, 101, 102},
        "jaccard_join": {5, 200, 201},
        "decontamination": {300},
        "secret_scan": {400},
    }
    (redacted,) = docs.where("doc_id = 400").collect()
    assert redacted.text.endswith("token=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert docs.count() == 33


def test_rejected_rows_are_deduplicated_before_join(spark, folder, monkeypatch):
    join_inputs = []
    monkeypatch.setattr(
        language_id, "broadcast_if_small", lambda df: join_inputs.append(df) or df
    )
    rows = [
        (1, TEXT_GENERATOR.text(80), "xx", "s", None),
        *[(None, "", None, "s", None)] * 500,
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), folder
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert [df.count() for df in join_inputs] == [1]


def test_run_mixes_only_retained_documents_and_deletes_intermediate_data(
    spark, folder, tmp_path, monkeypatch
):
    storage.shared_folder(spark)
    monkeypatch.setattr(
        storage, "shared_folder", lambda _: storage.StoragePath(spark, str(tmp_path))
    )
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert (
        {30, 400, None} <= {row.doc_id for row in mixed_rows} <= {*range(31), 400, None}
    )
    assert not any(SECRET in row.text for row in mixed_rows)
    assert len(list(tmp_path.glob("written_*"))) == 1 and not any(
        tmp_path.glob("pinned_*")
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), folder).isEmpty()
