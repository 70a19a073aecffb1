"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the previous stage's output, which is materialized as Parquet in the shared
directory between stages. Every stage except the last preserves its input columns.
Nulls in any column, duplicate rows, extra columns and empty input are all supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.llm.decontamination import drop_contaminated
from reloadable.llm.jaccard_join import drop_near_duplicates
from reloadable.llm.language_id import fit_language_model
from reloadable.llm.queries import plan_training_mix
from reloadable.llm.secret_scan import fit_scanner
from reloadable.sources.datasets import read_dataset
from reloadable.storage import leaves_one_copy, written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the corpus languages with probability above 0.5.

    Drops texts that are null, empty or contain no letters. A missing label does not cause a drop.
    """
    return fit_language_model(docs).keep_identified(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest document id per group.

    Documents with no words or no id are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of a benchmark item. Null texts are retained."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped; other texts are unchanged."""
    return fit_scanner(docs).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, one row per document occurrence, with ``position`` first.

    Duplicate rows count as one document, documents with no words are excluded, and a null source
    is treated as its own source.
    """
    return plan_training_mix(docs).of(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


@leaves_one_copy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output stays materialized."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = written(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
