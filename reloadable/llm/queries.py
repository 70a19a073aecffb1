"""Example queries that run each corpus operator on a full dataset from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.llm.common.markup import extract_declared_language, extract_visible_text
from reloadable.llm.decontamination import find_leaks
from reloadable.llm.jaccard_join import jaccard_components
from reloadable.llm.language_id import fit_language_model
from reloadable.llm.lm_scoring import fit_masked_model
from reloadable.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    plan_fair_mix,
    compute_document_sizes,
)
from reloadable.llm.passage_dedup import remove_duplicate_passages
from reloadable.llm.secret_scan import BASE_PATTERNS, LEARNED, fit_scanner
from reloadable.llm.top_k import ImpactIndex, quantise_vectors
from reloadable.llm.toxicity import fit_toxicity
from reloadable.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_segmenter,
    classify_urls,
)
from reloadable.sources.datasets import read_dataset
from reloadable.storage import leaves_one_copy

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by integer inner product."""
    vectors = quantise_vectors(read_dataset(spark, data_dir, "embeddings"), scale=64)
    return ImpactIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


NEAREST_VECTORS_SQL = """
WITH points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS impacts
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.impacts, other.impacts)::BIGINT AS score
    FROM points AS query JOIN points AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and report the removed spans."""
    return remove_duplicate_passages(read_dataset(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_dataset(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, read_dataset(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("mentions").alias("n_mentions"),
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and at most 2 epochs."""
    doc_sizes = compute_document_sizes(docs)
    (n_words,) = doc_sizes.selectExpr("coalesce(sum(size), 0)").first()
    return plan_fair_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, (3, 1, 2)),
        1.5 * n_words,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return plan_training_mix(read_dataset(spark, data_dir, "documents")).per_document()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the words in the URL."""
    pages = read_dataset(spark, data_dir, "pages")
    segmenter = fit_segmenter(pages.select(extract_visible_text("html").alias("text")))
    classified = classify_urls(pages, segmenter, URL_RULES)
    return classified.withColumn("host_words", F.array_join("host_words", " "))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its regex findings, and all spans.

    A regex finding's span covers the full match, so an assignment's span starts at the key name.
    """
    kinds = F.lit([*(pattern.kind for pattern in BASE_PATTERNS), LEARNED])

    def to_span(finding: Column) -> Column:
        return F.struct(
            F.coalesce(finding.match_start, finding.start).alias("start"),
            F.array_position(kinds, finding.kind).alias("rank"),
            F.coalesce(finding.match_end, finding.end).alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            F.sort_array(F.transform(findings, to_span)),
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.expr(
            f"bigint(size(filter(findings, each -> each.kind = '{kind}'))) AS n_{kind}"
        )

    docs = read_dataset(spark, data_dir, "documents")
    pattern_findings = F.filter("findings", lambda finding: finding.kind != LEARNED)
    scanned = fit_scanner(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *(count_findings(pattern.kind) for pattern in BASE_PATTERNS),
        F.sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings(LEARNED),
    )


@leaves_one_copy
def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model of the full corpus."""
    docs = read_dataset(spark, data_dir, "documents")
    return fit_masked_model(docs).score(docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_components(read_dataset(spark, data_dir, "documents")).drop("n_rows")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle
    WHERE one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.doc_id, reached.other_id
    FROM links JOIN reached ON links.other_id = reached.doc_id AND reached.other_id < links.doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    Document labels are used only to train the text model, not as evidence at inference time. A
    document's source is used as its host.
    """
    docs = read_dataset(spark, data_dir, "documents")
    doc_texts = docs.selectExpr("doc_id", "text", "source AS url")
    page_texts = read_dataset(spark, data_dir, "pages").select(
        "page_id",
        extract_visible_text("html").alias("text"),
        "url",
        extract_declared_language("html").alias("declared"),
    )
    all_texts = doc_texts.unionByName(page_texts, allowMissingColumns=True)
    predictions = fit_language_model(docs).identify(
        all_texts.withColumn("id", F.struct("doc_id", "page_id"))
    )
    return predictions.select("id.*", "language", "probability", "text_language")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and locate the overlap."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    return find_leaks(read_dataset(spark, data_dir, "documents"), benchmark)
