"""Group failed runs by cause, and learn which causes a retry resolves.

Error messages with the same cause share fixed words and differ in hosts, dates and numbers.
Following frequent-word log clustering (Vaarandi, 2003), a word stays in a message's template if it
occurs in enough failures; everything else becomes a wildcard. No list of known errors is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.audits.runs import FAILED_OUTCOMES, SUCCEEDED, find_retries
from reloadable.operators.chains import trace_to_roots
from reloadable.operators.joins import lookup_join
from reloadable.storage import leaves_one_copy, written

WILDCARD = "<*>"

# Stack frames are the indented lines below a message; they show where a run failed, not why.
_STACK_FRAME_PATTERN = r"\R[ \t]+.*"
_WORD_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
_MIN_STEM_WORDS = 5
_WILDCARD_RUN_PATTERN = r"<\*>(?: <\*>)++"


def with_template(failures: DataFrame, min_support: int = 3) -> DataFrame:
    """Add the ``template`` of each ``error_text``; it is empty for a failure without text.

    A word is kept if it has no digit and occurs in at least ``min_support`` failures.
    """
    message = F.regexp_replace(
        F.coalesce("error_text", F.lit("")), _STACK_FRAME_PATTERN, " "
    )
    masked = F.regexp_replace(F.lower(message), _WORD_WITH_DIGIT_PATTERN, WILDCARD)
    normalized = failures.withColumn(
        "shape", F.trim(F.regexp_replace(masked, r"\s+", " "))
    )
    normalized = normalized.withColumn("shape_id", F.md5("shape"))

    message_counts = written(
        normalized.groupBy("shape_id", "shape").agg(F.count("*").alias("n_runs"))
    )
    word = F.explode(F.array_distinct(F.split("shape", " "))).alias("word")
    words = message_counts.select("shape_id", "n_runs", word)
    support = words.groupBy("word").agg(F.sum("n_runs").alias("support"))
    rare_words = (
        lookup_join(
            words, support.where(F.col("support") < min_support), ["word"], "left_semi"
        )
        .groupBy("shape_id")
        .agg(F.collect_list("word").alias("rare"))
    )
    raw_template = F.expr(
        "array_join(transform(split(shape, ' '),"
        f" word -> IF(word != '' AND array_contains(rare, word), '{WILDCARD}', word)), ' ')"
    )
    templates = message_counts.join(rare_words, "shape_id", "left").select(
        "shape_id",
        F.regexp_replace(raw_template, _WILDCARD_RUN_PATTERN, WILDCARD).alias(
            "template"
        ),
    )
    return lookup_join(normalized.drop("shape"), templates, ["shape_id"]).drop(
        "shape_id"
    )


@leaves_one_copy
def failure_groups(
    runs: DataFrame,
    other_log: DataFrame | None = None,
    min_support: int = 3,
    min_success_rate: float = 0.5,
) -> DataFrame:
    """Return one row per inferred failure cause in ``runs``, with retry statistics and ``advice``.

    ``next_success_rate`` is the fraction of retried failures whose next attempt succeeded. The
    advice is ``retry`` at or above ``min_success_rate``, ``backfill`` below it, and ``unknown`` for
    a cause that was never retried. ``n_cured`` counts failures eventually resolved by a retry, and
    ``attempts_to_cure`` is the average number of retries needed. Failures in ``other_log``
    contribute to these statistics, but not to ``n_runs``.
    """
    failures = _with_retry_outcomes(runs)
    if other_log is not None:
        other_failures = _with_retry_outcomes(other_log).drop("run_id")
        failures = failures.unionByName(other_failures, allowMissingColumns=True)
    advice = (
        F.when(F.col("next_success_rate").isNull(), "unknown")
        .when(F.col("next_success_rate") >= min_success_rate, "retry")
        .otherwise("backfill")
    )
    return (
        _map_to_own_templates(written(with_template(written(failures), min_support)))
        .groupBy("template")
        .agg(
            F.expr("min(run_id) AS example_run_id"),
            F.expr("count(run_id) AS n_runs"),
            F.expr("count_if(n_later > 0) AS n_retried"),
            F.expr(
                "avg(IF(n_later > 0, int(cured AND n_later = 1), NULL)) AS next_success_rate"
            ),
            F.expr("count_if(cured) AS n_cured"),
            F.expr("avg(IF(cured, n_later, NULL)) AS attempts_to_cure"),
        )
        .where("n_runs > 0")
        .withColumn("advice", advice)
    )


def _map_to_own_templates(failures: DataFrame) -> DataFrame:
    """Map the other log's templates to the primary log's by longest whole-word prefix match."""
    prefix_key = F.substring_index("template", " ", _MIN_STEM_WORDS).alias("opening")
    own_templates = failures.where("run_id IS NOT NULL").select(
        prefix_key, F.col("template").alias("stem")
    )
    other_templates = (
        failures.where("run_id IS NULL").select(prefix_key, "template").distinct()
    )
    longest_prefixes = (
        other_templates.join(own_templates.distinct(), "opening")
        .where("startswith(template || ' ', stem || ' ')")
        .groupBy("template")
        .agg(F.max("stem").alias("stem"))
    )
    joined = lookup_join(failures, longest_prefixes, ["template"])
    return joined.withColumn("template", F.coalesce("stem", "template"))


def _with_retry_outcomes(runs: DataFrame) -> DataFrame:
    """Return failures with their retry count (``n_later``) and whether one succeeded (``cured``).

    A run's next attempt is its earliest retry, and a retry chain ends at the first success.
    """
    next_run = F.expr("min_by(run_id, struct(started_at, run_id))")
    next_attempts = (
        find_retries(runs).groupBy("retry_of").agg(next_run).toDF("run_id", "next_run")
    )
    edges = runs.join(next_attempts, "run_id", "left").selectExpr(
        "run_id AS node", f"IF({SUCCEEDED}, NULL, next_run) AS parent"
    )
    outcomes = runs.selectExpr("run_id AS root", f"{SUCCEEDED} AS cured")
    retry_chains = lookup_join(
        trace_to_roots(edges), outcomes, ["root"]
    ).withColumnRenamed("node", "run_id")
    failures = runs.where(F.col("outcome").isin(*FAILED_OUTCOMES)).join(
        retry_chains, "run_id"
    )
    return failures.selectExpr("run_id", "error_text", "depth AS n_later", "cured")
