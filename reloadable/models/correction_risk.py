"""Predict which new orders will get a quantity correction, which the daily load never applies.

The model is a scorecard. Each feature value shifts the baseline log odds of a correction according
to its rate in the training orders. The shift is shrunk towards zero for values with few orders.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.stamps import instant
from reloadable.operators.joins import lookup_join
from reloadable.orders import KEY
from reloadable.storage import written

# SQL expressions over an order's first change. Quantities are bucketed as 1, 2-3, 4-7 and 8+.
FEATURES = {
    "channel": "first.channel",
    "qty_band": "IF(first.qty > 0, least(floor(log2(first.qty)), 3), NULL)",
}

# Pseudo-count: each feature value is smoothed with this many orders at the base rate.
PRIOR_ORDERS = 30


def label_orders(feed: DataFrame) -> DataFrame:
    """Return each order's initial features and ``received_at``, with its ``corrected`` label."""
    first_change = (
        "min_by(struct(details.channel, qty, received_at), change_seq) AS first"
    )
    quantities_differ = "coalesce(min(qty) < max(qty) OR count(qty) < count(*), false)"
    corrected = f"count(qty) > 0 AND {quantities_differ} AS corrected"
    features = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    return (
        feed.where(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(F.expr(first_change), F.expr(corrected))
        .selectExpr(KEY, "corrected", "first.received_at", *features)
    )


def with_risk(orders: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of a correction estimated from the ``training`` orders."""
    ((n_orders, n_corrected),) = training.selectExpr(
        "count(*)", "count_if(corrected)"
    ).collect()
    base_rate = (n_corrected + 1) / (n_orders + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    rate = (F.count_if("corrected") + PRIOR_ORDERS * base_rate) / (
        F.count("*") + PRIOR_ORDERS
    )
    shift = (F.log(rate / (1 - rate)) - base_log_odds).alias("shift")

    scored = orders.withColumn("log_odds", F.lit(base_log_odds))
    for feature in FEATURES:
        with_shift = lookup_join(
            scored, written(training.groupBy(feature).agg(shift)), [feature]
        )
        log_odds = F.expr("log_odds + coalesce(shift, 0)")
        scored = with_shift.withColumn("log_odds", log_odds).drop("shift")
    return scored.withColumn("risk", F.expr("1 / (1 + exp(-log_odds))")).drop(
        "log_odds"
    )


def score_new_orders(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the orders first received before ``cutoff``, and score all later ones."""
    orders = written(label_orders(feed))
    is_training = F.col("received_at") < instant(cutoff)
    scored = with_risk(orders.where(~is_training), orders.where(is_training))
    return scored.select(KEY, "corrected", "risk")
