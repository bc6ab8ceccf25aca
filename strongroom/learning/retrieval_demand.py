"""Predict which orders will be requested soon, so they can stay in hot storage.

Training uses point-in-time features at a few earlier cutoffs, labelled by whether the order was
requested in the following horizon. Data on or after the prediction cutoff never leaks into the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    isnull,
    least,
    lit,
    log1p,
    to_date,
    when,
)

from strongroom.operators.joins import union_all
from strongroom.session import cached

HORIZON_DAYS = 28
FEATURES = [
    "log_age",
    "freshness",
    "log_total",
    "lacks_total",
    "log_requests",
    "request_freshness",
    "return_freshness",
]

# Ages and totals above these caps are more likely data entry errors than signal.
_MAX_AGE_DAYS = 1500
_MAX_TOTAL = 100_000


def get_past_cutoffs(cutoff: date, count: int = 3) -> list[date]:
    """Return earlier cutoffs whose consecutive horizons end at ``cutoff``."""
    return [cutoff - timedelta(days=HORIZON_DAYS * lag) for lag in range(1, count + 1)]


def build_demand_features(
    orders: DataFrame, requests: DataFrame, returns: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build point-in-time ``FEATURES`` and the ``requested`` label per cutoff (``cut``) and order dated before it."""
    exploded_cutoffs = explode(lit(list(cutoffs)))
    events = union_all(
        [
            requests.select(
                "order_id",
                to_date("requested_at").alias("day"),
                lit(True).alias("is_request"),
            ),
            returns.select(
                "order_id",
                col("return_date").alias("day"),
                lit(False).alias("is_request"),
            ),
        ]
    )
    days_ago = datediff("cut", "day")
    is_request = col("is_request")
    freshness = when(days_ago > 0, exp(-days_ago / HORIZON_DAYS))
    history = (
        events.withColumn("cut", exploded_cutoffs)
        .groupBy("order_id", "cut")
        .agg(
            log1p(count_if(is_request & (days_ago > 0))).alias("log_requests"),
            F.max(when(is_request, freshness)).alias("request_freshness"),
            F.max(when(~is_request, freshness)).alias("return_freshness"),
            bool_or(is_request & days_ago.between(1 - HORIZON_DAYS, 0)).alias(
                "requested"
            ),
        )
    )
    total = F.abs(coalesce(col("order_total").cast("double"), lit(0.0)))
    prior_orders = orders.withColumns(
        {"day": col("order_date"), "cut": exploded_cutoffs}
    ).filter(days_ago > 0)
    order_features = prior_orders.select(
        "order_id",
        "cut",
        log1p(least(days_ago, lit(_MAX_AGE_DAYS)) / 7).alias("log_age"),
        freshness.alias("freshness"),
        log1p(least(total, lit(_MAX_TOTAL))).alias("log_total"),
        isnull("order_total").cast("double").alias("lacks_total"),
    )
    return (
        order_features.join(history, ["order_id", "cut"], "left")
        .fillna(0.0)
        .fillna(False)
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier to predict ``requested`` from ``FEATURES``; return None if there are no positive examples."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5),
    ]
    with cached(
        examples.select(*FEATURES, col("requested").cast("double").alias("label"))
    ) as train_df:
        return (
            None
            if train_df.filter(col("label") == 1).isEmpty()
            else Pipeline(stages=stages).fit(train_df)
        )


def score(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``score``, the probability of a request within the horizon; 0 if ``model`` is None."""
    if model is None:
        return features.withColumn("score", lit(0.0))
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(features).select(
        *features.columns, probability.alias("score")
    )
