"""Multivariate anomaly detection on orders, based on their lines, payments, refunds and dates.

The score is the Mahalanobis distance from the feature means, so it also detects rare combinations
of individually common values. Fitting uses two fixed-size aggregations, and scoring is a column
expression.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    datediff,
    element_at,
    expr,
    lit,
    log1p,
    signum,
    sqrt,
    when,
)

from strongroom.operators.settlement import PAID
from strongroom.schema import ORDER_ITEMS, ORDERS, PAYMENTS, RETURNS, EntityReader
from strongroom.sources.folder import Folder

# With 12 normally distributed features, about 3 in 10,000 orders would exceed this distance.
ANOMALY_DISTANCE_THRESHOLD = 6.0

# Variance floor as a fraction of each feature's overall variance, in case it is constant across inliers.
_MIN_VARIANCE_SHARE = 0.1
_MODEL_FILE = "typical_order.json"


def build_order_features(read_entity: EntityReader) -> DataFrame:
    """Return ``order_id`` and numeric features on a signed log scale; null where a feature does not apply."""
    line_stats = (
        read_entity(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(col("quantity") * col("unit_price").cast("double")).alias(
                "items_sum"
            ),
            F.max("quantity").alias("top_quantity"),
            F.max("unit_price").alias("top_price"),
            F.min("unit_price").alias("least_price"),
        )
    )
    payment_stats = (
        read_entity(PAYMENTS)
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"),
            F.sum(
                when(col("payment_status") == PAID, col("amount").cast("double"))
            ).alias("paid"),
            F.min("payment_date").alias("paid_on"),
        )
    )
    refund_stats = (
        read_entity(RETURNS)
        .groupBy("order_id")
        .agg(
            F.sum(col("refund_amount").cast("double")).alias("refunded"),
            F.min("return_date").alias("returned_on"),
        )
    )
    orders = read_entity(ORDERS)
    for stats in (line_stats, payment_stats, refund_stats):
        orders = orders.join(stats, "order_id", "left")

    log_total = _signed_log(col("order_total"))
    features = {
        "total": log_total,
        "line_count": _signed_log(coalesce("lines", lit(0))),
        "top_quantity": _signed_log(col("top_quantity")),
        "top_price": _signed_log(col("top_price")),
        "least_price": _signed_log(col("least_price")),
        "lines_vs_total": _signed_log(col("items_sum")) - log_total,
        "payment_count": _signed_log(coalesce("payments", lit(0))),
        "paid_vs_total": _signed_log(col("paid")) - log_total,
        "refund_vs_total": _signed_log(col("refunded")) - log_total,
        "days_to_payment": _signed_log(datediff("paid_on", "order_date")),
        "days_to_return": _signed_log(datediff("returned_on", "order_date")),
        "days_to_update": _signed_log(datediff("source_updated_at", "order_date")),
    }
    return orders.select(
        "order_id", *(feature.alias(name) for name, feature in features.items())
    )


@dataclass(frozen=True)
class OrderAnomalyModel:
    """Feature means and the precision (inverse covariance) matrix used to score orders."""

    traits: list[str]
    means: list[float]
    precision: list[list[float]]

    def save(self, path: str) -> None:
        Folder(path).write(_MODEL_FILE, json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, path: str) -> OrderAnomalyModel:
        return cls(**json.loads(Folder(path).read(_MODEL_FILE)))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``score``, ``is_unusual`` and ``main_trait``, the feature contributing most to the score.

        Null features are imputed with the mean.
        """
        offsets = [
            coalesce(col(name) - mean, lit(0.0))
            for name, mean in zip(self.traits, self.means)
        ]
        weighted_sums = (
            " + ".join(f"{weight!r}D * offsets[{j}]" for j, weight in enumerate(row))
            for row in self.precision
        )
        contributions = array(
            *(
                expr(f"offsets[{i}] * ({terms})")
                for i, terms in enumerate(weighted_sums)
            )
        )
        distance = sqrt(F.abs(sum(col("shares")[i] for i in range(len(self.traits)))))
        top_feature = element_at(
            lit(self.traits), array_position("shares", array_max("shares")).cast("int")
        )
        return (
            orders.withColumn("offsets", array(*offsets))
            .withColumn("shares", contributions)
            .select(
                *orders.columns,
                distance.alias("score"),
                top_feature.alias("main_trait"),
            )
            .withColumn("is_unusual", col("score") > ANOMALY_DISTANCE_THRESHOLD)
        )


def fit(orders: DataFrame) -> OrderAnomalyModel:
    """Fit on ``build_order_features`` output, then refit without outliers so they cannot mask each other."""
    feature_cols = [name for name in orders.columns if name != "order_id"]
    means, covariance = _compute_moments(orders, feature_cols)
    variance_floor = np.diag(_MIN_VARIANCE_SHARE * np.diag(covariance) + 1e-6)
    initial_model = OrderAnomalyModel(
        feature_cols,
        means.tolist(),
        np.linalg.inv(covariance + variance_floor).tolist(),
    )
    means, covariance = _compute_moments(
        initial_model.score(orders).filter(~col("is_unusual")), feature_cols
    )
    return OrderAnomalyModel(
        feature_cols,
        means.tolist(),
        np.linalg.inv(covariance + variance_floor).tolist(),
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _compute_moments(
    orders: DataFrame, feature_cols: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix. Each variance uses only non-null values."""

    def compute_means(exprs: list[Column]) -> list[float]:
        return [value or 0.0 for value in orders.agg(*map(avg, exprs)).first()]

    means = compute_means([col(name) for name in feature_cols])
    offsets = [col(name) - mean for name, mean in zip(feature_cols, means)]
    pairs = list(combinations_with_replacement(range(len(feature_cols)), 2))
    # Nulls are imputed with the mean in the covariances, which keeps the matrix positive definite.
    products = [
        offsets[i] ** 2 if i == j else coalesce(offsets[i] * offsets[j], lit(0.0))
        for i, j in pairs
    ]
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    for (i, j), value in zip(pairs, compute_means(products)):
        covariance[i, j] = covariance[j, i] = value
    return np.array(means), covariance
