"""Classify documents by their first-page text, using the manifest's document types as training labels."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, lit, nullif, when

from strongroom.operators.joins import skew_safe_join

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Feature hashing limits. With many classes, fewer features are used to bound the number of model weights.
_MOST_FEATURES = 1 << 14
_FEWEST_FEATURES = 1 << 6
_WEIGHTS = 1 << 18


def label_pages(pages: DataFrame, manifest: DataFrame, test_start: date) -> DataFrame:
    """Return non-empty pages with the manifest's type as ``label`` and a ``split`` based on upload time."""
    labels = manifest.select(
        "file_name", nullif("document_type", lit("")).alias("label")
    )
    split = (
        when(col("label").isNull(), UNLABELLED)
        .when(col("uploaded_at") < test_start, TRAIN)
        .otherwise(TEST)
    )
    return skew_safe_join(
        pages.filter(col("page_text") != ""), labels, "file_name"
    ).withColumn("split", split)


def fit(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier to predict ``label`` from ``page_text``; return None if there are no examples.

    Tokens are case-sensitive, so a heading differs from the same word in a sentence. The L1 penalty
    zeroes the weights of customer and product names, which are not predictive of the type.
    """
    if not (
        labels := sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
    ):
        return None
    num_features = min(max(_WEIGHTS // len(labels), _FEWEST_FEATURES), _MOST_FEATURES)
    # A class's signal scales with the square root of its share, and regularisation must not outweigh it.
    penalty = min(0.04, 0.1 / math.sqrt(len(labels)))
    stages = [
        StringIndexerModel.from_labels(labels, inputCol="label", outputCol="class"),
        RegexTokenizer(
            inputCol="page_text",
            outputCol="words",
            pattern=r"\p{L}+",
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            labelCol="class",
            family="multinomial",
            regParam=penalty,
            elasticNetParam=0.7,
            maxIter=25,
        ),
    ]
    return Pipeline(stages=stages).fit(examples.select("label", "page_text"))


def predict(model: PipelineModel | None, pages: DataFrame) -> DataFrame:
    """Add the ``predicted`` type and its probability as ``confidence``; both are null if ``model`` is None."""
    if model is None:
        return pages.withColumns(
            {
                "predicted": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    indexer, *inference_stages = model.stages
    return (
        PipelineModel(inference_stages)
        .transform(pages)
        .select(
            *pages.columns,
            get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted"),
            F.round(array_max(vector_to_array(col("probability"))), 6).alias(
                "confidence"
            ),
        )
    )
