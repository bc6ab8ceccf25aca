"""Train, save and apply each model on a snapshot.

Models are saved to ``model_folder``, or to a new scratch folder if none is given. If ``model_folder``
already contains a model, it is loaded and training is skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.learning import (
    document_types,
    order_anomalies,
    quality_rules,
    retrieval_demand,
)
from strongroom.operators.documents import landed_pdfs, read_first_pages
from strongroom.queries.rehearsal import DEFAULT_RUN
from strongroom.run import Run
from strongroom.schema import ORDERS, PDF_MANIFEST, RETURNS
from strongroom.session import checkpoint, qualify_path, new_scratch_path
from strongroom.sources.folder import Folder
from strongroom.sources.snapshot import Snapshot
from strongroom.sources.table import Table

logger = logging.getLogger(__name__)

Model = TypeVar("Model")


def learn_document_type(
    spark: SparkSession,
    folder: str,
    run: Run = DEFAULT_RUN,
    held_out_days: int = 3,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each landed document's type from its first page, holding out recent uploads as the test set."""
    snapshot = Snapshot(spark, folder)
    test_start_date = run.run_date - timedelta(days=held_out_days)
    pages = read_first_pages(landed_pdfs(snapshot.table("landing_objects")))
    labelled_df = checkpoint(
        document_types.label_pages(
            pages, snapshot.records(PDF_MANIFEST), test_start_date
        )
    )
    train_df = labelled_df.filter(col("split") == document_types.TRAIN)
    model = _load_or_fit_model(
        model_folder, PipelineModel.load, document_types.fit, train_df
    )
    return document_types.predict(model, labelled_df).select(
        "path", "label", "split", "predicted", "confidence"
    )


def learn_retrieval_demand(
    spark: SparkSession,
    folder: str,
    run: Run = DEFAULT_RUN,
    model_folder: str | None = None,
) -> DataFrame:
    """Return each order's retrieval probability and actual outcome for the four weeks before the run date."""
    snapshot = Snapshot(spark, folder)
    cutoff = run.run_date - timedelta(days=retrieval_demand.HORIZON_DAYS)
    inputs = (
        snapshot.records(ORDERS),
        snapshot.table("retrieval_requests"),
        snapshot.records(RETURNS),
    )
    features_df = checkpoint(
        retrieval_demand.build_demand_features(
            *inputs, [cutoff, *retrieval_demand.get_past_cutoffs(cutoff)]
        )
    )
    train_df = features_df.filter(col("cut") < cutoff)
    model = _load_or_fit_model(
        model_folder, PipelineModel.load, retrieval_demand.fit, train_df
    )
    return retrieval_demand.score(
        model, features_df.filter(col("cut") == cutoff)
    ).select("order_id", "requested", "score")


def learn_order_anomalies(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Return each order's anomaly score (distance from the typical order) and top contributing feature."""
    features_df = checkpoint(
        order_anomalies.build_order_features(Snapshot(spark, folder).records)
    )
    model = _load_or_fit_model(
        model_folder,
        order_anomalies.OrderAnomalyModel.load,
        order_anomalies.fit,
        features_df,
    )
    return model.score(features_df).select(
        "order_id", "score", "is_unusual", "main_trait"
    )


def learn_quality_rules(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Infer data quality rules for each column from earlier loads and evaluate them on the latest load."""
    snapshot = Snapshot(spark, folder)
    rules_table = Table(
        spark,
        model_folder or new_scratch_path(spark, "model"),
        quality_rules.PROPOSED_RULES,
    )
    if not rules_table.exists():
        rules_table.overwrite(
            quality_rules.propose_rules(
                quality_rules.extract_column_values(snapshot.earlier_loads)
            )
        )
    return quality_rules.evaluate_rules(
        rules_table.read(), quality_rules.extract_column_values(snapshot.newest_load)
    )


def _load_or_fit_model(
    model_path: str | None,
    load: Callable[[str], Model],
    fit: Callable[[DataFrame], Model],
    train_df: DataFrame,
) -> Model:
    spark = train_df.sparkSession
    model_path = qualify_path(spark, model_path or new_scratch_path(spark, "model"))
    if any(Folder(model_path).entries()):
        return load(model_path)
    if (model := fit(train_df)) is not None:
        model.save(model_path)
        logger.info("the model is saved in %s", model_path)
    return model
