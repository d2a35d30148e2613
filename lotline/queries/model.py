"""Price model jobs over the clean valid listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import model as ops
from lotline.operators.materialize import materialized
from lotline.queries.common import etl
from lotline.session import run_folder


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings, materialised once: fitting and scoring each read them again."""
    return materialized(etl(spark, data_dir).valid, "valid-listings")


def price_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the price model, saves it under a new run folder and returns its fit metrics."""
    valid = _valid(spark, data_dir)
    model = ops.fit_price_model(valid)
    path = os.path.join(run_folder(spark, "price-model"), "model")
    model.write().save(path)
    return ops.evaluate(model, valid).withColumn("model_path", F.lit(path))


def price_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the price model and scores every valid listing, flagging prices far from prediction."""
    valid = _valid(spark, data_dir)
    model = ops.fit_price_model(valid)
    return ops.score(model, valid)
