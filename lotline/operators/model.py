"""A price model over valid listings, trained and applied with Spark ML.

The model predicts log price from make, fuel type, transmission, drive unit, condition,
model year, log mileage and engine volume (missing or non-finite numbers are filled and
flagged). It is a regularised linear regression: training is one distributed pass
building the normal equations, whatever the number of listings. Rows are split into
training and held-out sets by a hash of their source text, so the split is the same on
every run and every cluster size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["make", "fuel_type", "transmission", "drive_unit", "condition"]
NUMERIC = ["year", "log_mileage", "mileage_missing", "volume_filled", "volume_missing"]
HOLDOUT_PERCENT = 20
# A listing is flagged when its price is more than this factor away from the prediction.
FAR_FACTOR = 2.0


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def model_features(rows: DataFrame) -> DataFrame:
    """Adds the numeric feature columns and ``label`` (log price) to listing rows."""
    mileage, volume = F.col("mileage"), F.col("volume")
    ok_mileage = _finite(mileage) & (mileage >= 0)
    return rows.select(
        "*",
        F.when(ok_mileage, F.log1p(mileage)).otherwise(F.lit(0.0)).alias("log_mileage"),
        F.when(ok_mileage, F.lit(0.0)).otherwise(F.lit(1.0)).alias("mileage_missing"),
        F.when(_finite(volume), volume).otherwise(F.lit(0.0)).alias("volume_filled"),
        F.when(_finite(volume), F.lit(0.0)).otherwise(F.lit(1.0)).alias("volume_missing"),
        F.log(F.col("price").cast("double")).alias("label"),
    )


def holdout_flag(key: str = "value") -> F.Column:
    """True for the held-out share of rows, decided by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < HOLDOUT_PERCENT


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Indexing and one-hot encoding of the categories, feature assembly and a ridge regression."""
    # One indexer for all categorical columns: their label counts take a single pass.
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, regression])


def fit_price_model(rows: DataFrame) -> PipelineModel:
    """Fits the pipeline on the training share of positively priced rows (needs ``value``).

    Each pipeline stage makes its own pass over the training rows, so they are
    persisted for the duration of the fit instead of being derived again per pass.
    """
    train = model_features(rows.where(F.col("price") > 0)).where(~holdout_flag())
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return price_pipeline().fit(train)
    finally:
        train.unpersist()


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """RMSE and R^2 of log price on the training and held-out shares, one row each."""
    scored = model.transform(model_features(rows.where(F.col("price") > 0))).withColumn(
        "split", F.when(holdout_flag(), F.lit("holdout")).otherwise(F.lit("train"))
    )
    err = F.col("prediction") - F.col("label")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse_log_price"),
        (F.lit(1.0) - F.sum(err * err) / (F.count(F.lit(1)) * F.var_pop("label"))).alias("r2"),
        F.avg(F.abs(F.exp(F.col("prediction")) - F.col("price"))).alias("mae_price"),
    )


def score(model: PipelineModel, rows: DataFrame, far_factor: float = FAR_FACTOR) -> DataFrame:
    """Every row with its predicted price and whether it lies far from the prediction.

    ``_id`` is the listing's document id (the hash of its source text, as in the valid
    documents) and ``first_line_id`` its first line, so flagged listings can be traced.
    """
    scored = model.transform(model_features(rows.where(F.col("price") > 0)))
    ratio = F.col("price") / F.col("predicted_price")
    return scored.withColumn("predicted_price", F.exp("prediction")).select(
        F.sha2(F.col("value"), 256).alias("_id"),
        "first_line_id",
        "make",
        "model",
        "year",
        "mileage",
        "drive_unit",
        "price",
        "predicted_price",
        ratio.alias("price_ratio"),
        ((ratio > far_factor) | (ratio < 1.0 / far_factor)).alias("far_from_prediction"),
    )
