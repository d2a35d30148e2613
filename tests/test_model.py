"""The price model predicts held-out listings better than their mean price does."""

from __future__ import annotations

import os

from lotline.queries import model
from tests.conftest import data_root


def test_price_model_beats_the_mean_on_held_out_rows(spark):
    """Held-out R^2 is measured against predicting the mean log price (R^2 = 0).

    Above the 7000 floor the listings' prices carry little signal: a least-squares fit
    of log price on year and log mileage with squares and their product explains
    about 15 % of the variance, so the model must beat the mean clearly but cannot
    explain most of it.
    """
    data_dir = os.path.join(data_root(), "sf0.01")
    metrics = {r.split: r for r in model.price_model_fit(spark, data_dir).collect()}
    assert set(metrics) == {"train", "holdout"}
    assert metrics["holdout"].n > 100
    assert metrics["holdout"].r2 > 0.1
    assert abs(metrics["holdout"].r2 - metrics["train"].r2) < 0.1


def test_scoring_covers_every_valid_listing(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    scored = model.price_model_scoring(spark, data_dir)
    from lotline.queries.common import etl

    assert scored.count() == etl(spark, data_dir).valid.where("price > 0").count()
    assert scored.where("predicted_price IS NULL OR predicted_price <= 0").count() == 0


def test_scored_listings_carry_their_document_id(spark):
    from lotline.queries import etl

    data_dir = os.path.join(data_root(), "sf0.001")
    scored = {r._id for r in model.price_model_scoring(spark, data_dir).select("_id").collect()}
    documents = {r._id for r in etl.valid_documents_load(spark, data_dir).select("_id").collect()}
    assert scored and scored <= documents
