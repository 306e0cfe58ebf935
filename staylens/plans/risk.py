"""Cancellation risk job: train, save the model, score the next year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import risk
from staylens.sources.tables import read_table, work_dir


def run_cancellation_risk_model(
    spark: SparkSession,
    bookings: DataFrame,
    model_path: str,
    scores_path: str,
    score_year: int = 2024,
) -> DataFrame:
    """Train on arrivals before `score_year`, save the fitted pipeline at
    `model_path`, write `(booking_id, cancel_probability)` for arrivals in
    `score_year` at `scores_path`, and return the written scores."""
    model = risk.train_cancellation_model(bookings, score_year)
    model.write().overwrite().save(model_path)
    risk.score_bookings(model, bookings, score_year).write.mode("overwrite").parquet(scores_path)
    return spark.read.parquet(scores_path)


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of 2024 arrivals from a model trained on earlier years; the
    model and scores are written under the session's shared work folder."""
    root = work_dir(spark, "cancellation-risk")
    return run_cancellation_risk_model(
        spark, read_table(spark, tables_dir, "hotel_bookings"), f"{root}/model", f"{root}/scores"
    )
