"""Queries that prepare scoring rows and predict with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import serving as jobs
from hourcast.jobs.training import train_mixed
from hourcast.models import rollout, scoring, store
from hourcast.models.trees import BOOSTED, Boosting
from hourcast.operators import features, labels
from hourcast.scratch import new_scratch_path
from hourcast.sources import live
from hourcast.sources.formats import load, table_path
from hourcast.sources.training_table import stage_as_csv

# The model weights version currently used for serving.
SERVED_VERSION = "v2"


def parse_live_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid live payload into the nine measures, deriving dew point and condition code."""
    return jobs.parse_live_payloads(
        spark,
        table_path(data_dir, "live_payloads"),
        new_scratch_path(spark, "readings"),
    )


def live_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live payloads that cannot be scored, with their rejection reasons."""
    return live.rejects(
        live.read_payloads(spark, table_path(data_dir, "live_payloads"))
    )


def build_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring rows from raw observations, imputing missing measures with the serving defaults."""
    return features.serving_rows(load(spark, data_dir, "hourly_obs"))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ledger row as a feature vector: 13 numeric features and the city's one-hot index."""
    features_df = features.ledger_features(load(spark, data_dir, "prediction_log"))
    encoded_df = features.encode(
        features_df, labels.filter_labelled(load(spark, data_dir, "training_rows"))
    )
    return encoded_df.select("id", "numeric_features", "city_slot", "width")


def check_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing terms for each stored version and target, and whether the version can be served."""
    return jobs.import_models(
        spark, table_path(data_dir, "model_weights"), new_scratch_path(spark, "models")
    )


def score_history(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Score every row of raw history with the stored models."""
    models = store.load(spark, table_path(data_dir, "model_weights"), version)
    return scoring.score_history(load(spark, data_dir, "hourly_obs"), models)


def forecast_six_hours_ahead(
    spark: SparkSession, data_dir: str, steps: int = 6, version: str = SERVED_VERSION
) -> DataFrame:
    """Forecast `steps` hours ahead of each ledger row, using each step's predictions as input to the next."""
    models = store.load(spark, table_path(data_dir, "model_weights"), version)
    return rollout.roll_forward(
        load(spark, data_dir, "prediction_log"), models.linear, steps
    )


def predict_and_log(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Score every live reading and return the rows appended to the ledger."""
    return jobs.predict_and_log(
        spark,
        payloads=table_path(data_dir, "live_payloads"),
        models=table_path(data_dir, "model_weights"),
        ledger=new_scratch_path(spark, "ledger"),
        version=version,
        earlier_log=table_path(data_dir, "prediction_log"),
    )


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then score every live reading."""
    return jobs.retrain_and_serve(
        spark,
        training=stage_as_csv(load(spark, data_dir, "training_rows")),
        payloads=table_path(data_dir, "live_payloads"),
        model_dir=new_scratch_path(spark, "models"),
        output=new_scratch_path(spark, "predictions"),
        multi_line=True,
    )


def score_with_mixed_models(
    spark: SparkSession, data_dir: str, boosting: Boosting = BOOSTED
) -> DataFrame:
    """Train and save boosted trees for humidity and linear models for the other targets, then score the ledger."""
    model_dir = new_scratch_path(spark, "models")
    train_mixed(
        spark, table_path(data_dir, "training_rows"), model_dir, boosting=boosting
    )
    return scoring.score_ledger(
        load(spark, data_dir, "prediction_log"),
        store.load(spark, model_dir, store.LATEST),
    )
