"""Batch inference jobs that use stored models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourcast import schemas
from hourcast.jobs.training import train_and_store
from hourcast.models import linear, scoring, store
from hourcast.models.store import LATEST
from hourcast.scratch import discarding_intermediates, materialize
from hourcast.session import run_concurrently
from hourcast.sources import formats, live
from hourcast.sources.history import read_history
from hourcast.sources.ledger import Ledger
from hourcast.sources.published import publish, publish_with_rejects


def import_models(spark: SparkSession, weights: str, model_dir: str) -> DataFrame:
    """Import a weights table into the model store and report which stored versions can be loaded."""
    store.import_weights(formats.read(spark, weights, schemas.WEIGHTS), model_dir)
    return linear.check_weights(store.stored_weights(spark, model_dir))


@discarding_intermediates()
def score_history(
    spark: SparkSession, history: str, models: str, output: str, version: str = LATEST
) -> DataFrame:
    """Score every row of raw history with a stored model version and publish the predictions."""
    scored_df = scoring.score_history(
        read_history(spark, history), store.load(spark, models, version)
    )
    return publish(output, {"predictions": scored_df})["predictions"]


def parse_live_payloads(spark: SparkSession, payloads: str, output: str) -> DataFrame:
    """Publish one reading per valid live payload, and invalid payloads with rejection reasons."""
    parsed_df = live.read_payloads(spark, payloads)
    return publish_with_rejects(
        output, parsed_df, "readings", live.READINGS.names, live.REJECTS.names
    )


@discarding_intermediates()
def predict_live(
    spark: SparkSession, payloads: str, models: str, output: str, version: str = LATEST
) -> DataFrame:
    """Publish one prediction per valid live payload, and invalid payloads with rejection reasons."""
    model_set = store.load(spark, models, version)
    scored_df = scoring.score_readings(live.read_payloads(spark, payloads), model_set)
    output_columns = [
        "payload_id",
        "city",
        "fetched_at",
        *schemas.DISPLAY_NAMES.values(),
        "condition",
    ]
    return publish_with_rejects(
        output, scored_df, "predictions", output_columns, live.REJECTS.names
    )


def retrain_and_serve(
    spark: SparkSession,
    training: str,
    payloads: str,
    model_dir: str,
    output: str,
    version: str = LATEST,
    multi_line: bool = False,
) -> DataFrame:
    """Bootstrap the service: train and save the models, then load them from the store to score live payloads."""
    train_and_store(spark, training, model_dir, version, multi_line=multi_line)
    return predict_live(spark, payloads, model_dir, output, version)


@discarding_intermediates()
def predict_and_log(
    spark: SparkSession,
    payloads: str,
    models: str,
    ledger: str,
    version: str = LATEST,
    earlier_log: str | None = None,
) -> DataFrame:
    """Score live payloads that aren't logged yet, append the predictions to the ledger, and return the new rows.

    If the ledger doesn't exist yet, it is initialized from `earlier_log`. Invalid payloads go to its quarantine table.
    """
    model_set = store.load(spark, models, version)
    parse_task = partial(materialize, live.read_payloads(spark, payloads))
    prediction_ledger, parsed_df = run_concurrently(
        spark, [partial(Ledger(spark, ledger).start_from, earlier_log), parse_task]
    )
    inserted_df, _ = run_concurrently(
        spark,
        [
            lambda: prediction_ledger.log(
                scoring.predictions_to_log(live.readings(parsed_df), model_set)
            ),
            lambda: live.rejects_table(spark, ledger).insert_new(
                live.rejects(parsed_df)
            ),
        ],
    )
    return inserted_df.selectExpr("predicted_from AS payload_id", *schemas.LEDGER.names)
