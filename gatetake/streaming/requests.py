"""Streaming inference for what-if requests."""

from pyspark.sql import DataFrame

from gatetake.forecast.model import RevenueModel
from gatetake.forecast.scenarios import score_requests
from gatetake.storage import paths
from gatetake.storage.paths import Location
from gatetake.streaming.runner import run_available_now


def score_request_stream(
    requests: DataFrame, model: RevenueModel, store: Location
) -> DataFrame:
    """Score a stream of requests with a saved model, and return all predictions written so far.

    Spark's file sink logs the files committed by each batch, so each prediction is recorded exactly once.
    """
    predictions = score_requests(requests, model).select(
        "request_id", "status", "predicted", "last_actual", "delta"
    )
    spark = requests.sparkSession
    path = paths.join(store, "answers")
    run_available_now(
        spark, predictions.writeStream.format("parquet").option("path", path), store
    )
    return spark.read.schema(predictions.schema).parquet(path)
