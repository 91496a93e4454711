"""Raw, timestamped snapshots of HTTP endpoints."""

import os
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake import web
from gatetake.functions.files import content_sha256, snapshot_file_name
from gatetake.operators.frames import map_rows
from gatetake.schemas import SOURCE_FILES, TEXT
from gatetake.sources.registry import Source, with_source
from gatetake.storage.scratch import materialize
from gatetake.storage.tables import conform_to_schema

_RESPONSE_SCHEMA = {**SOURCE_FILES, "error": TEXT}


def fetch(
    spark: SparkSession, sources: Sequence[Source], send: web.Send = web.send
) -> DataFrame:
    """Call each endpoint once from the executors and materialize the responses in the packed tree format.

    Tokens are read on the executors, so they never appear in a query plan, log or table.
    """

    def call_endpoint(row: dict) -> Iterator[dict]:
        env_var = row["token_variable"]
        token = os.environ.get(env_var) if env_var else None
        if env_var and not token:
            response = web.Response(error=f"environment variable {env_var} is not set")
        else:
            response = send(web.build_request(row["url"], token))
        yield {
            "file_path": row["url"],
            "modified_at": datetime.now(UTC),
            "http_status": response.status,
            "content_type": response.content_type,
            "content": response.body,
            "error": response.error,
        }

    token_vars_by_url = {source.endpoint: source.token_variable for source in sources}
    endpoints = spark.createDataFrame(
        list(token_vars_by_url.items()), "url string, token_variable string"
    )
    return materialize(map_rows(endpoints, call_endpoint, _RESPONSE_SCHEMA), "answers")


def responses_to_snapshots(
    responses: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Return snapshot file metadata for each recorded response. Failed requests are `skipped` and have no file."""
    is_success = (F.col("http_status") < 400) & F.isnotnull("content")
    error_msg = F.coalesce(
        "error", F.concat(F.lit("HTTP "), "http_status"), F.lit("no answer")
    )
    return with_source(conform_to_schema(responses, _RESPONSE_SCHEMA), sources).select(
        "source",
        "file_path",
        "modified_at",
        F.when(is_success, "ok").otherwise("skipped").alias("status"),
        F.when(is_success, None).otherwise(error_msg).alias("error"),
        F.when(
            is_success,
            snapshot_file_name("source", "modified_at", "content_type", "file_path"),
        ).alias("file_name"),
        F.when(is_success, F.octet_length("content")).alias("size_bytes"),
        F.when(is_success, content_sha256("content")).alias("sha256"),
    )
