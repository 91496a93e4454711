"""Generate executive summaries of briefs with a hosted LLM."""

from __future__ import annotations

import json
import logging
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake import web
from gatetake.functions.text import blank_to_null
from gatetake.operators.frames import map_rows
from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import first_per_key
from gatetake.schemas import INTEGER, TEXT
from gatetake.storage.layers import LayeredTable
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.gatetake.summaries."

INSTRUCTIONS = {
    "revenue": (
        "Vous conseillez la direction d'un club sportif. Résumez en français, en cinq phrases au plus, ce qu'elle"
        " doit retenir des recettes ci-dessous. N'employez que les chiffres fournis."
    ),
    "prediction": (
        "Vous conseillez la direction d'un club sportif. Expliquez en français, en quatre phrases au plus, ce"
        " qu'annonce la prévision ci-dessous et jusqu'où l'on peut s'y fier. N'employez que les chiffres fournis."
    ),
}

_REQUEST_KEYS = ("model", "kind", "brief")
_RESPONSE_SCHEMA = {
    **dict.fromkeys(_REQUEST_KEYS, TEXT),
    "http_status": "int",
    "body": TEXT,
    "error": TEXT,
}
_SUMMARY_SCHEMA = {
    **dict.fromkeys((*_REQUEST_KEYS, "status", "summary", "error"), TEXT),
    "batch": INTEGER,
}


@dataclass(frozen=True)
class ChatEndpoint:
    """A chat-completions endpoint. Executors read the API key from the env var named by `token_variable`."""

    url: str
    model: str
    token_variable: str
    concurrency: int = 8
    retry_delays: tuple[float, ...] = (1, 5, 25)
    send: web.Send = web.send

    @classmethod
    def configured(cls, spark: SparkSession) -> ChatEndpoint | None:
        """Build an endpoint from the Spark session config, or return None if a required setting is missing."""
        settings = [
            spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "model", "tokenVariable")
        ]
        concurrency = int(
            spark.conf.get(SETTING_PREFIX + "concurrency", str(cls.concurrency))
        )
        return cls(*settings, concurrency, send=web.send) if all(settings) else None

    def ask(self, kind: str, brief: str) -> dict:
        """Send one brief and return the raw response or error. Retry on connection errors, HTTP 429 and 5xx."""
        token = os.environ.get(self.token_variable)
        if not token:
            return {"error": f"environment variable {self.token_variable} is not set"}
        messages = [
            {"role": "system", "content": INSTRUCTIONS[kind]},
            {"role": "user", "content": brief},
        ]
        request = web.build_request(
            self.url,
            token,
            json.dumps({"model": self.model, "messages": messages}).encode(),
        )
        response = self.send(request)
        for delay in self.retry_delays:
            if (
                response.status is None
                or response.status == 429
                or response.status >= 500
            ):
                time.sleep(delay)
                response = self.send(request)
        body = (response.body or b"").decode(errors="replace")
        return {"http_status": response.status, "body": body, "error": response.error}


def _parse_response(success_status: str) -> list[Column]:
    """Parse a raw response into `status`, `summary` and `error`. The summary is the first choice's trimmed content."""
    parsed_body = F.from_json(
        "body", "choices array<struct<message: struct<content: string>>>"
    )
    content = F.btrim(
        F.get(parsed_body["choices"], 0)["message"]["content"], F.lit(whitespace)
    )
    is_http_ok = F.col("http_status").between(200, 299)
    summary = F.when(is_http_ok, blank_to_null(content))
    error_msg = F.when(is_http_ok, "the answer holds no summary").otherwise(
        F.concat(F.lit("HTTP "), "http_status")
    )
    return [
        F.when(summary.isNull(), "failed").otherwise(success_status).alias("status"),
        summary.alias("summary"),
        F.when(
            summary.isNull(), F.coalesce("error", error_msg, F.lit("no answer"))
        ).alias("error"),
    ]


def with_recorded_summaries(briefs: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `status`, `summary` and `error` from recorded raw responses, joining on `kind` and `subject`.

    Each subject gets its latest valid response, with status `recorded`. The status is `failed` if none of its
    responses is valid, or `no_reply` if it has no responses.
    """
    subject_expr = "stack(2, 'revenue', period, 'prediction', string(request_id)) AS (kind, subject)"
    parsed = responses.selectExpr("*", "string(NULL) AS error", subject_expr).dropna(
        subset="subject"
    )
    parsed = parsed.select(
        "kind", "subject", "replied_at", "reply_id", *_parse_response("recorded")
    )
    best = first_per_key(
        parsed,
        ["kind", "subject"],
        [F.isnull("summary"), F.desc("replied_at"), F.desc("reply_id")],
    )
    return lookup_join(
        briefs, best.drop("replied_at", "reply_id"), "kind", "subject"
    ).fillna({"status": "no_reply"})


def _get_latest_summaries(answers: DataFrame) -> DataFrame:
    return first_per_key(answers, _REQUEST_KEYS, [F.desc("batch")])


def with_summaries(
    briefs: DataFrame, endpoint: ChatEndpoint | None, cache_path: Location
) -> DataFrame:
    """Add `status`, `summary` and `error` to rows that have a `kind` and a `brief`.

    Briefs are deduplicated and sent at most `endpoint.concurrency` at a time. Results are cached in `cache_path`,
    so later runs send only new or failed briefs. If `endpoint` is None, nothing is sent and every row has status
    `not_configured`.
    """
    if endpoint is None:
        hint = f"set {SETTING_PREFIX}url, .model and .tokenVariable"
        log.warning("no summaries are written: %s", hint)
        defaults = {
            "status": F.lit("not_configured"),
            "summary": F.lit(None).cast(TEXT),
            "error": F.lit(hint),
        }
        return briefs.withColumns(defaults)

    def summarize(row: dict) -> Iterator[dict]:
        yield {**row, **endpoint.ask(row["kind"], row["brief"])}

    cache = LayeredTable(
        briefs.sparkSession, cache_path, _SUMMARY_SCHEMA, _get_latest_summaries
    )
    briefs = materialize(briefs.withColumn("model", F.lit(endpoint.model)), "briefs")
    batch = cache.next_batch()
    pending = briefs.select(*_REQUEST_KEYS).subtract(
        cache.unfolded().filter("status = 'ok'").select(*_REQUEST_KEYS)
    )
    responses = materialize(
        map_rows(
            pending.repartition(endpoint.concurrency), summarize, _RESPONSE_SCHEMA
        ),
        "replies",
    )
    cache.add(
        batch,
        responses.select(
            *_REQUEST_KEYS, *_parse_response("ok"), F.lit(batch).alias("batch")
        ),
    )
    return lookup_join(briefs, cache.read(), *_REQUEST_KEYS).drop("model", "batch")
