"""Daily pipeline that runs the load, stage and transform steps and records the run history."""

import io
import json
import logging
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.plans import logs
from gatetake.plans.load import load
from gatetake.plans.stage import stage_new
from gatetake.plans.transform import transform
from gatetake.sources.lake import landed_files
from gatetake.sources.registry import Source
from gatetake.sources.trees import FileTree
from gatetake.staging.reader import Staging
from gatetake.storage import paths
from gatetake.storage.paths import Location
from gatetake.warehouse.dimensions import Calendar

log = logging.getLogger(__name__)

_RUN = (
    "run_id string, started_at timestamp, duration_s double, status string,"
    " steps array<struct<name: string, status: string, duration_s: double>>"
)


def log_formatter() -> logging.Formatter:
    """Return a formatter for `yyyy-MM-dd HH:mm:ss [LEVEL] name: message` lines with UTC timestamps."""
    formatter = logging.Formatter(
        "{asctime} [{levelname}] {name}: {message}", "%Y-%m-%d %H:%M:%S", style="{"
    )
    formatter.converter = time.gmtime
    return formatter


@contextmanager
def _track_execution(record: dict) -> Iterator[None]:
    """Store the wrapped block's status and duration in `record`."""
    start, record["status"] = time.monotonic(), "failed"
    try:
        yield
        record["status"] = "success"
    finally:
        record["duration_s"] = round(time.monotonic() - start, 3)


@contextmanager
def _capture_logs(
    spark: SparkSession, root: Location, run_id: str, started_at: datetime
) -> Iterator[None]:
    """Capture the library's logs during the block, then archive the days the run spans, even on failure."""
    library_logger = logging.getLogger("gatetake")
    handler = logging.StreamHandler(io.StringIO())
    original_level = library_logger.level
    handler.setFormatter(log_formatter())
    library_logger.addHandler(handler)
    library_logger.setLevel(min(library_logger.getEffectiveLevel(), logging.INFO))
    try:
        yield
    except Exception:
        log.exception("run %s failed", run_id)
        raise
    finally:
        library_logger.removeHandler(handler)
        library_logger.setLevel(original_level)
        # Logs are stored under their run's end date, so older folders contain no lines for the days being archived.
        first_day = started_at.date()
        days = [
            first_day + timedelta(n)
            for n in range((datetime.now(UTC).date() - first_day).days + 1)
        ]
        paths.write_text(
            spark,
            paths.join(root, "logs", str(days[-1]), f"{run_id}.log"),
            handler.stream.getvalue(),
        )
        folders = [
            folder
            for day in days
            if paths.exists(spark, folder := paths.join(root, "logs", str(day)))
        ]
        lines = logs.parse_dated_lines(
            spark.read.text(folders, lineSep="\n").toDF("line")
        )
        logs.archive(
            lines.filter(F.col("day") >= first_day), paths.join(root, "log_archive")
        )


def refresh(
    deliveries: FileTree,
    sources: Sequence[Source],
    root: Location,
    calendar: Calendar = Calendar(),
) -> dict[str, DataFrame]:
    """Refresh the `lake`, `staging` and `warehouse` folders under `root` and return the warehouse tables.

    Only new archives are extracted and only new or changed files are staged; the warehouse is then rebuilt.
    Each step runs only if the previous one succeeded, and exceptions propagate. All steps are
    idempotent, so an interrupted run can be restarted from the beginning.
    """
    spark = deliveries.spark
    started_at = datetime.now(UTC)
    lake, staging, warehouse = (
        paths.join(root, name) for name in ("lake", "staging", "warehouse")
    )
    run_id = f"{started_at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    run_record = {"run_id": run_id, "started_at": started_at.isoformat(), "steps": []}

    def track_step(name: str):
        log.info("run %s: starting %s", run_id, name)
        run_record["steps"].append({"name": name})
        return _track_execution(run_record["steps"][-1])

    with _capture_logs(spark, root, run_id, started_at):
        try:
            with _track_execution(run_record):
                with track_step("load"):
                    load(deliveries, sources, lake)
                with track_step("stage"):
                    stage_new(landed_files(spark, lake), staging)
                with track_step("transform"):
                    return transform(Staging(spark, staging), warehouse, calendar)
        finally:
            # Write one file per run because object stores do not support appends.
            paths.write_text(
                spark,
                paths.join(root, "run_history", f"{run_id}.json"),
                json.dumps(run_record) + "\n",
            )


def run_history(spark: SparkSession, root: Location) -> DataFrame:
    """Read all run records under `root`, including the status and duration of each step that started."""
    return spark.read.schema(_RUN).json(paths.join(root, "run_history"))
