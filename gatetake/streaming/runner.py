"""Helpers for streaming from landing directories until all available data is processed."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetake.schemas import Columns, to_ddl
from gatetake.sources.trees import LISTING, FileTree
from gatetake.storage import paths
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize_measured
from gatetake.storage.tables import conform_to_schema

CHECKPOINT_FOLDER = "progress"

# Minimum batch count and maximum batch size, used when the caller does not set `files_per_batch`.
MIN_BATCHES = 3
FILES_PER_BATCH = 50_000

_FEED_MARKERS_FOLDER = "_feeds"


def read_table_stream(
    spark: SparkSession,
    folder: Location,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d").schema(to_ddl(columns))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def require_append_only(
    spark: SparkSession, folder: Location, store: Location, feed: str
) -> None:
    """Raise if the newest file from the previous run is missing from `folder`, otherwise record the current newest.

    Rewriting a table puts the same rows in files with new names, which a stream would double-count.
    Older files can safely be archived.
    """
    marker_path = paths.join(store, _FEED_MARKERS_FOLDER, feed)
    previous_file = (
        paths.read_text(spark, marker_path)
        if paths.exists(spark, marker_path)
        else None
    )
    files = spark.read.load(str(folder), format="binaryFile")
    latest_file, previous_exists = files.agg(
        F.max_by("path", "modificationTime"), F.bool_or(F.col("path") == previous_file)
    ).first()
    if previous_file and not previous_exists:
        raise ValueError(
            f"{folder} no longer holds {previous_file}: a stream needs a folder that is only added to"
        )
    paths.write_text(spark, marker_path, latest_file or "")


def is_streaming_store(spark: SparkSession, store: Location) -> bool:
    """Return whether a stream owns the store, in which case no other writer may use its batch IDs."""
    return paths.exists(spark, paths.join(store, CHECKPOINT_FOLDER))


def _mark_streaming_store(spark: SparkSession, store: Location) -> None:
    if set(paths.children(spark, store)) - {
        _FEED_MARKERS_FOLDER
    } and not is_streaming_store(spark, store):
        raise ValueError(
            f"{store} holds tables but no progress, so new batches would be mistaken for replays"
        )
    paths.write_text(spark, paths.join(store, CHECKPOINT_FOLDER, "_started"), "")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, store: Location
) -> None:
    """Process all data that has arrived since the store's last checkpoint, then stop."""
    _mark_streaming_store(spark, store)
    query = (
        writer.option("checkpointLocation", paths.join(store, CHECKPOINT_FOLDER))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame, store: Location, process_batch: Callable[[DataFrame, int], None]
) -> None:
    run_available_now(
        stream.sparkSession, stream.writeStream.foreachBatch(process_batch), store
    )


def for_each_file_batch(
    tree: FileTree,
    pending_files: DataFrame,
    store: Location,
    process_batch: Callable[[FileTree], None],
    files_per_batch: int | None = None,
) -> None:
    """Stream `pending_files` from the tree's listing through `process_batch`, which must be idempotent.

    Spark's file source misses empty files, hidden files and files overwritten in place, so file names are appended
    to a queue in the store and streamed from there. If no files are pending, a single empty batch is processed.
    """
    spark = tree.spark
    queue_path = paths.join(store, CHECKPOINT_FOLDER, "arrivals")
    _mark_streaming_store(spark, store)
    listing, metrics = materialize_measured(
        conform_to_schema(pending_files, LISTING),
        "arrivals",
        F.count("*").alias("n_files"),
    )
    batch_size = (
        files_per_batch
        or min(FILES_PER_BATCH, ceil(metrics["n_files"] / MIN_BATCHES))
        or 1
    )
    listing.repartition(ceil(metrics["n_files"] / batch_size) or 1).write.parquet(
        queue_path, mode="append"
    )
    for_each_batch(
        read_table_stream(spark, queue_path, LISTING, 1),
        store,
        lambda files, _: process_batch(tree.only(files)),
    )
