"""Shared utilities for similarity joins: materialization, a bucketed shuffle for many small records, and row keys."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.llm.blocks import arrow_schema, to_record_batch, text_column
from gatetake.llm.kernels.arrays import (
    flag_run_starts,
    from_binaries,
    mix64,
    to_binaries,
)
from gatetake.operators.components import connected_components
from gatetake.operators.joins import lookup_join
from gatetake.storage.scratch import materialize_measured

BUCKET_RECORDS = 1 << 18

# A spanning forest edge, plus a partial count of the rows linked to its first node.
LINKS_SCHEMA = "node bigint, reached bigint, n_links bigint"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Columnar records: equal-length arrays keyed by column name.
Records = dict[str, np.ndarray]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, bool | int]) -> Iterator[None]:
    """Temporarily override session configs for the actions run inside the `with` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def store(
    df: DataFrame, label: str, sum_col: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` to shared storage and return it with the sum of `sum_col` (the row count by default).

    Shuffle files are cleaned up immediately; Spark would otherwise keep them until the next garbage collection.
    """
    total_expr = F.sum(F.lit(1) if sum_col is None else sum_col).alias("total")
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: True}):
        materialized_df, metrics = materialize_measured(df, label, total_expr)
    return materialized_df, int(metrics["total"] or 0)


def shuffle_and_process(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Records]],
    dtypes: dict[str, type],
    n_records: int,
    reduce_fn: Callable[[Records], Sequence],
    output_schema: str,
) -> DataFrame:
    """Hash-partition records by key and apply `reduce_fn` to each bucket, producing rows of `output_schema`.

    `map_fn` converts a batch to 64-bit keys and records (about `n_records` in total) and must salt any hot key.
    Each batch's records are packed into one row per bucket to amortize Spark's per-row overhead.
    """
    min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(min_buckets, n_records // BUCKET_RECORDS)
    schema = arrow_schema(output_schema)

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, records in map(map_fn, batches):
            buckets = (mix64(keys) % n_buckets).astype(np.int32)
            order = np.argsort(buckets, kind="stable")
            offsets = np.append(
                np.flatnonzero(flag_run_starts(buckets[order])), len(order)
            )
            packed = {
                name: to_binaries(offsets, records[name].astype(dtype)[order])
                for name, dtype in dtypes.items()
            }
            yield pa.record_batch({"bucket": buckets[order[offsets[:-1]]], **packed})

    def process_bucket(bucket: pa.Table) -> pa.Table:
        records = {
            name: from_binaries(bucket[name].combine_chunks(), dtype)[1]
            for name, dtype in dtypes.items()
        }
        return pa.Table.from_batches([to_record_batch(reduce_fn(records), schema)])

    packed_df = df.mapInArrow(
        pack_buckets, ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])
    )
    return packed_df.groupBy("bucket").applyInArrow(process_bucket, output_schema)


def doc_key() -> Column:
    """Return `doc_id` as a non-null key. Rows with a null id sort last."""
    return F.coalesce(
        F.col("doc_id").cast("bigint"), F.lit(np.iinfo(np.int64).max)
    ).alias("doc_key")


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same `doc_key` but different text."""
    return F.xxhash64(text_column()).alias("text_key")


def with_groups(nodes_df: DataFrame, links_df: DataFrame, rank: Column) -> DataFrame:
    """Add `leader` and `n_links` to `nodes_df`, which has one row per `node`, representing `copies` identical rows.

    `links_df` follows `LINKS_SCHEMA`. The leader is the minimum `rank` in the node's connected component.
    """
    counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = counts_df.join(
        connected_components(links_df.select("node", "reached")), "node", "left"
    )
    labelled_df = nodes_df.join(components_df, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
        }
    )
    return lookup_join(
        labelled_df,
        labelled_df.groupBy("component").agg(F.min(rank).alias("leader")),
        "component",
    )
