"""Deduplication and upserts for versioned records.

Amended records are re-exported, and export file names sort chronologically. The latest version of an id is
therefore its row with the greatest `source_file` and, within that file, the lowest `pos`. That row is kept
in full, without merging columns across versions. Null ids are treated as a single id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetake.operators.skew import has_hot_key


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to `order`.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key shuffles
    only one row per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _latest_first_order() -> list[Column]:
    return [F.desc("source_file"), F.asc("pos")]


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version of each id."""
    return first_per_key(df, keys, _latest_first_order())


def latest_version_agg(columns: Sequence[str], where: Column | None = None) -> Column:
    """Build an aggregate that selects `columns` from a group's latest version, or the latest matching `where`."""
    recency = F.struct("source_file", (-F.col("pos")).alias("earliness"))
    return F.max_by(
        F.struct(*columns), recency if where is None else F.when(where, recency)
    )


def get_latest_versions_with_count(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version of each id, with `n_versions`. A row staged twice counts as one version.

    Regular ids are shuffled once, with a single sort for both ranking and grouping. Hot ids are too large for
    one task, so they are deduplicated in a separate shuffle and counted with partial aggregation.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = latest_version_agg(value_cols).alias("latest")
    is_hot = has_hot_key(df, *keys)
    version = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*value_cols))
    ranked_df = df.filter(~is_hot).withColumn("_version", version.cast("bigint"))
    regular_df = ranked_df.groupBy(*keys).agg(
        latest, F.max("_version").alias("n_versions")
    )
    hot_df = (
        df.filter(is_hot)
        .distinct()
        .groupBy(*keys)
        .agg(latest, F.count("*").alias("n_versions"))
    )
    return regular_df.unionByName(hot_df).select(*keys, "latest.*", "n_versions")


def _union_with_stored_flag(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("_stored", F.lit(False))
    )


def get_version_transitions(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return each id's latest version `before` (null for a new id) and `after` applying the incoming rows."""
    value_cols = [name for name in stored_df.columns if name != key]
    before = latest_version_agg(value_cols, where=F.col("_stored"))
    after = latest_version_agg(value_cols)
    return (
        _union_with_stored_flag(stored_df, incoming_df)
        .groupBy(key)
        .agg(before.alias("before"), after.alias("after"))
    )


def merged(stored_df: DataFrame, incoming_df: DataFrame, key: str) -> DataFrame:
    """Upsert incoming rows, returning each id's latest version with its `action`: `inserted`, `updated` or `kept`.

    Both inputs must have only a few rows per id, as stored tables do.
    """
    was_stored = F.bool_or("_stored").over(Window.partitionBy(key))
    action = (
        F.when(F.col("_stored"), "kept")
        .when(was_stored, "updated")
        .otherwise("inserted")
    )
    labelled_df = _union_with_stored_flag(stored_df, incoming_df).withColumn(
        "action", action
    )
    return first_per_key(
        labelled_df, [key], [*_latest_first_order(), F.desc("_stored")]
    ).drop("_stored")
