"""Skew-aware window operators that never sort a whole table, or all rows of a hot key, in a single task.

Regular keys use one shuffle and a plain window. Only hot keys are range-partitioned and then recombined.

An optional `fold` first reduces rows with the same key and order values, for example by summing them or keeping
the latest version. Passing it here reuses the window's shuffle instead of adding another.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetake.operators.skew import has_hot_key
from gatetake.storage.scratch import materialize

Fold = Callable[[DataFrame], DataFrame]


def _partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows and add the partition id as `_range`. Materialized because the boundaries are sampled."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )


def _split_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], fold: Fold | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular keys and range-partitioned hot keys, applying `fold` to both. Null keys are dropped."""
    keyed_df = materialize(
        rows.filter(reduce(and_, map(F.isnotnull, keys))), "sequences"
    )
    is_hot = has_hot_key(keyed_df, *keys)
    regular_df = keyed_df.filter(~is_hot).repartition(*keys)
    hot_df = keyed_df.filter(is_hot)
    if fold:
        regular_df = fold(regular_df)
        hot_df = fold(hot_df)
    return regular_df, _partition_by_range(hot_df, [*keys, *order])


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    fold: Fold | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row with the same non-null keys.

    It is null for a key's first row. When a key spans several ranges, each range's last row is carried into the next.
    """
    regular_df, ranged_df = _split_hot_keys(rows, keys, order, fold)
    current = F.struct(*columns)
    boundaries_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(F.max_by(current, F.struct(*order)).alias("_last"))
        .select(
            *keys,
            "_range",
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_range"))
            .alias("_handed_on"),
        )
    )
    lag_in_key = F.lag(current).over(Window.partitionBy(*keys).orderBy(*order))
    lag_in_range = F.lag(current).over(
        Window.partitionBy(*keys, "_range").orderBy(*order)
    )
    hot_df = ranged_df.join(boundaries_df, [*keys, "_range"]).select(
        *regular_df.columns, F.coalesce(lag_in_range, "_handed_on").alias("previous")
    )
    return regular_df.withColumn("previous", lag_in_key).unionByName(hot_df)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    fold: Fold | None = None,
) -> DataFrame:
    """Add `total_<column>`, the running total of each column per key. Keys and columns must not be null.

    When a key spans several ranges, each range is offset by the sum of the preceding ranges.
    """
    regular_df, ranged_df = _split_hot_keys(rows, keys, order, fold)
    dtypes = dict(regular_df.dtypes)
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums_df = ranged_df.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = sums_df.select(
        *keys,
        "_range",
        *(
            F.sum(name).over(preceding_ranges).alias(f"_before_{name}")
            for name in columns
        ),
    )

    def running_sum(name: str, *partition_cols: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def as_total(name: str, total: Column) -> Column:
        return total.cast(dtypes[name]).alias(f"total_{name}")

    regular_totals = (as_total(name, running_sum(name, *keys)) for name in columns)
    hot_totals = (
        as_total(
            name, running_sum(name, *keys, "_range") + F.zeroifnull(f"_before_{name}")
        )
        for name in columns
    )
    hot_df = ranged_df.join(offsets_df, [*keys, "_range"]).select(
        *regular_df.columns, *hot_totals
    )
    return regular_df.select("*", *regular_totals).unionByName(hot_df)
