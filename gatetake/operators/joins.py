"""Many-to-one joins that handle skewed join keys."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _force_reshuffle(key: str) -> Column:
    """Wrap a join key in a no-op expression so Spark cannot reuse an existing partitioning.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from the
    join's own shuffles and nothing downstream relies on them. A table that was just deduplicated or grouped
    by the key would skip its shuffle, which disables skew join optimisation.
    """
    return F.greatest(key, key)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough. Otherwise both sides are shuffled and skewed
    partitions are split across as many tasks as needed.
    """
    if how in ("inner", "left_semi"):
        df = df.filter(reduce(and_, map(F.isnotnull, keys)))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        and_,
        (
            _force_reshuffle(key) == _force_reshuffle(alias)
            for key, alias in key_aliases.items()
        ),
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join_null_safe(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in `keys_df`, using null-safe equality."""
    return df.join(
        keys_df.select(F.col(key).alias("_wanted")),
        F.col(key).eqNullSafe(F.col("_wanted")),
        "left_semi",
    )
