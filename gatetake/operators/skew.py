"""Hot key detection, so that only keys too large for one task incur the cost of skew handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
# Sample counts below this are unreliable and indicate a key small enough for a single task.
_MIN_SAMPLE_COUNT = 20
_HOT_KEYS_PER_PARTITION = 4


def has_hot_key(df: DataFrame, *keys: str) -> Column:
    """Return a predicate matching rows whose key would fill about a quarter of a shuffle partition or more.

    This eagerly scans the keys once and counts a sample, so use it only to choose an execution strategy, never
    to determine results. All rows of a key get the same value, and null is treated like any other key.
    Regardless of table size, at most four keys per shuffle partition are hot.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*keys)
    sample_df = df.select(key_hash.alias("digest")).sample(_SAMPLE_FRACTION, seed=0)
    frequent_df = (
        sample_df.rollup("digest").count().filter(F.col("count") >= _MIN_SAMPLE_COUNT)
    )
    counts = dict(frequent_df.orderBy(F.desc("count")).take(max_hot_keys + 1))
    sample_size = counts.pop(None, 0)
    return key_hash.isin(
        [
            value
            for value, count in counts.items()
            if count * max_hot_keys >= sample_size
        ]
    )
