"""Helpers to union, repartition, collect and map DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatetake.schemas import Columns, to_ddl

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames as in `union_all`, prepending `label_col` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def labels(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Return one row per name. Union it with the data before grouping so empty groups appear in the result."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(names)).cast("array<string>")).alias(column)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a result known to be small. Raise ValueError rather than truncate if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], columns: Columns
) -> DataFrame:
    """Flat-map `func` over the rows, for I/O such as opening a file or calling an endpoint.

    Output Arrow batches are flushed at a size or row limit, since results may contain large files.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in chain.from_iterable(
            func(row) for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(result)
            buffer_size += sum(
                len(value)
                for value in result.values()
                if isinstance(value, bytes | str)
            )
            if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
