"""Helpers for applying vectorized functions to a text DataFrame in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

from gatetake.llm.kernels.arrays import flag_run_starts, sizes_to_offsets, find_runs

BLOCK_BYTES = 1 << 18

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 128

# Takes a block with a `text` column and returns the output columns as Arrow or NumPy arrays.
BlockFunction = Callable[[pa.RecordBatch], Sequence]


def text_column() -> Column:
    """Cast the `text` column to string, since an all-null column may be untyped."""
    return F.col("text").cast("string").alias("text")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * max(map(len, df.columns)) + base_name


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with at most `block_bytes` of text, excluding the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, count in zip(
            *find_runs(flag_run_starts(sizes_to_offsets(sizes)[:-1] // block_bytes))
        ):
            yield batch.slice(start, count)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow or NumPy columns, cast to the schema that Spark expects."""
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_blocks(
    df: DataFrame, func: BlockFunction, schema_ddl: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply `func` to each block. Its output must match `schema_ddl` and may have any number of rows."""
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(block), schema)
            for block in iter_text_blocks(batches, block_bytes)
        )

    return df.mapInArrow(process_batches, schema_ddl)


def add_struct_column(
    docs: DataFrame,
    func: BlockFunction,
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """Append the output of `func` as a struct column, without a shuffle. Returns the DataFrame and column name."""
    result_col = unique_column_name(docs, "result")
    result_type = StructType.fromDDL(schema_ddl)
    schema = pa.schema(to_arrow_type(result_type))

    def add_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield block.append_column(
                result_col, to_record_batch(func(block), schema).to_struct_array()
            )

    # Rename pass-through columns by position, since Arrow functions do not support all column names.
    safe_names = (
        column if column == "text" else f"c{index}"
        for index, column in enumerate(docs.columns)
    )
    renamed = docs.toDF(*safe_names).withColumn("text", text_column())
    annotated = renamed.mapInArrow(
        add_results, StructType([*renamed.schema, StructField(result_col, result_type)])
    )
    return annotated.toDF(*docs.columns, result_col), result_col
