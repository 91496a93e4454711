"""Parse valid and malformed order exports with Spark's native JSON reader.

All scalars are read as strings and cast later, so that a non-numeric id is detected instead of silently
becoming null. Well-formed exports are parsed once. The rest take a slower fallback path that distinguishes
invalid JSON from schema mismatches, salvages what it can and parses each array entry separately.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.functions.files import base_name
from gatetake.schemas import MONEY, ORDERS, ExportTable

# Glob pattern for export files in the lake.
EXPORT_PATTERN = ExportTable.pattern

# The structure of a JSON value: a dict for an object, a one-item list for an array and None for a scalar.
Shape = dict | list | None

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# The wrapper's key and the id of its trailing sentinel entry. Random, so no export can close or spoof the wrapper.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"


def document_shape(tables: Sequence[ExportTable]) -> dict:
    """Build the shape of the export fields that the given tables need. The reader skips all other fields."""

    def add_field(record: dict, path: str) -> None:
        *parents, leaf = path.split(".")
        for name in parents:
            record = record.setdefault(name, {})
        record[leaf.removesuffix("[]")] = [None] if leaf.endswith("[]") else None

    document = {ORDERS.name: [{ORDERS.key: None}]}
    for table in tables:
        record = document.setdefault("included", {}) if table.is_lookup else document
        for level in table.lineage:
            (record,) = record.setdefault(level.name, [{}])
            add_field(record, level.path(level.key))
        for column in table.fields:
            add_field(record, table.path(column))
    return document


def _shape_to_ddl(shape: Shape) -> str:
    if isinstance(shape, dict):
        return (
            "struct<"
            + ", ".join(
                f"`{name}`: {_shape_to_ddl(field_shape)}"
                for name, field_shape in shape.items()
            )
            + ">"
        )
    return f"array<{_shape_to_ddl(shape[0])}>" if shape else "string"


def _shallow_shape(shape: Shape) -> Shape:
    """Return a shape that keeps array entries as JSON strings, so a schema mismatch in one cannot affect the others."""
    if isinstance(shape, dict):
        return {
            name: _shallow_shape(field_shape) for name, field_shape in shape.items()
        }
    return [None] if shape else None


def _parse_array_entries(shallow_value: Column, shape: Shape) -> Column:
    """Parse the array entries of a value that was read with `_shallow_shape(shape)`."""
    if shape == _shallow_shape(shape):
        return shallow_value
    if isinstance(shape, dict):
        return F.struct(
            *(
                _parse_array_entries(shallow_value[name], field_shape).alias(name)
                for name, field_shape in shape.items()
            )
        )
    entries = F.transform(
        shallow_value,
        lambda text: F.from_json(text, _shape_to_ddl(_shallow_shape(shape[0]))),
    )
    return F.transform(entries, lambda entry: _parse_array_entries(entry, shape[0]))


def _parse_wrapped_json(text: Column, shape: Shape) -> Column:
    """Parse text inside a JSON wrapper. Without it, the reader stops after one value and ignores trailing content."""
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['),
        text,
        F.lit(f',{{"orders":[{{"order_id":"{_WRAPPER_KEY}"}}]}}]}}'),
    )
    return F.from_json(
        wrapped,
        _shape_to_ddl({_WRAPPER_KEY: [shape], "fault": None}),
        _STRICT_JSON_OPTIONS,
    )


def _is_single_valid_value(wrapper_column: str) -> Column:
    """Check that the text parsed by `_parse_wrapped_json` was exactly one valid value of the expected shape."""
    sentinel_is_next = (
        F.get(f"{wrapper_column}.{_WRAPPER_KEY}", 1)
        .cast("string")
        .contains(_WRAPPER_KEY)
    )
    return F.isnull(f"{wrapper_column}.fault") & F.coalesce(
        sentinel_is_next, F.lit(False)
    )


def _quote_long_amounts(text: Column, tables: Sequence[ExportTable]) -> Column:
    """Quote long amounts to preserve precision, since the reader would parse unquoted numbers as doubles."""
    money_keys = {
        table.path(name)
        for table in tables
        for name, dtype in table.fields.items()
        if dtype == MONEY
    }
    number_pattern = (
        r"(?=[-0-9.]{16})-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    )
    amount_pattern = (
        rf'("(?:{"|".join(sorted(money_keys))})"\s*:\s*)({number_pattern})(?=\s*[,}}])'
    )
    return F.regexp_replace(text, amount_pattern, '$1"$2"') if money_keys else text


def parse_documents(files: DataFrame, tables: Sequence[ExportTable]) -> DataFrame:
    """Parse each export file into one row with `source_file`, `status`, `error` and `document`.

    - `ok`: a JSON object whose `orders` is an array or absent.
    - `salvaged`: invalid JSON, usually truncated, with a complete array starting at the first bracket. That
      array is used as the orders, and the lookups are lost.
    - `rejected`: anything else. Only these rows have an `error` and a null `document`.
    """
    shape = document_shape(tables)
    text = F.col("text")
    is_json = F.col("is_json")
    fast_path_document = F.get(f"typed.{_WRAPPER_KEY}", 0)
    array_start = F.instr(text, "[")
    salvaged_orders = F.when(
        array_start > 0,
        F.from_json(F.substr(text, array_start), "array<string>", _STRICT_JSON_OPTIONS),
    )
    shallow_schema = _shape_to_ddl(_shallow_shape(shape))
    shallow_document = F.when(
        is_json, F.from_json(text, shallow_schema, _STRICT_JSON_OPTIONS)
    ).otherwise(
        F.from_json(F.lit("{}"), shallow_schema).withField("orders", salvaged_orders)
    )
    has_orders = F.isnotnull("outline.orders")
    error = (
        F.when(F.col("is_regular"), None)
        .when(F.isnull("content"), "cannot be read")
        .when(text.isNull(), "not valid UTF-8")
        .when(has_orders, None)
        .when(~is_json, "invalid JSON without a complete array of orders")
        .when(~text.rlike(r"\A\s*\{"), "not a JSON object")
        .when(
            F.array_contains(F.json_object_keys(text), "orders"),
            "orders is not an array",
        )
    )
    # Use one projection per step: each parse result is reused and must not be inlined and re-evaluated.
    return (
        files.withColumn(
            "text",
            _quote_long_amounts(
                F.try_validate_utf8(F.col("content").cast("string")), tables
            ),
        )
        .withColumn("typed", _parse_wrapped_json(text, shape))
        .withColumn(
            "is_regular",
            _is_single_valid_value("typed") & F.isnotnull(fast_path_document["orders"]),
        )
        .withColumn(
            "untyped", F.when(~F.col("is_regular"), _parse_wrapped_json(text, None))
        )
        .withColumn("is_json", F.col("is_regular") | _is_single_valid_value("untyped"))
        .withColumn("outline", F.when(~F.col("is_regular"), shallow_document))
        .withColumn("error", error)
        .select(
            base_name("file_path").alias("source_file"),
            F.when(F.isnotnull("error"), "rejected")
            .when(is_json, "ok")
            .otherwise("salvaged")
            .alias("status"),
            "error",
            F.when(F.col("is_regular"), fast_path_document)
            .when(F.isnull("error"), _parse_array_entries(F.col("outline"), shape))
            .alias("document"),
        )
    )
