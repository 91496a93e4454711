"""Read the till (point-of-sale) feeds, whose column order varies between files.

Spark's CSV source assumes one schema for all files, so the text is split with regular expressions and fields
are mapped to columns using each file's header.

Large files are read line by line across multiple tasks. This needs a first pass to check that no quoted field contains
a line break. Files with multiline fields are not splittable and are parsed whole, like small files.
"""

import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.functions.files import base_name, decode_utf8_lossy
from gatetake.functions.text import blank_to_null
from gatetake.operators.joins import lookup_join
from gatetake.schemas import TEXT, TillTable
from gatetake.sources.trees import FileTree, Opener
from gatetake.storage.folders import CHUNK_BYTES
from gatetake.storage.scratch import materialize
from gatetake.storage.tables import BYTE_ORDER_MARK

# Matches a quoted field, with quotes escaped by doubling. An unterminated field extends to the end of the input.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?+'


def _records(text: Column, delimiter: str) -> Column:
    """Split text into non-empty records on LF or CRLF, except inside a field that starts with a quote."""
    record_pattern = rf'(?:[^"\r\n]++|(?<![^{re.escape(delimiter)}\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
    return F.regexp_extract_all(text, F.lit(record_pattern), 0)


def _split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    escaped_delimiter = re.escape(delimiter)
    field_pattern = F.lit(
        f"{escaped_delimiter}((?:{_QUOTED_FIELD_PATTERN})?+[^{escaped_delimiter}]*+)"
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), field_pattern, 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, escaped_delimiter)
    )


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def _with_field_positions(
    files: DataFrame, header: Column, table: TillTable
) -> DataFrame:
    """Add a `places` column with the zero-based header index of each table field, or -1 if it is missing."""
    expected_names = F.lit([table.headers.get(name, name) for name in table.fields])
    positions = F.transform(
        expected_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    header_names = F.transform(_split_fields(header, table.delimiter), _unquote)
    return (
        files.withColumn("names", header_names)
        .withColumn("places", positions)
        .drop("names")
    )


def _parse_records(records: DataFrame, table: TillTable) -> DataFrame:
    """Parse a DataFrame with `source_file`, `places` and `record` columns into typed staging rows."""
    typed_columns = (
        blank_to_null(_unquote(F.get("fields", F.col("places")[index])))
        .try_cast(dtype)
        .alias(name)
        for index, (name, dtype) in enumerate(table.fields.items())
    )
    return records.withColumn(
        "fields", _split_fields(F.col("record"), table.delimiter)
    ).select("source_file", *typed_columns)


def parse_till_files(files: DataFrame, table: TillTable) -> DataFrame:
    """Parse a DataFrame with `file_path` and `content` columns into one typed row per record.

    Blank lines are skipped. Unknown columns and extra fields are dropped. Missing fields, empty fields and
    invalid numbers become null. Text is preserved, with invalid UTF-8 bytes replaced by U+FFFD.
    """
    text = F.ltrim(decode_utf8_lossy("content"), F.lit(BYTE_ORDER_MARK))
    file_records = files.select(
        base_name("file_path").alias("source_file"),
        _records(text, table.delimiter).alias("records"),
    )
    record = F.explode(F.slice("records", 2, F.array_size("records"))).alias("record")
    return _parse_records(
        _with_field_positions(file_records, F.get("records", 0), table).select(
            "source_file", "places", record
        ),
        table,
    )


def _read_header_line(file: dict, open_file: Opener) -> Iterator[dict]:
    """Yield a file's header, unless it is not a plain first line or the file ends in CR (misread as a line ending)."""
    bom = BYTE_ORDER_MARK.encode()
    with open_file() as stream:
        first_line, newline, _ = (
            stream.read(CHUNK_BYTES).removeprefix(bom).partition(b"\n")
        )
        stream.seek(-1, io.SEEK_END)
        header = first_line.removesuffix(b"\r")
        last_byte = stream.read(1)
    if newline and header and not header.startswith(bom) and last_byte != b"\r":
        yield {"file_path": file["file_path"], "header": header}


def _find_splittable_files(large_files: FileTree, table: TillTable) -> DataFrame:
    """Return the files with no multiline records, each with its `header` and the number of lines equal to it."""
    headers = large_files.visit(
        large_files.find(table.pattern),
        _read_header_line,
        {"file_path": TEXT, "header": "binary"},
    )
    headers = materialize(
        headers.withColumn("header", decode_utf8_lossy("header")), "headers"
    )
    line = F.col("line")
    has_unclosed_quote = line.contains('"') & (
        F.size(_records(F.concat(line, F.lit("\nnext")), table.delimiter)) == 1
    )
    splittable_files = (
        lookup_join(
            large_files.lines_by_file(table.pattern), headers, "file_path", how="inner"
        )
        .groupBy("file_path")
        .agg(
            F.count_if(line == F.col("header")).alias("n_headers"),
            F.bool_or(has_unclosed_quote).alias("runs_on"),
        )
        .filter("NOT runs_on")
        .join(headers, "file_path")
        .withColumn("source_file", base_name("file_path"))
    )
    return materialize(
        _with_field_positions(splittable_files, F.col("header"), table), "line-files"
    )


def _parse_lines(lines: DataFrame, files: DataFrame, table: TillTable) -> DataFrame:
    """Parse the files from `_find_splittable_files` into typed rows. Repeated headers are treated as data."""
    records = lookup_join(lines, files, "file_path", how="inner").filter(
        "line <> header"
    )
    repeated_headers = files.withColumn(
        "line", F.explode(F.array_repeat("header", F.expr("int(n_headers) - 1")))
    )
    columns = ("source_file", "places", "line AS record")
    return _parse_records(
        records.selectExpr(*columns).union(repeated_headers.selectExpr(*columns)), table
    )


def read_till(lake: FileTree, table: TillTable) -> DataFrame:
    """Read one till feed from a lake as staging rows. Whole-file and line-based reads give the same result."""

    def read_whole_files(tree: FileTree) -> DataFrame:
        return tree.read(table.pattern, lambda files: parse_till_files(files, table))

    large_files = lake.splittable(table.pattern)
    if large_files is None:
        return read_whole_files(lake)
    splittable_files = _find_splittable_files(lake.only(large_files), table)
    lines = lake.only(
        large_files.join(splittable_files, "file_path", "left_semi")
    ).lines_by_file(table.pattern)
    remaining_files = lake.only(
        lake.listing(table.pattern).join(splittable_files, "file_path", "left_anti")
    )
    return read_whole_files(remaining_files).union(
        _parse_lines(lines, splittable_files, table)
    )
