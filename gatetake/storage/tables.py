"""Parquet and CSV table I/O with explicit schemas."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatetake.schemas import Columns, to_ddl
from gatetake.storage import paths
from gatetake.storage.folders import Folder
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\ufeff"
LOGGED_EXAMPLES = 10
MONTH_COLUMN = "sale_month"

# Entries Spark creates in a table directory: part files, markers, temporary output and checksums.
_TABLE_FILES_GLOB = "{part-*,_*,.*.crc}"

# Escape quotes by doubling them, as spreadsheets expect. Preserve backslashes and surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


class IncompleteWriteError(OSError):
    """Raised when a table directory contains only the partial output of a failed or in-progress write."""


def _is_write_incomplete(spark: SparkSession, path: str) -> bool:
    if paths.is_file(spark, path) or paths.exists(spark, paths.join(path, "_SUCCESS")):
        return False
    return paths.exists(
        spark, paths.join(path, "_temporary")
    ) or not paths.count_children(spark, path, "[!_.]*")


def find_table(spark: SparkSession, root: Location, *names: str) -> str | None:
    """Return the first existing table path under `root`, trying `<name>.parquet` then `<name>` for each name."""
    candidates = (
        paths.join(root, name + suffix) for name in names for suffix in (".parquet", "")
    )
    path = next((path for path in candidates if paths.exists(spark, path)), None)
    if path and _is_write_incomplete(spark, path):
        raise IncompleteWriteError(f"the table {path} was never completed")
    return path


def read_table(
    spark: SparkSession, root: Location, *names: str, columns: Columns
) -> DataFrame:
    """Read the Parquet or CSV table located by `find_table`."""
    path = find_table(spark, root, *names)
    if path is None:
        raise FileNotFoundError(f"no table {names[0]} in {root}")
    if paths.count_children(spark, path, "part-*.csv"):
        return read_csv(spark, path, columns)
    return spark.read.schema(to_ddl(columns)).parquet(path)


def conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast `columns` in order, dropping extra columns and filling missing ones with null."""
    quoted_names = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({quoted_names.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in columns.items()
        )
    )


def log_problem_rows(rows: DataFrame, count: int, description: str) -> None:
    """Log a warning with the count and a sample of the stored problem rows, if there are any."""
    if count:
        examples = (
            " ".join(str(value) for value in row if value is not None)
            for row in rows.take(LOGGED_EXAMPLES)
        )
        log.warning("%s: %d, including %s", description, count, "; ".join(examples))


def _replace(rows: DataFrame, path: Location, file_format: str, **options) -> int:
    """Overwrite a table and return its row count. Reject non-table paths, since Spark would clear any directory.

    Spark also clears the target before writing, so new rows are materialized before an existing table is touched.
    """
    n_entries, n_table_files = (
        paths.count_children(rows.sparkSession, path, pattern)
        for pattern in ("*", _TABLE_FILES_GLOB)
    )
    if n_entries > n_table_files or paths.is_file(rows.sparkSession, path):
        raise FileExistsError(f"{path} holds something other than a table")
    if n_entries:
        rows = materialize(rows, "replacement")
    observation = Observation()
    rows.observe(observation, F.expr("count(*) AS n_rows")).write.save(
        str(path), file_format, "overwrite", **options
    )
    n_rows = observation.get["n_rows"]
    log.info("wrote %d rows to %s", n_rows, path)
    return n_rows


def write_parquet(rows: DataFrame, path: Location) -> DataFrame:
    """Overwrite a Parquet table, log its row count and read it back."""
    _replace(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def write_by_month(rows: DataFrame, path: Location, date_column: str) -> DataFrame:
    """Write a new table partitioned by the month of `date_column`, and read it back without the partition column."""
    partitioned_df = rows.withColumn(MONTH_COLUMN, F.trunc(date_column, "month")).hint(
        "rebalance", MONTH_COLUMN
    )
    if not _replace(partitioned_df, path, "parquet", partitionBy=MONTH_COLUMN):
        # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
        rows.limit(0).write.parquet(str(path), mode="append")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(str(path)).drop(MONTH_COLUMN)
    )


def write_problems(rows: DataFrame, path: Location) -> None:
    """Overwrite a table of rejected or quarantined records, and log a warning if it is not empty.

    The `raw_values` column may contain personal data and is excluded from the log.
    """
    count = _replace(rows, path, "parquet")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    log_problem_rows(stored_df.drop("raw_values"), count, f"set aside in {path}")


def write_csv(
    rows: DataFrame, path: Location, columns: Columns | None = None
) -> DataFrame:
    """Overwrite a directory of CSV part files, log its row count and read it back.

    Each part file is comma-separated UTF-8 with a byte-order mark and a header, even when there are no rows.
    Values round-trip unchanged, except that empty strings become null and timestamps are truncated to milliseconds.
    """
    columns = columns or dict(rows.dtypes)
    first_column = next(iter(columns))
    _replace(
        conform_to_schema(rows, columns).withColumnRenamed(
            first_column, BYTE_ORDER_MARK + first_column
        ),
        path,
        "csv",
        **_CSV_OPTIONS,
    )
    return read_csv(rows.sparkSession, path, columns)


def read_csv(
    spark: SparkSession, path: Location, columns: Columns | None = None
) -> DataFrame:
    """Read the output of `write_csv`. If `columns` is omitted, infer the schema at the cost of an extra pass."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return (
        reader.schema(to_ddl(columns))
        if columns
        else reader.option("inferSchema", True)
    ).csv(str(path))


def write_csv_file(
    rows: DataFrame, folder: Location, name: str, sort_columns: list[str]
) -> DataFrame:
    """Overwrite a single sorted CSV file intended for spreadsheet users, and read it back."""
    spark = rows.sparkSession
    temp_folder = Folder(paths.qualify(spark, scratch_path(spark, "csv")))
    write_csv(
        rows.repartition(1).sortWithinPartitions(*map(F.asc_nulls_last, sort_columns)),
        temp_folder.root,
    )
    (part_file,) = (
        entry
        for entry in paths.children(spark, temp_folder.root)
        if entry.startswith("part-")
    )
    with temp_folder.open(part_file) as content:
        Folder(paths.qualify(spark, folder)).put(name, content)
    return read_csv(spark, paths.join(folder, name), dict(rows.dtypes))
