"""Flatten parsed exports into typed rows and quarantine records that fail type validation.

Records are exploded and numbered within each export, so no shuffle is needed. The projections are generated
as SQL strings because they are wide and derived from the table definitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.schemas import FLAG, TEXT, ExportTable
from gatetake.sources.trees import FileTree
from gatetake.staging.documents import EXPORT_PATTERN, parse_documents
from gatetake.storage.scratch import materialize

# Sentinel `table_name` for a rejected export. The record's only value is the rejection reason.
_REJECTION = "rejection"


def _value_sql(record: str, path: str) -> str:
    """Build SQL that reads a field as a string. Empty strings become null; arrays are joined with semicolons."""
    field = ".".join(
        [record, *(f"`{name}`" for name in path.removesuffix("[]").split("."))]
    )
    return (
        f"concat_ws(';', {field})"
        if path.endswith("[]")
        else f"if({field} = '', NULL, {field})"
    )


def _records_sql(table: ExportTable) -> str:
    """Build SQL that extracts one table's records in document order, each as an array of `table.values`."""
    tables_by_key = {level.key: level for level in table.lineage}
    value_exprs = (
        _value_sql(f"one_of_{source_table.name}", source_table.path(column))
        for column, source_table in (
            dict.fromkeys(table.values, table) | tables_by_key
        ).items()
    )
    sql = f"array({', '.join(value_exprs)})"
    for level in reversed(table.lineage):
        root_expr = "document.included" if level.is_lookup else "document"
        parent_expr = f"one_of_{level.parent.name}" if level.parent else root_expr
        sql = f"transform(coalesce({parent_expr}.{level.name}, array()), one_of_{level.name} -> {sql})"
        if level is not table:
            sql = f"flatten({sql})"
    return sql


def _invalid_columns_sql(table: ExportTable) -> str:
    """Build SQL for the sorted names of the columns that fail type validation, or an empty string if none do."""

    def is_invalid_sql(value: str, dtype: str) -> str:
        # Check booleans explicitly, since Spark's cast also accepts strings such as "no" and "y".
        return (
            f"{value} NOT IN ('true', 'false')"
            if dtype == FLAG
            else f"try_cast({value} AS {dtype}) IS NULL"
        )

    checks = (
        f"if(raw[{index}] IS NOT NULL AND {is_invalid_sql(f'raw[{index}]', dtype)}, '{name}', NULL)"
        for index, (name, dtype) in sorted(
            enumerate(table.values.items()), key=lambda item: item[1]
        )
        if dtype != TEXT
    )
    return f"concat_ws(',', {', '.join(checks)})"


class ExportRecords:
    """Records parsed from a set of exports, each routed to either its table or quarantine."""

    def __init__(self, records: DataFrame, tables: Sequence[ExportTable]):
        self._records = records
        self._tables = tables

    @classmethod
    def parse(cls, files: DataFrame, tables: Sequence[ExportTable]) -> "ExportRecords":
        """Parse records for the given tables from a DataFrame with `file_path` and `content` columns."""
        sql_by_table = {table.name: _records_sql(table) for table in tables}
        sql_by_table[_REJECTION] = "if(error IS NULL, NULL, array(array(error)))"
        stack_args = ", ".join(f"'{name}', {sql}" for name, sql in sql_by_table.items())
        records = (
            parse_documents(files, tables)
            .selectExpr(
                "source_file",
                f"stack({len(sql_by_table)}, {stack_args}) AS (table_name, records)",
            )
            .selectExpr(
                "source_file", "posexplode(records) AS (pos, raw)", "table_name"
            )
        )
        validation_cases = " ".join(
            f"WHEN '{table.name}' THEN {_invalid_columns_sql(table)}"
            for table in tables
        )
        return cls(
            records.selectExpr(
                f"CASE table_name {validation_cases} END AS bad_columns", "*"
            ),
            tables,
        )

    @classmethod
    def read(cls, lake: FileTree, tables: Sequence[ExportTable]) -> "ExportRecords":
        """Read records for the given tables from a lake's exports."""
        return cls(
            lake.read(EXPORT_PATTERN, lambda files: cls.parse(files, tables)._records),
            tables,
        )

    def stored(self) -> "ExportRecords":
        """Materialize the records so that repeated reads do not parse the exports again."""
        partition_by = "table_name" if len(self._tables) > 1 else None
        return ExportRecords(
            materialize(self._records, "records", partition_by), self._tables
        )

    def rows(self, table: ExportTable) -> DataFrame:
        """Return one table's typed rows, including all versions. Quarantined records leave gaps in `pos`."""
        casts = (
            f"try_cast(raw[{i}] AS {dtype}) AS `{name}`"
            for i, (name, dtype) in enumerate(table.values.items())
        )
        valid_df = self._records.filter(
            (F.col("table_name") == table.name) & (F.col("bad_columns") == "")
        )
        return valid_df.selectExpr("source_file", "pos", *casts).select(*table.columns)

    def quarantined(self) -> DataFrame:
        """Return records with an invalid numeric or boolean field (including parent ids), with their raw values."""
        column_name_cases = " ".join(
            f"WHEN '{table.name}' THEN array({', '.join(map(repr, table.values))})"
            for table in self._tables
        )
        raw_values = f"map_from_arrays(CASE table_name {column_name_cases} END, raw) AS raw_values"
        invalid_df = self._records.filter("bad_columns <> ''")
        return invalid_df.selectExpr(
            "table_name", "source_file", "pos", "bad_columns", raw_values
        )

    def rejected_files(self) -> DataFrame:
        """Return the rejected exports, with the rejection reason."""
        return self._records.filter(F.col("table_name") == _REJECTION).selectExpr(
            "source_file", "raw[0] AS error"
        )
