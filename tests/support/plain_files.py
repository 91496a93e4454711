"""Reference extraction and staging for validating the Spark jobs, one file at a time using only the standard library."""

import csv
import gzip
import hashlib
import io
import json
import re
import zipfile
import zlib
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase

from gatetake import schemas
from gatetake.sources.registry import DELIVERY_SOURCES
from tests.support.tables import read_rows

_INVALID = object()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_files_under(data_dir: str, prefix: str) -> dict[str, bytes | None]:
    rows = read_rows(data_dir, "source_files")
    return {
        row["file_path"][len(prefix) :]: row["content"]
        for row in rows
        if row["file_path"].startswith(prefix)
    }


def archive_entries(data_dir: str) -> list[tuple]:
    """Return (archive, source, member, file name, status, content) tuples in delivery order."""
    entries = []
    for row in sorted(
        read_rows(data_dir, "source_files"),
        key=lambda row: (row["modified_at"], row["file_path"]),
    ):
        stream = io.BytesIO(row["content"] or b"")
        if not (
            fnmatchcase(row["file_path"], "drop/*.zip") and zipfile.is_zipfile(stream)
        ):
            continue
        archive = zipfile.ZipFile(stream)
        for source in DELIVERY_SOURCES:
            for member in {
                name for name in archive.namelist() if fnmatchcase(name, source.members)
            }:
                name, gzipped = re.subn(r"(?i)\.gz$", "", member.split("/")[-1])
                try:
                    content = (gzip.decompress if gzipped else bytes)(
                        archive.read(member)
                    )
                except (OSError, EOFError, zlib.error, zipfile.BadZipFile):
                    content = None
                entries.append((row["file_path"], source.name, member, name, content))
    readable_counts = Counter(
        (path, source, name)
        for path, source, _, name, content in entries
        if content is not None
    )
    return [
        (path, source, member, name, status, content)
        for path, source, member, name, content in entries
        for status in [
            (
                "corrupt"
                if content is None
                else "collision" if readable_counts[path, source, name] > 1 else "ok"
            )
        ]
    ]


def expected_landed_files(data_dir: str) -> dict[str, bytes]:
    entries = archive_entries(data_dir)
    return {
        f"{source}/{name}": content
        for _, source, _, name, status, content in entries
        if status == "ok"
    }


def parse_export(content: bytes | None) -> tuple[str, dict]:
    """Parse a JSON export and return (status, document), keeping numbers as strings."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    if content is None or content.decode(errors="ignore").encode() != content:
        return "rejected", {}
    text = content.decode()
    parsers = {
        "ok": lambda: decoder.decode(text),
        "salvaged": lambda: {"orders": decoder.raw_decode(text, text.index("["))[0]},
    }
    for status, parse in parsers.items():
        try:
            document = parse()
        except ValueError:
            continue
        if isinstance(document, dict) and isinstance(document.get("orders", []), list):
            return status, document
        break
    return "rejected", {}


def exports(lake_files: dict) -> dict[str, tuple[str, dict]]:
    export_files = {
        path: content
        for path, content in lake_files.items()
        if re.fullmatch(r"orders/[^/]*\.json", path)
    }
    return {
        path.split("/")[-1]: parse_export(content)
        for path, content in export_files.items()
    }


def at(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def get_list_at_path(value, path: str) -> list:
    return nested_value if isinstance(nested_value := at(value, path), list) else []


def _cast_value(value, dtype: str):
    if value is None or value == "":
        return None
    if dtype == schemas.FLAG:
        return (
            value
            if isinstance(value, bool)
            else {"true": True, "false": False}.get(str(value), _INVALID)
        )
    if dtype == schemas.TEXT:
        return value
    try:
        if dtype == schemas.INTEGER:
            return int(str(value))
        return Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (ValueError, ArithmeticError):
        return _INVALID


def flatten(
    lake_files: dict, table: schemas.ExportTable
) -> tuple[list[dict], list[tuple]]:
    """Flatten the exports into a table's valid rows and quarantined (table, file, position, invalid columns) tuples."""
    rows, quarantined = [], []
    for file, (_, document) in exports(lake_files).items():
        records = [({}, document.get("included") if table.is_lookup else document)]
        for level in table.lineage:
            records = [
                (keys | {level.key: at(child, level.path(level.key))}, child)
                for keys, record in records
                for child in get_list_at_path(record, level.name)
            ]
        for pos, (keys, record) in enumerate(records):
            raw = {
                column: at(record, table.path(column)) for column in table.fields
            } | keys
            row = {
                name: _cast_value(raw[name], dtype)
                for name, dtype in table.values.items()
            }
            row |= {"source_file": file, "pos": pos}
            row["related_order_ids"] = ";".join(
                get_list_at_path(record, "related_order_ids")
            )
            if invalid_columns := sorted(
                name for name, value in row.items() if value is _INVALID
            ):
                quarantined.append((table.name, file, pos, ",".join(invalid_columns)))
            else:
                rows.append({name: row[name] for name in table.columns})
    return rows, quarantined


def latest(rows: list[dict], key: str) -> list[dict]:
    return list(
        {
            row[key]: row
            for row in sorted(rows, key=lambda row: (row["source_file"], -row["pos"]))
        }.values()
    )


def expected_pos_rows(lake_files: dict, table: schemas.TillTable) -> list[dict]:
    rows = []
    for path, content in lake_files.items():
        if content and re.fullmatch(rf"{table.name}/[^/]*\.csv", path):
            stream = io.StringIO(
                content.decode("utf-8-sig", "replace").lstrip("\r\n"), newline=""
            )
            for record in csv.DictReader(stream, delimiter=table.delimiter):
                row = {"source_file": path.split("/")[-1]}
                for name, dtype in table.fields.items():
                    value = _cast_value(
                        record.get(table.headers.get(name, name)), dtype
                    )
                    row[name] = None if value is _INVALID else value
                rows.append(row)
    return rows


def expected_staging_tables(lake_files: dict) -> dict[str, list[dict]]:
    """Return the expected rows of the twelve staging tables, keyed by table name."""
    return {
        **{
            table.name: flatten(lake_files, table)[0]
            for table in schemas.TRANSACTION_TABLES
        },
        **{
            table.name: latest(flatten(lake_files, table)[0], "id")
            for table in schemas.LOOKUP_TABLES
        },
        **{
            table.name: expected_pos_rows(lake_files, table)
            for table in schemas.TILL_TABLES
        },
    }


def dated_lines(logs: dict) -> list[tuple[date, str]]:
    lines = []
    for content in (
        content for path, content in logs.items() if content and path.endswith(".log")
    ):
        for line in re.split(r"\r?\n", content.decode(errors="replace")):
            try:
                log_date = date.fromisoformat(line[:10])
            except ValueError:
                continue
            if line.startswith(str(log_date)):
                lines.append((log_date, line))
    return lines
