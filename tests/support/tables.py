"""Helpers for writing small synthetic datasets."""

import os
import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gatetake import schemas

COLUMNS = {
    **{schemas.qualified_name(table): table.columns for table in schemas.EXPORT_TABLES},
    **{schemas.qualified_name(table): table.fields for table in schemas.TILL_TABLES},
    "scenario_requests": schemas.SCENARIO_REQUESTS,
    "source_files": schemas.SOURCE_FILES,
}

_FIRST_ARRIVAL_TIMESTAMP = 1_700_000_000

_ARROW_TYPES = {
    schemas.INTEGER: pa.int64(),
    schemas.MONEY: pa.decimal128(18, 2),
    schemas.FLAG: pa.bool_(),
    schemas.TEXT: pa.string(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as Parquet tables in `folder`. Omitted tables are empty and omitted data columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [
            {"source_file": "ORDERS_1.json", "pos": pos, **row}
            for pos, row in enumerate(tables.get(name, []))
        ]
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_packed(folder: Path, files: dict[str, bytes | None]) -> str:
    """Write a dataset with `files` in its `source_files` table, with `modified_at` increasing in the given order."""
    rows = [
        {
            "file_path": path,
            "content": content,
            "modified_at": datetime.fromtimestamp(mtime, UTC),
        }
        for mtime, (path, content) in enumerate(
            files.items(), start=_FIRST_ARRIVAL_TIMESTAMP
        )
    ]
    return write_tables(folder, source_files=rows)


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    """Write `files` to disk, with modification times increasing in the given order."""
    for mtime, (path, content) in enumerate(
        files.items(), start=_FIRST_ARRIVAL_TIMESTAMP
    ):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (mtime, mtime))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


_DAYS = [
    f"{month}-{day:02d}"
    for month in ("2025-10", "2026-02", "2026-06", "2026-08")
    for day in (1, 2, 3, 4, 28, 30)
]
_TIME_SUFFIXES = [
    "",
    "",
    "T20:00:00Z",
    " 20:00:00",
    "T00:30:00.250+01:00",
    "T23:30:00-02:30",
    "T25:00:00",
    "T20:00",
    " soir",
]
_NAMES = [
    "A - Est",
    "A - EST",
    "A - Union Est",
    "A - Est ",
    "A - B - Étang",
    "Gala",
    "A - ",
    "A - - zèbre",
    "A - Œil",
]

_VALUES = {
    "id": range(1, 26),
    "session_id": range(1, 29),
    "order_id": range(1, 40),
    "order_product_id": range(1, 60),
    "ticket_id": range(1, 300),
    "charge_id": range(1, 60),
    "payment_id": range(1, 300),
    "customer_id": range(1, 25),
    "capacity": [0, 8, 16, 400, -8],
    "ext_id": ["", "k", "K", "K ", "007", "7", *(f"C{i}" for i in range(20))],
    "related_order_ids": [
        "",
        "",
        "",
        "",
        "",
        "",
        "3",
        " 4 ;5",
        "x;;6",
        "999",
        "7;7",
        "30;31",
    ],
    "vente_date": [
        "04/10/2025",
        "04-02-2026",
        "2026-06-01",
        "31/02/2026",
        "1/2/2026",
        "01/02/2026 10:00",
        "",
    ],
    "ligne_total": [
        "12,50",
        "-12,50",
        " 3.005 ",
        "+7",
        "-0,005",
        "1 234,5",
        "1.234,5",
        "5 €",
        "1e3",
        ",",
        "",
        "5,",
    ],
    "opponent": ["Est", "EST", "Gala", "Étang", "Nobody", ""],
    "competition_name": ["LIGUE DES SEPT RIVES", "Never played"],
    "venue_name": ["ÉCRIN", "Never played"],
    "match_month": [0, 1, 6, 12, 13],
    **dict.fromkeys(
        ("creation_date", "payment_time", "start_at", "end_at", "date_match"),
        ["", "n/a", *(day + suffix for day in _DAYS for suffix in _TIME_SUFFIXES)],
    ),
    schemas.INTEGER: range(1, 6),
    schemas.MONEY: [
        Decimal(text) for text in ("0.00", "0.50", "12.50", "-12.50", "1999.99")
    ],
    schemas.FLAG: [False, False, True],
    schemas.TEXT: ["", "a", "A", ' "a",\\\r\n b '],
}

_TABLE_VALUES = {
    "match_sessions": {"name": _NAMES},
    "venues": {"id": range(1, 5), "name": ["ÉCRIN", "dôme", 'HALLE "A", B', ""]},
    "competitions": {
        "id": range(1, 5),
        "name": ["LIGUE DES SEPT RIVES", "TROPHÉE OSTRAVENT", "coupe"],
    },
}

_ROW_COUNTS = {
    "venues": 12,
    "competitions": 12,
    "tickets": 500,
    "order_payments": 400,
    "fb_transactions": 300,
}


def write_fuzzed_tables(folder: Path, seed: int) -> str:
    """Write random tables from a small pool of edge-case values, so nulls, ties, duplicates and orphan keys co-occur."""
    rng = random.Random(seed)

    def generate_row(table: str, pos: int) -> dict:
        value_pools = {**_VALUES, **_TABLE_VALUES.get(table, {})}
        metadata = {
            "source_file": f"ORDERS_20260{rng.randint(1, 5)}01.json",
            "pos": pos,
            "request_id": pos,
            "requested_at": datetime(2026, 1, 1),
        }
        return metadata | {
            column: (
                rng.choice(value_pools.get(column) or value_pools[dtype])
                if rng.random() > 0.12
                else None
            )
            for column, dtype in COLUMNS[table].items()
            if column not in metadata
        }

    table_names = [name for name in COLUMNS if name != "source_files"]
    tables = {
        name: [generate_row(name, pos) for pos in range(_ROW_COUNTS.get(name, 100))]
        for name in table_names
    }
    tables_with_duplicates = {
        name: rows + rows[::7]
        for name, rows in tables.items()
        if name != "scenario_requests"
    }
    return write_tables(folder, **(tables | tables_with_duplicates))
