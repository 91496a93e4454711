"""Tests for parsing exports and point-of-sale (POS) files. The documents are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from gatetake import schemas
from gatetake.plans.queries import stage_exports
from gatetake.plans.stage import AMOUNT_COLUMNS
from gatetake.sources import trees
from gatetake.sources.trees import FolderTree
from gatetake.staging import queries
from gatetake.staging.records import ExportRecords
from gatetake.staging.tills import read_till
from gatetake.storage.layers import get_published_path
from tests.support import plain_files
from tests.support.compare import assert_rows_equal, final_plan, collect_rows
from tests.support.plain_files import at, get_list_at_path
from tests.support.tables import write_folder, write_packed

TYPED_PARSE_PATTERN = r"from_json\(StructField\(frame_\w+,ArrayType\(StructType"

ORDER = {
    "order_id": "1",
    "language": 'br]ack[et "quoted" \\',
    "related_order_ids": [3, 2],
    "customer": {"customer_id": 9007199254740993, "external_id": "007"},
    "products": [
        {
            "order_product_id": 10,
            "amount_inc_tax": "gratuit",
            "tickets": [{"ticket_id": 100, "amount": "-0.125"}],
        },
        {
            "order_product_id": "dix",
            "tickets": [{"ticket_id": 101}, {"ticket_id": "x", "amount": "y"}],
        },
        {"order_product_id": 12, "tickets": None, "is_cancelled": "oui"},
        {
            "order_product_id": "",
            "tickets": [
                {"ticket_id": 103, "amount": 12345678.905, "seats": {"row": "B"}}
            ],
        },
    ],
    "payments": [{"id": 5, "date": "2026-01-01", "is_cancelled": True}],
}
INCLUDED = {
    "sessions": [
        {"id": 1, "name": "first"},
        {"id": 1, "name": "again"},
        {},
        {"id": "un"},
    ],
    "teams": None,
}
WELL_FORMED_EXPORT = json.dumps(
    {
        "orders": [ORDER, {"order_id": "un", "charges": [{"charge_id": 7}]}],
        "included": INCLUDED,
    }
)
MALFORMED_ORDER = {
    "order_id": 2,
    "customer": [],
    "products": [5, None, [{}], {"order_product_id": 20}],
    "charges": {"a": 1},
}

EDGE_CASE_EXPORTS = [
    WELL_FORMED_EXPORT,
    json.dumps(json.loads(WELL_FORMED_EXPORT), indent=2) + "\r\n",
    json.dumps({"included": INCLUDED, "orders": [7, MALFORMED_ORDER, None, ORDER]}),
    json.dumps({"orders": [ORDER], "included": [1]}),
    json.dumps({"included": INCLUDED}),
    json.dumps([ORDER]),
    "\ufeff" + WELL_FORMED_EXPORT,
    *(
        WELL_FORMED_EXPORT + suffix
        for suffix in (
            "\n-- end --",
            "}",
            "]",
            ",",
            ",{}",
            WELL_FORMED_EXPORT,
            '],"x":[1',
            "]}",
            ',{}],"x":[{}',
        )
    ),
    '{"orders": [{"order_id": NaN}]}',
    *(
        "{}",
        "null",
        "5",
        '"[]"',
        " ",
        '{"orders": null}',
        '{"orders": {}}',
        '{"orders": ""}',
        '{"orders": []}',
    ),
    "{'orders': [{'order_id': 1}]}",
    '{"orders": [{"order_id": tru, "event_id": 1}, {"order_id": 2}]}',
    '{"orders": [{"order_id": 1},]}',
    '{"orders": [{"order_id": 1, "comment": "raw\nbreak"}]}',
    '{"orders": [{"order_id": 1}], "included": {"venues": [{"id": 01}]}}',
    '{"orders": [{"order_id": 1, "order_id": 2}]}',
    *(WELL_FORMED_EXPORT[:length] for length in range(len(WELL_FORMED_EXPORT))),
]

EDGE_CASE_FILES = {
    **{
        f"orders/ORDERS_{index:04d}.json": text.encode()
        for index, text in enumerate(EDGE_CASE_EXPORTS)
    },
    "orders/latin.json": '{"orders": [{"language": "é"}]}'.encode("latin-1"),
    "orders/unreadable.json": None,
    "orders/old/ignored.json": WELL_FORMED_EXPORT.encode(),
    "orders/ignored.json.tmp": WELL_FORMED_EXPORT.encode(),
    "fb_transactions/a.csv": (
        b'\xef\xbb\xbf"montant",x,famille,quantite\r\n1.005,,Bi\xe8re,deux\r\n\r\n-1.005\n,,"a,""b""\r\n",2,3'
    ),
    "fb_transactions/b.csv": b'\nfamille,ext_id\n7" ball, 007 \n""\n,\n"never closed,\nx',
    "fb_transactions/header.csv": b"famille\n",
    "fb_transactions/empty.csv": b"",
    "fb_transactions/unreadable.csv": None,
    "boutique_ventes_avoirs/a.csv": (
        b'LIGNE_Total;VENTe_client;LIGNE_Quantite;ext_id\n12,50 ;007;1.5;no\n"a;\\\n";;-2\n'
    ),
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, folders, tmp_path_factory) -> str:
    files = {f"lake/{path}": content for path, content in EDGE_CASE_FILES.items()}
    return folders.get(request.param) or write_packed(
        tmp_path_factory.mktemp("awkward"), files
    )


@pytest.fixture(scope="module")
def lake(folder) -> dict:
    return plain_files.read_files_under(folder, "lake/")


def write_exports(folder, **exports: str) -> str:
    return write_packed(
        folder,
        {f"lake/orders/{name}.json": text.encode() for name, text in exports.items()},
    )


def values(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def test_export_statuses_match_strict_parser(spark, folder, lake, tmp_path):
    expected = [
        (
            file,
            status,
            len(get_list_at_path(doc, "orders")),
            len(get_list_at_path(doc, "included.sessions")),
            status == "rejected",
        )
        for file, (status, doc) in plain_files.exports(lake).items()
    ]
    scanned_df = queries.scan_order_documents(spark, folder, str(tmp_path))
    assert_rows_equal(
        scanned_df.withColumn("error", scanned_df.error.isNotNull()), expected
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("source_file"),
        [row[:1] for row in expected if row[-1]],
    )


def test_salvage_recovers_all_or_no_orders_per_file(spark, folder, lake):
    expected = [
        (
            file,
            pos,
            at(order, "order_id"),
            len(products),
            n_tickets,
            len(get_list_at_path(order, "payments")),
        )
        for file, (status, document) in plain_files.exports(lake).items()
        if status == "salvaged"
        for pos, order in enumerate(document["orders"])
        for products in [get_list_at_path(order, "products")]
        for n_tickets in [
            sum(len(get_list_at_path(product, "tickets")) for product in products)
        ]
    ]
    assert_rows_equal(queries.salvage_truncated_json(spark, folder), expected)


@pytest.mark.parametrize(
    "table", schemas.TRANSACTION_TABLES, ids=lambda table: table.name
)
def test_flattened_tables_match_reference(spark, folder, lake, table, tmp_path):
    flattened_df = getattr(queries, f"flatten_{table.name}")(
        spark, folder, str(tmp_path)
    )
    rows, quarantined = plain_files.flatten(lake, table)
    assert flattened_df.dtypes == list(table.columns.items())
    assert_rows_equal(flattened_df, values(rows))
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("raw_values"), quarantined)


def test_quarantined_records_match_reference(spark, folder, lake):
    expected = [
        row
        for table in schemas.TRANSACTION_TABLES
        for row in plain_files.flatten(lake, table)[1]
    ]
    assert_rows_equal(queries.quarantine_bad_records(spark, folder), expected)


def test_lookups_match_reference(spark, folder, lake, tmp_path):
    lookups_df = queries.extract_lookups(spark, folder, str(tmp_path))
    expected = []
    quarantined = [
        row
        for table in schemas.LOOKUP_TABLES
        for row in plain_files.flatten(lake, table)[1]
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("raw_values"), quarantined)
    for table in schemas.LOOKUP_TABLES:
        versions = plain_files.flatten(lake, table)[0]
        version_counts = Counter(row["id"] for row in versions)
        for row in plain_files.latest(versions, "id"):
            expected.append(
                (
                    table.name,
                    *map(row.get, lookups_df.columns[1:-1]),
                    version_counts[row["id"]],
                )
            )
    assert_rows_equal(lookups_df, expected)


def test_staged_pos_files_match_reference(spark, folder, lake):
    assert_rows_equal(
        queries.stage_concession_csv(spark, folder),
        values(plain_files.expected_pos_rows(lake, schemas.CONCESSIONS)),
    )
    assert_rows_equal(
        queries.stage_shop_csv(spark, folder),
        values(plain_files.expected_pos_rows(lake, schemas.SHOP)),
    )


def test_staging_job_writes_all_tables(spark, folder, lake, tmp_path):
    totals_df = stage_exports(spark, folder, str(tmp_path))
    expected = []
    for name, rows in plain_files.expected_staging_tables(lake).items():
        assert_rows_equal(
            spark.read.parquet(f"{get_published_path(spark, tmp_path)}/{name}"),
            values(rows),
        )
        amount = (
            sum(row[AMOUNT_COLUMNS[name]] or 0 for row in rows)
            if name in AMOUNT_COLUMNS
            else None
        )
        expected.append(
            (name, len(rows), len({row["source_file"] for row in rows}), amount)
        )
    assert_rows_equal(totals_df, expected)


def test_single_export_matches_hand_computed_rows(spark, tmp_path):
    folder = write_packed(tmp_path, {"lake/orders/a.json": WELL_FORMED_EXPORT.encode()})
    orders_df = queries.flatten_orders(spark, folder)
    assert_rows_equal(
        orders_df.select(
            "order_id",
            "language_code",
            "related_order_ids",
            "customer_id",
            "ext_id",
            "invoice_city",
        ),
        [(1, ORDER["language"], "3;2", 9007199254740993, "007", None)],
    )
    assert_rows_equal(
        queries.flatten_tickets(spark, folder).select(
            "pos", "order_product_id", "ticket_id", "amount", "seat_row"
        ),
        [
            (0, 10, 100, Decimal("-0.13"), None),
            (3, None, 103, Decimal("12345678.91"), "B"),
        ],
    )
    assert_rows_equal(
        queries.quarantine_bad_records(spark, folder, str(tmp_path / "bad")).drop(
            "source_file"
        ),
        [
            ("orders", 1, "order_id"),
            ("charges", 0, "order_id"),
            ("products", 0, "amount_inc_tax"),
            ("products", 1, "order_product_id"),
            ("products", 2, "is_cancelled"),
            ("tickets", 1, "order_product_id"),
            ("tickets", 2, "amount,order_product_id,ticket_id"),
        ],
    )
    charge = (
        spark.read.parquet(str(tmp_path / "bad"))
        .where("table_name = 'charges'")
        .first()
    )
    assert charge.raw_values == {
        "charge_id": "7",
        "order_id": "un",
        "delivery_mode_id": None,
        "amount": None,
    }


def test_json_with_non_finite_numbers_or_trailing_data_is_salvaged(spark, tmp_path):
    prefix = '{"orders": [{"order_id": 1}], "included": {"sessions": [{"id": 1}]}'
    suffixes = {
        "nan": ', "x": NaN}',
        "infinite": ', "x": +INF}',
        "trailing": '}],"x":[1',
        "sound": "}",
    }
    folder = write_exports(
        tmp_path, **{name: prefix + suffix for name, suffix in suffixes.items()}
    )
    expected = [
        ("sound.json", "ok", 1, 1),
        *((f"{name}.json", "salvaged", 1, 0) for name in list(suffixes)[:3]),
    ]
    assert_rows_equal(
        queries.scan_order_documents(spark, folder).drop("error"), expected
    )


def test_amounts_keep_precision_and_booleans_are_parsed_strictly(spark, tmp_path):
    payments = [
        '{"id": 1, "amount": 1234567890123456.78, "is_cancelled": false}',
        '{"id": 2, "is_cancelled": "true", "amount" : 0.00499999999999999999 }',
        '{"id": 3, "amount": -0.005000000000000000001e0, "date": "\\"amount\\": 1234567890123456.78,"}',
        *(
            f'{{"id": 4, "is_cancelled": {flag}}}'
            for flag in ('"n"', '"no"', '"y"', '"f"', "0", '"TRUE"')
        ),
    ]
    folder = write_exports(
        tmp_path, a='{"orders": [{"payments": [' + ",".join(payments) + "]}]}"
    )
    flattened_df = queries.flatten_payments(spark, folder, str(tmp_path / "bad"))
    assert_rows_equal(
        flattened_df.select("amount", "is_cancelled", "payment_time"),
        [
            (Decimal("1234567890123456.78"), False, None),
            (Decimal("0.00"), True, None),
            (Decimal("-0.01"), None, '"amount": 1234567890123456.78,'),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).select("bad_columns"),
        [("is_cancelled",)] * 6,
    )


def test_lookup_row_with_failed_cast_is_quarantined(spark, tmp_path):
    valid_json, invalid_json = (
        json.dumps({"included": {"venues": [{"id": 1, "capacity": capacity}]}})
        for capacity in (8, "big")
    )
    folder = write_exports(tmp_path, a=valid_json, b=invalid_json)
    lookups_df = queries.extract_lookups(spark, folder, str(tmp_path / "bad"))
    assert_rows_equal(lookups_df.select("source_file", "capacity"), [("a.json", 8)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).drop("raw_values"),
        [("venues", "b.json", 0, "capacity")],
    )


@pytest.mark.parametrize("table", schemas.EXPORT_TABLES, ids=lambda table: table.name)
def test_every_declared_json_path_has_values_in_sample(sample, table):
    rows = plain_files.flatten(plain_files.read_files_under(sample, "lake/"), table)[0]
    assert [
        column for column in table.columns if all(row[column] is None for row in rows)
    ] == []


def test_flattening_parses_once_and_does_not_shuffle(spark, sample):
    files_df = spark.read.parquet(f"{sample}/source_files.parquet")
    plan = final_plan(
        ExportRecords.parse(files_df, schemas.EXPORT_TABLES).rows(schemas.TICKETS)
    )
    assert len(re.findall(TYPED_PARSE_PATTERN, plan)) == 1
    assert "Exchange" not in plan


def test_salvage_does_not_repeat_typed_parse(spark, sample):
    plan = final_plan(queries.salvage_truncated_json(spark, sample))
    assert len(re.findall(TYPED_PARSE_PATTERN, plan)) == 1


def test_pos_files_read_from_folder_preserve_quotes_and_line_breaks(spark, tmp_path):
    rng, buffer = random.Random(3), io.StringIO()
    for index in range(300):
        fields = [
            "".join(
                rng.choices(['"', ",", "\n", "\r\n", "é", " "], k=rng.randint(0, 9))
            )
            for _ in range(2)
        ]
        csv.writer(buffer).writerow([fields[0], index, fields[1]])
        buffer.write(rng.choice(["", "", "\n", 'a stray 7" quote,x\n']))
    files = {
        path: content
        for path, content in EDGE_CASE_FILES.items()
        if content is not None and "csv" in path
    }
    files["fb_transactions/long.csv"] = (
        f'\ufeff"famille",transaction_id,ext_id\n{buffer.getvalue()}'.encode()
    )
    tree = FolderTree(spark, write_folder(tmp_path, files))
    expected = values(plain_files.expected_pos_rows(files, schemas.CONCESSIONS))
    assert_rows_equal(read_till(tree, schemas.CONCESSIONS), expected)


def test_pos_files_split_across_tasks_yield_same_rows(
    spark, tmp_path, monkeypatch, settings
):
    header = 'famille,"transaction_id",montant'
    body = "".join(
        f'"a ""{index}"", é",{index},1.005\r\n\na stray 7" quote,x\ry\n'
        for index in range(200)
    )
    csv_texts = {
        "plain é+%20#": f"\ufeff{header}\r\n{body}{header}\n\ufeff{header}\n{body}{header}",
        "line break": f'{header}\n{body}"two\nlines",1\n{body}',
        "never closed": f'{header}\n{body}1,"open\n2,3\n',
        "late header": f"\ufeff\r\n\n{header}\n{body}",
        "final return": f"{header}\n{body}last\r",
        "header alone": f"{header}\n",
    }
    files = {
        path: content
        for path, content in EDGE_CASE_FILES.items()
        if content is not None and "csv" in path
    }
    files |= {
        f"fb_transactions/{name}.csv": text.encode() for name, text in csv_texts.items()
    }
    files["fb_transactions/bad bytes.csv"] = b"\xff,famille\n1,caf\xe9\n"
    lake = write_folder(tmp_path / "lake [1]", files)
    unsplit_rows = collect_rows(read_till(FolderTree(spark, lake), schemas.CONCESSIONS))
    monkeypatch.setattr(trees, "SPLIT_BYTES", 0)
    with settings({"spark.sql.files.maxPartitionBytes": "4k"}):
        assert_rows_equal(
            read_till(FolderTree(spark, lake), schemas.CONCESSIONS), unsplit_rows
        )


def test_large_pos_file_is_read_in_parallel_without_shuffle(
    spark, tmp_path, monkeypatch, settings
):
    large_csv = "transaction_id\n" + "".join(f"{index:09d}\n" for index in range(4000))
    files = {
        "fb_transactions/a é+%20#.csv": large_csv.encode(),
        "fb_transactions/small.csv": b"famille\nsoda\n",
    }
    monkeypatch.setattr(trees, "SPLIT_BYTES", 1000)
    with settings({"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_till(
            FolderTree(spark, write_folder(tmp_path / "lake [1]", files)),
            schemas.CONCESSIONS,
        )
        rows_per_partition = Counter(
            partition_id
            for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
        )
        assert rows_per_partition.total() == 4001
        assert max(rows_per_partition.values()) < 500
        assert "hashpartitioning" not in final_plan(df)


def test_regular_files_use_native_reader_and_edge_case_files_are_not_skipped(
    spark, tmp_path, monkeypatch
):
    regular_files = {"orders/a é+%20#.json": b"a", "orders/b.json": b"b\r\n"}
    tree = FolderTree(spark, write_folder(tmp_path / "lake [1]", regular_files))
    assert_rows_equal(tree.read("orders/*.json"), regular_files.items())
    assert not re.search(
        "Python|Arrow|Pandas",
        final_plan(tree.read("orders/*.json")) + final_plan(tree.lines("**")),
    )

    monkeypatch.setattr(trees, "SCAN_FILES", 1)
    special_name_files = {
        f"orders/{name}.json": name.encode()
        for name in ("_c", ".d", "e:f", "[g]", "{h}", "i*", "j\\k", "")
    }
    tree = FolderTree(
        spark,
        write_folder(
            tmp_path / "lake [1]", special_name_files | {"orders/empty.json": b""}
        ),
    )
    assert_rows_equal(
        tree.read("orders/*.json"),
        [
            *regular_files.items(),
            *special_name_files.items(),
            ("orders/empty.json", b""),
        ],
    )
    assert_rows_equal(
        tree.lines("**"),
        [
            (content.decode().strip(),)
            for content in (regular_files | special_name_files).values()
            if content
        ],
    )


def test_small_files_are_batched_into_few_tasks_in_untuned_session(spark, tmp_path):
    untuned_spark = spark.newSession()
    sc = spark.sparkContext
    untuned_spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    untuned_spark.conf.unset("spark.sql.shuffle.partitions")
    conf_before = untuned_spark.conf.getAll
    n_cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    files = {
        f"orders/{index}.json": b"%d" % index for index in range(100 * n_cores)
    } | {"orders/empty.json": b""}
    tree = FolderTree(untuned_spark, write_folder(tmp_path, files))
    tree = tree.only(
        untuned_spark.createDataFrame(
            [(name, len(files[name])) for name in files], ["file_path", "size_bytes"]
        )
    )

    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        contents_df = tree.read("orders/*.json")
        assert_rows_equal(contents_df, files.items())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= 2 * n_cores + 1
    )
    assert contents_df.sparkSession is untuned_spark
    assert untuned_spark.conf.getAll == conf_before


def test_scan_sends_file_paths_to_jvm_in_single_py4j_call(spark, tmp_path, monkeypatch):
    files = {f"orders/export_{index}.json": b"%d" % index for index in range(50)}
    tree = FolderTree(spark, write_folder(tmp_path, files))
    client = spark.sparkContext._gateway._gateway_client
    original_send_command = client.send_command
    commands = []

    def spy_send_command(command, *args, **kwargs):
        commands.append(command)
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert_rows_equal(tree.read("orders/*.json"), files.items())
    assert sum("orders/export_" in command for command in commands) == 1
