"""Tests for extraction and landing. All archives, responses and tokens are synthetic, and some are deliberately corrupt."""

import gzip
import io
import logging
import re
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest

from gatetake import examples, web
from gatetake.plans import queries as jobs
from gatetake.plans.load import load
from gatetake.sources import queries
from gatetake.sources.extraction import extract
from gatetake.sources.lake import land_files
from gatetake.sources.manifest import Manifest, failures
from gatetake.sources.registry import (
    ALL_SOURCES,
    DELIVERY_SOURCES,
    Source,
    parse_registry,
)
from gatetake.sources.trees import FolderTree, PackedTree
from gatetake.storage.scratch import release_scratch
from tests.support import plain_files
from tests.support.compare import assert_rows_equal, final_plan, collect_rows
from tests.support.plain_files import sha256, make_zip
from tests.support.tables import write_folder, write_packed, write_tables

FIRST = make_zip(
    {
        "lot/orders/a.json.gz": gzip.compress(b"a1"),
        "lot/deep/orders/late/b.json.GZ": gzip.compress(b"b1"),
        "lot/orders/_é %20:.json": b"",
        "lot/orders/cut.json.gz": gzip.compress(b"cut")[:-3],
        "lot/orders/again/cut.json": b"mended",
        "lot/orders/twice.json": b"1",
        "lot/orders/copy/twice.json.gz": gzip.compress(b"2"),
        "lot/Orders/other.json": b"not wanted",
        "lot/fb_transactions.csv": b"till",
    }
)
DROP_FILES = {
    "drop/2/first.zip": FIRST,
    "drop/1/second.zip": make_zip({"x/orders/a.json": b"a2", "x/orders/b.json": b"b1"}),
    "drop/third.zip": make_zip({"x/orders/a.json": b"a1"}),
    "drop/1/cut.zip": FIRST[:100],
    "drop/1/notes.txt": b"no archive",
}
LAKE_FILES = {
    "orders/a.json": b"a1",
    "orders/b.json": b"b1",
    "orders/_é %20:.json": b"",
    "orders/cut.json": b"mended",
    "fb_transactions/fb_transactions.csv": b"till",
}


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.glob("[!_]*/**/*")
        if path.is_file()
    }


def get_inodes_and_mtimes(folder: Path) -> dict:
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.glob("[!_]*/*")
    }


def landing_outcomes(entries_df) -> dict[str, str]:
    return {
        row.file_name: row.outcome
        for row in entries_df.collect()
        if row.outcome in ("new", "changed", "unchanged")
    }


def test_archive_queries_match_reference_extraction(spark, sample):
    entries = plain_files.archive_entries(sample)
    expected_entries = [
        (*row, *((None, None) if data is None else (len(data), sha256(data))))
        for *row, data in entries
    ]
    assert_rows_equal(queries.source_zip_entries(spark, sample), expected_entries)

    delivered = [
        (path, source, name, data)
        for path, source, _, name, status, data in entries
        if status == "ok"
    ]
    sizes_by_source = {
        s.name: [len(data) for _, source, _, data in delivered if source == s.name]
        for s in DELIVERY_SOURCES
    }
    sizes_by_source["all"] = [len(data) for *_, data in delivered]
    expected_totals = [
        (name, len(sizes), sum(sizes)) for name, sizes in sizes_by_source.items()
    ]
    assert_rows_equal(queries.extract_totals(spark, sample), expected_totals)

    lake, changes = {}, []
    for path, source, name, data in delivered:
        previous, lake[source, name] = lake.get((source, name)), data
        outcome = (
            "new"
            if previous is None
            else "unchanged" if previous == data else "changed"
        )
        changes.append(
            (
                path,
                source,
                name,
                sha256(data),
                None if previous is None else sha256(previous),
                outcome,
            )
        )
    assert_rows_equal(queries.sink_changed_files(spark, sample), changes)
    assert_rows_equal(
        jobs.load_data_lake(spark, sample),
        [(*key, len(data), sha256(data)) for key, data in lake.items()],
    )


def test_registry_returns_union_of_sources_regardless_of_order(spark, sample, caplog):
    source_dfs = [
        queries.source_zip_entries(spark, sample).selectExpr(
            "'zip'", "source", "file_path", "*"
        ),
        queries.source_glob_files(spark, sample).selectExpr(
            "'path'", "source", "file_path", "*"
        ),
        queries.source_http_snapshot(spark, sample).selectExpr(
            "'api'", "'feeds'", "url", "*"
        ),
    ]
    delivered = [row for df in source_dfs for row in df.collect() if row.status == "ok"]
    expected = [
        (*row[:3], row.file_name, row.size_bytes, row.sha256) for row in delivered
    ]
    assert_rows_equal(
        queries.source_registry(spark, sample, ALL_SOURCES[::-1]), expected
    )
    assert_rows_equal(examples.source_registry(spark, sample), expected)
    assert "type 'ftp' is unknown" in caplog.text
    assert "refunds: nothing matches" in caplog.text


def test_corrupt_and_colliding_archive_members_are_flagged(make_tree, caplog):
    extraction = extract(make_tree(DROP_FILES), DELIVERY_SOURCES)
    assert_rows_equal(
        extraction.failures.select("file_path", "member", "status"),
        [
            ("drop/1/cut.zip", None, "unreadable"),
            ("drop/2/first.zip", "lot/orders/cut.json.gz", "corrupt"),
            ("drop/2/first.zip", "lot/orders/twice.json", "collision"),
            ("drop/2/first.zip", "lot/orders/copy/twice.json.gz", "collision"),
        ],
    )
    expected_totals = [
        ("orders", 7, 16),
        ("fb_transactions", 1, 4),
        ("boutique_ventes_avoirs", 0, 0),
        ("all", 8, 20),
    ]
    assert_rows_equal(extraction.totals(), expected_totals)
    assert "drop/1/cut.zip" in caplog.text
    assert "boutique_ventes_avoirs: nothing matches" in caplog.text


def test_archive_split_across_tasks_yields_same_files(spark, make_tree, tmp_path):
    tree = make_tree(DROP_FILES)
    split_extraction = extract(
        FolderTree(spark, write_folder(tmp_path / "drop", DROP_FILES)),
        DELIVERY_SOURCES,
        share_bytes=40,
    )
    assert split_extraction.inventory.select("share").distinct().count() > 5
    assert_rows_equal(
        split_extraction.inventory.drop("share"),
        collect_rows(extract(tree, DELIVERY_SOURCES).inventory.drop("share")),
    )
    land_files(split_extraction, tmp_path / "lake")
    assert read_files(tmp_path / "lake") == LAKE_FILES


def test_reverted_content_is_marked_as_changed(spark, tmp_path):
    changes_df = queries.sink_changed_files(
        spark, write_packed(tmp_path, DROP_FILES)
    ).filter("file_name = 'a.json'")
    expected = [
        ("drop/2/first.zip", "new"),
        ("drop/1/second.zip", "changed"),
        ("drop/third.zip", "changed"),
    ]
    assert_rows_equal(changes_df.select("file_path", "outcome"), expected)


def test_reload_writes_only_new_or_changed_files_and_deletes_nothing(
    make_tree, tmp_path
):
    tree = make_tree(DROP_FILES)
    lake = tmp_path / "the lake"
    load(tree, DELIVERY_SOURCES, lake)
    assert read_files(lake) == LAKE_FILES

    stats_before = get_inodes_and_mtimes(lake)
    assert load(tree, DELIVERY_SOURCES, lake).collect() == []
    assert set(
        landing_outcomes(load(tree, DELIVERY_SOURCES, lake, rescan=True)).values()
    ) == {"unchanged"}
    assert get_inodes_and_mtimes(lake) == stats_before

    interrupted_lake = tmp_path / "interrupted"
    write_folder(
        interrupted_lake,
        {"orders/a.json": b"xx", "orders/b.json": b"b1", "orders/older.json": b"stays"},
    )
    outcomes = landing_outcomes(load(tree, DELIVERY_SOURCES, interrupted_lake))
    assert [outcomes[name] for name in ("a.json", "b.json", "cut.json")] == [
        "changed",
        "unchanged",
        "new",
    ]
    assert read_files(interrupted_lake) == LAKE_FILES | {"orders/older.json": b"stays"}


def test_unwritable_file_is_reported_without_blocking_other_files(
    make_tree, spark, tmp_path
):
    write_folder(tmp_path / "lake", {"orders/a.json/in the way": b""})
    load(
        make_tree(DROP_FILES),
        DELIVERY_SOURCES,
        tmp_path / "lake",
        report=tmp_path / "report",
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    expected_counts = {"unwritable": 1, "unreadable": 1, "corrupt": 1, "collision": 2}
    assert_rows_equal(report_df.groupBy("status").count(), expected_counts.items())
    assert read_files(tmp_path / "lake").keys() == LAKE_FILES.keys() - {
        "orders/a.json"
    } | {"orders/a.json/in the way"}


def test_late_arriving_archive_overwrites_nothing_and_new_source_triggers_rescan(
    make_tree, tmp_path
):
    tree = make_tree(DROP_FILES)
    lake = tmp_path / "lake"
    load(tree.only(tree.listing("drop/third.zip")), DELIVERY_SOURCES, lake)
    late_entries_df = load(
        tree.only(tree.listing("drop/third.zip", "drop/1/second.zip")),
        DELIVERY_SOURCES,
        lake,
    )
    assert_rows_equal(
        late_entries_df.select("file_name", "outcome"),
        [("a.json", "superseded"), ("b.json", "new")],
    )
    load(
        tree,
        [
            *DELIVERY_SOURCES,
            Source("others", "zip", "drop/**.zip", members="x/*/a.json"),
        ],
        lake,
    )
    assert read_files(lake) == LAKE_FILES | {"others/a.json": b"a1"}


def test_archive_with_unwritable_file_is_retried_on_next_load(make_tree, tmp_path):
    tree = make_tree(DROP_FILES)
    blocking_dir = tmp_path / "lake" / "orders" / "a.json"
    blocking_dir.mkdir(parents=True)
    load(tree, DELIVERY_SOURCES, tmp_path / "lake")
    blocking_dir.rmdir()
    retried_df = load(tree, DELIVERY_SOURCES, tmp_path / "lake")
    assert_rows_equal(
        retried_df.select("file_path", "outcome"), [("drop/third.zip", "new")]
    )


def test_all_archive_failures_are_persisted_in_manifest_and_report(
    spark, make_tree, tmp_path, caplog
):
    tree = make_tree({f"drop/{index}.zip": b"no archive" for index in range(25)})
    load(tree, DELIVERY_SOURCES, tmp_path / "lake")
    assert failures(Manifest(spark, tmp_path / "lake").read()).count() == 25
    report_path = re.search(r"set aside in (\S+): 25", caplog.text)[1]
    release_scratch(spark)
    assert spark.read.parquet(report_path).count() == 25


def test_path_source_reports_file_name_collisions(make_tree, tmp_path):
    tree = make_tree(
        {
            "tills/north/day.csv": b"north",
            "tills/south/day.csv": b"south",
            "tills/night.csv": b"night",
        }
    )
    sources = [Source("tills", "path", "tills/**.csv")]
    failures_df = failures(load(tree, sources, tmp_path / "lake")).select(
        "file_path", "status"
    )
    assert_rows_equal(
        failures_df,
        [("tills/north/day.csv", "collision"), ("tills/south/day.csv", "collision")],
    )
    assert read_files(tmp_path / "lake") == {"tills/night.csv": b"night"}
    assert extract(tree, sources).delivered.count() == 3


def test_packed_tree_locate_uses_broadcast_join_without_shuffle(
    spark, tmp_path, settings
):
    tree = PackedTree.open(spark, write_packed(tmp_path, DROP_FILES))
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = final_plan(tree.locate(tree.listing("drop/1/*").select("file_path")))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_path_source_copies_files_unmodified(make_tree, tmp_path):
    gzipped = gzip.compress(b"stays packed")
    tree = make_tree(
        {"in/a.gz": gzipped, "in/.empty": b"", "in/deeper/b.gz": b"b", "IN/c.gz": b"c"}
    )
    load(
        tree,
        [Source("all", "path", "in/*"), Source("gz", "path", "i[m-o]/**.g?")],
        tmp_path / "lake",
    )
    assert read_files(tmp_path / "lake") == {
        "all/a.gz": gzipped,
        "all/.empty": b"",
        "gz/a.gz": gzipped,
        "gz/b.gz": b"b",
    }


def test_empty_or_invalid_sources_do_not_raise(spark, tmp_path):
    missing_tree = FolderTree(spark, tmp_path / "missing")
    assert_rows_equal(
        extract(missing_tree, [Source("a", "path", "x/*")]).totals(),
        [("a", 0, 0), ("all", 0, 0)],
    )
    invalid_sources = [
        Source("a", "path"),
        Source("b", "api", url="file:///etc/hostname"),
    ]
    assert load(missing_tree, invalid_sources, tmp_path / "lake").count() == 0


def test_endpoints_are_called_once_with_query_params_and_token(spark, tmp_path, caplog):
    call_log_path = tmp_path / "calls"

    def fake_send(request):
        with open(call_log_path, "a") as call_log:
            call_log.write(
                f"{request.get_method()} {request.full_url} {request.get_header('Authorization')}\n"
            )
        return (
            web.Response(500)
            if "down" in request.full_url
            else web.Response(200, "Text/CSV; charset=utf-8", b"a,b")
        )

    sources = parse_registry("""
        source = [
            {name="table", type="api", url="https://a.invalid/t?x=1", params={q="é &"}, token_variable="MADE_UP_TOKEN"},
            {name="locked", type="api", url="https://a.invalid/locked", token_variable="UNSET_TOKEN"},
            {name="down", type="api", url="https://a.invalid/down"},
        ]""")
    with caplog.at_level(logging.INFO, "gatetake"):
        extraction = extract(FolderTree(spark, tmp_path), sources, fake_send)
        land_files(extraction, tmp_path / "lake")
    assert sorted(call_log_path.read_text().splitlines()) == [
        "GET https://a.invalid/down None",
        "GET https://a.invalid/t?x=1&q=%C3%A9+%26 Bearer not-a-secret",
    ]
    expected_errors = [
        ("locked", "environment variable UNSET_TOKEN is not set"),
        ("down", "HTTP 500"),
    ]
    assert_rows_equal(extraction.failures.select("source", "error"), expected_errors)
    ((name, content),) = read_files(tmp_path / "lake").items()
    assert (
        datetime.strptime(name, "table/table_%Y%m%d_%H%M%S.csv") and content == b"a,b"
    )
    assert "not-a-secret" not in caplog.text


def test_snapshot_names_use_timestamp_and_url_extension(spark, tmp_path):
    suffix_by_url = {
        "https://a.invalid": ".bin",
        "https://a.invalid/v1.2/plain": ".bin",
        "https://a.invalid/plan.v2.DAT?as=a.json#b.txt": ".DAT",
        "https://a.invalid/a.json/": ".bin",
    }
    # This timestamp falls in a DST gap in the session time zone.
    response = {
        "modified_at": datetime(2026, 3, 8, 2, 30, 5, 999),
        "http_status": 399,
        "content": b"",
    }
    folder = write_tables(
        tmp_path, source_files=[{"file_path": url, **response} for url in suffix_by_url]
    )
    names_df = queries.source_http_snapshot(spark, folder).select("url", "file_name")
    assert_rows_equal(
        names_df,
        [
            (url, f"feeds_20260308_023005{suffix}")
            for url, suffix in suffix_by_url.items()
        ],
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError("https://a.invalid", 404, "", {}, io.BytesIO()), 404),
        (URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_failed_requests_return_error_responses(monkeypatch, failure, status):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    response = web.send(web.build_request("https://a.invalid"))
    assert (response.status, response.body) == (status, None) and response.error


def test_unreadable_packed_files_are_reported(spark, tmp_path):
    folder = write_packed(
        tmp_path,
        dict.fromkeys(
            ["drop/a.zip", "lake/orders/a.json", "lake/fb_transactions/a.csv"]
        ),
    )
    assert_rows_equal(
        jobs.quarantine_bad_files(spark, folder).select("step", "file_path", "status"),
        [
            ("load", "drop/a.zip", "unreadable"),
            ("stage", "a.json", "rejected"),
            ("stage", "a.csv", "rejected"),
        ],
    )
    assert PackedTree.open(spark, folder).lines("**").count() == 0
