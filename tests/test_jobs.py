"""End-to-end CLI tests for the jobs, using a synthetic delivery with hand-computed expected results."""

import gzip
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from gatetake import web
from gatetake.cli import main
from gatetake.forecast import model
from gatetake.forecast.model import RevenueModel
from gatetake.plans import logs, refresh, stage, transform
from gatetake.plans.queries import archive_logs_by_day, daily_refresh, load_data_lake
from gatetake.reports.queries import match_detail, revenue_per_match
from gatetake.reports.sql import REVENUE_PER_MATCH_SQL
from gatetake.reports.summaries import SETTING_PREFIX
from gatetake.schemas import QUALIFIED_NAMES, TICKETS
from gatetake.sources.lake import open_lake
from gatetake.sources.manifest import Manifest
from gatetake.staging.reader import Staging, open_latest_table
from gatetake.storage.layers import get_published_path
from gatetake.storage.tables import IncompleteWriteError, write_parquet
from gatetake.warehouse.star import TABLE_NAMES, StoredStar
from tests.support import plain_files
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.tables import write_folder, write_tables


def order(
    order_id: int,
    customer: str | None,
    tickets: list[tuple[int, int]],
    cancelled: bool = False,
    **extra_fields,
) -> dict:
    indexed_tickets = enumerate(tickets, start=order_id * 1000)
    ticket_records = [
        {"ticket_id": ticket_id, "session_id": session_id, "amount": amount}
        for ticket_id, (session_id, amount) in indexed_tickets
    ]
    return {
        "order_id": order_id,
        "customer": {"customer_id": order_id, "external_id": customer},
        "products": [
            {
                "order_product_id": order_id * 100,
                "is_cancelled": cancelled,
                "tickets": ticket_records,
            }
        ],
        **extra_fields,
    }


def session(session_id: int, opponent: str, day: str, venue_id: int) -> dict:
    start_at = f"{day}T20:00:00.125+02:00"
    return {
        "id": session_id,
        "name": f"HOME - {opponent}",
        "start_at": start_at,
        "venue_id": venue_id,
        "competition_id": venue_id,
    }


def export(orders: list[dict], cut: int | None = None, **included) -> bytes:
    return gzip.compress(
        json.dumps({"orders": orders, "included": included}).encode()[:cut]
    )


PAYMENT_FIELDS = {
    "charges": [{"charge_id": 1, "amount": 2}],
    "payments": [
        {"id": 1, "amount": 42, "is_cancelled": True},
        {"id": 2, "amount": 42, "is_cancelled": False},
    ],
}
DELIVERY_FILES = {
    "lot/orders/ORDERS_20250901.json.gz": export(
        [
            order(1, "A", [(10, 20), (10, 20)], **PAYMENT_FIELDS),
            order(2, "B", [(10, 30), (11, 50)]),
            order(3, "C", [(11, 40)]),
        ],
        sessions=[
            session(12, "Alpha", "2025-11-02", 1),
            session(10, "Alpha", "2025-10-04", 1),
            session(11, "Bêta", "2025-10-08", 2),
        ],
        venues=[
            {"id": 1, "name": "Small", "capacity": 8},
            {"id": 2, "name": 'Large, "new"', "capacity": 16},
        ],
        competitions=[{"id": 1, "name": "LEAGUE"}, {"id": 2, "name": "CUP"}],
    ),
    "lot/orders/ORDERS_20250902.json.gz": export(
        [order(3, "C", [(11, 40)], cancelled=True)],
        sessions=[session(11, "Bêta", "2025-10-09", 2)],
    ),
    # Deliberately truncated: the first file after its orders array, the second inside it.
    "lot/orders/ORDERS_20250903.json.gz": export([order(4, None, [(10, 10)])], cut=-5),
    "lot/orders/ORDERS_20250904.json.gz": export([order(5, "A", [(12, 99)])], cut=-25),
    "lot/fb_transactions.csv": (
        b"date_match,ext_id,montant\n2025-10-04,A,7.5\n2025-10-04,,2.5\n2025-10-09,D,5\n2025-10-08,B,9"
    ),
    "lot/boutique_ventes_avoirs.csv": b"VENTe_client;LIGNE_Total\nA;12,50\nB;-5,00\nE;1 234,5\n",
}


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_warehouse_rows(spark, root: Path) -> dict[str, list]:
    return {
        name: sorted(collect_rows(StoredStar(spark, root).table(name)), key=repr)
        for name in TABLE_NAMES
    }


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("deliveries"),
        {"drop/202509/a.zip": plain_files.make_zip(DELIVERY_FILES)},
    )


@pytest.fixture(scope="module")
def root(spark, deliveries, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("root")
    assert run("refresh", deliveries, folder) == 0
    return folder


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a CLI command, asserts success, and reads back its full result."""

    def run_and_read(*args):
        assert run(*args, "--save", tmp_path / "result") == 0
        return spark.read.parquet(str(tmp_path / "result"))

    return run_and_read


def test_daily_refresh_builds_warehouse(spark, root):
    star = StoredStar(spark, root / "warehouse")
    assert_rows_equal(
        star.dim_client, [("A", 1), ("B", 2), ("C", 3), ("D", None), ("E", None)]
    )
    assert_rows_equal(
        star.fact_billetterie.select("ticket_id"),
        [(1000,), (1001,), (2000,), (2001,), (4000,)],
    )
    assert_rows_equal(
        star.fact_buvette.select("session_id"), [(10,), (10,), (11,), (None,)]
    )
    expected_shop_sales = [
        ("A", 10, Decimal("12.50")),
        ("B", None, -5),
        ("E", None, None),
    ]
    assert_rows_equal(
        star.fact_boutique.select("ext_id", "session_id", "total"), expected_shop_sales
    )
    assert_rows_equal(star.fact_commandes.select("ext_id", "amount"), [("A", 2)])
    assert_rows_equal(star.fact_paiements.select("payment_id", "amount"), [(2, 42)])
    rejected_df = Staging(spark, root / "staging").rejected_files()
    assert_rows_equal(rejected_df.select("source_file"), [("ORDERS_20250904.json",)])


def test_failed_step_aborts_refresh_and_rerun_recovers(
    spark, deliveries, root, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    rows_before = read_warehouse_rows(spark, root / "warehouse")
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "stage_new", fail)
        assert run("refresh", deliveries, root) == 1
    assert any(
        "[ERROR]" in row.line
        for row in logs.read_archive(spark, root / "log_archive").collect()
    )
    assert run("refresh", deliveries, root) == 0
    assert read_warehouse_rows(spark, root / "warehouse") == rows_before

    history_df = (
        refresh.run_history(spark, root)
        .orderBy("started_at")
        .selectExpr("status", "steps.status AS steps")
    )
    successful_run = ("success", ["success"] * 3)
    assert collect_rows(history_df) == [
        successful_run,
        ("failed", ["success", "failed"]),
        successful_run,
    ]


def test_incremental_refresh_reads_only_new_archive_and_matches_rebuild(
    spark, tmp_path
):
    # Three exports are redelivered (unchanged, repaired, minus its cancellation and reschedule), plus a new POS file.
    second_delivery = {
        "lot/orders/ORDERS_20250901.json.gz": DELIVERY_FILES[
            "lot/orders/ORDERS_20250901.json.gz"
        ],
        "lot/orders/ORDERS_20250902.json.gz": export([]),
        "lot/orders/ORDERS_20250904.json.gz": export([order(5, "A", [(12, 99)])]),
        "lot/fb_transactions_2.csv": b"date_match,montant\n2025-11-02,1",
    }
    archives = {
        "drop/a.zip": plain_files.make_zip(DELIVERY_FILES),
        "drop/b.zip": plain_files.make_zip(second_delivery),
    }
    daily_root = tmp_path / "daily"
    rebuilt_root = tmp_path / "rebuilt"
    assert (
        run(
            "refresh",
            write_folder(tmp_path / "in", {"drop/a.zip": archives["drop/a.zip"]}),
            daily_root,
        )
        == 0
    )
    assert run("refresh", write_folder(tmp_path / "in", archives), daily_root) == 0
    assert run("refresh", tmp_path / "in", rebuilt_root) == 0

    assert_rows_equal(
        Manifest(spark, daily_root / "lake")
        .read()
        .filter("batch = 1")
        .select("file_path"),
        [("drop/b.zip",)] * 4,
    )
    staged_files_df = spark.read.parquet(
        f"{get_published_path(spark, daily_root / 'staging')}/staged_files"
    ).select("source_file")
    assert_rows_equal(
        staged_files_df,
        [
            ("ORDERS_20250902.json",),
            ("ORDERS_20250904.json",),
            ("fb_transactions_2.csv",),
        ],
    )
    assert read_warehouse_rows(spark, daily_root / "warehouse") == read_warehouse_rows(
        spark, rebuilt_root / "warehouse"
    )
    totals_df = revenue_per_match(spark, daily_root / "warehouse").select(
        "session_id", "revenu_total"
    )
    assert_rows_equal(totals_df, [(10, 90), (11, 99), (12, 100)])
    assert Staging(spark, daily_root / "staging").rejected_files().collect() == []


@pytest.mark.parametrize(
    ("command", "source", "module", "last_table", "read"),
    [
        (
            "stage",
            "lake",
            stage,
            "payments",
            lambda spark, folder: Staging(spark, folder).rows(TICKETS),
        ),
        ("transform", "staging", transform, "match_revenue", revenue_per_match),
        (
            "train",
            "warehouse",
            model,
            "terms",
            lambda spark, folder: RevenueModel(spark, folder).metrics,
        ),
        ("publish", "warehouse", model, "terms", revenue_per_match),
    ],
    ids=["stage", "transform", "train", "publish"],
)
def test_failed_job_does_not_expose_partial_writes(
    spark,
    folders,
    root,
    tmp_path,
    monkeypatch,
    capsys,
    command,
    source,
    module,
    last_table,
    read,
):
    def fail_on_last_table(df, path):
        if path.endswith(last_table):
            raise OSError("disk full")
        return write_parquet(df, path)

    def run_failing_job():
        with monkeypatch.context() as patch:
            patch.setattr(module, "write_parquet", fail_on_last_table)
            assert run(command, folders["empty"], tmp_path) == 1

    run_failing_job()
    with pytest.raises(IncompleteWriteError):
        read(spark, tmp_path)
    assert (
        StoredStar.live_or_snapshot(spark, tmp_path, root / "warehouse").origin
        == "snapshot"
    )
    assert run(command, root / source, tmp_path) == 0
    committed_rows = collect_rows(read(spark, tmp_path))
    run_failing_job()
    assert committed_rows
    assert_rows_equal(read(spark, tmp_path), committed_rows)
    capsys.readouterr()
    assert run("superseded", tmp_path) == 0
    superseded_output = capsys.readouterr().out
    assert (
        superseded_output.count("batches-") == 2
        and get_published_path(spark, tmp_path) not in superseded_output
    )


def test_facts_are_partitioned_by_month_and_not_scanned_by_reports(spark, root):
    partitions = {
        Path(file).parent.name
        for file in StoredStar(spark, root / "warehouse").fact_buvette.inputFiles()
    }
    assert partitions == {"sale_month=2025-10-01"}
    scanned_tables = {
        Path(file).parent.name
        for file in match_detail(spark, root / "warehouse").inputFiles()
    }
    assert scanned_tables == {"match_revenue"}


def test_brief_filters_by_competition_and_date_range(root, result):
    filter_args = [
        "--competition",
        "LEAGUE",
        "--start",
        "2025-10-01",
        "--end",
        "2025-10-31",
    ]
    (brief,) = result("brief", root / "warehouse", *filter_args).collect()
    assert brief[1:6] == ("LEAGUE", date(2025, 10, 1), date(2025, 10, 31), 1, 90)
    assert "du 01/10/2025 au 31/10/2025" in brief.brief
    monthly_df = result(
        "query", "revenue_brief", root / "warehouse", "--competition", "CUP"
    )
    assert_rows_equal(monthly_df.select("period", "total_revenue"), [("2025-10", 55)])
    assert result("query", "match_detail", root / "warehouse").count() == 3


def test_single_and_batch_what_if_predictions_match(spark, root, tmp_path, result):
    assert run("publish", root / "warehouse", tmp_path / "reports") == 0
    scenario_args = ["--opponent", "Alpha", "--month", 10, "--no-weekend"]
    (response,) = result(
        "what-if", root / "warehouse", "--model", tmp_path / "reports", *scenario_args
    ).collect()
    assert response[1:7] == ("Alpha", "ok", "LEAGUE", "Small", 10, 0)
    assert (response.last_actual, response.last_date, response.n_meetings) == (
        0,
        date(2025, 11, 2),
        2,
    )
    spark.sql(
        "SELECT 'Alpha' opponent, 10 match_month, false is_weekend"
    ).write.parquet(str(tmp_path / "requests"))
    responses_df = result(
        "query", "what_if", tmp_path / "reports", "--requests", tmp_path / "requests"
    )
    assert_rows_equal(responses_df.select("predicted"), [(response.predicted,)])


def test_summaries_are_cached_across_runs(
    root, tmp_path, result, settings, monkeypatch
):
    def fake_send(request):
        """Record the call and return a canned LLM response."""
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(".")
        return web.Response(
            200, body=b'{"choices": [{"message": {"content": "Bilan"}}]}'
        )

    monkeypatch.setattr(web, "send", fake_send)
    llm_conf = {
        "url": "https://model.invalid/chat",
        "model": "small",
        "tokenVariable": "MADE_UP_TOKEN",
    }
    with settings({SETTING_PREFIX + name: value for name, value in llm_conf.items()}):
        for _ in range(2):
            summaries_df = result(
                "query",
                "narrative_summaries",
                root / "warehouse",
                "--out",
                tmp_path / "kept",
            )
            assert_rows_equal(
                summaries_df.select("subject", "summary"),
                [("2025-10", "Bilan"), ("2025-11", "Bilan")],
            )
    assert (tmp_path / "calls").read_text() == ".."


def test_detail_export_with_custom_calendar_range(root, tmp_path, result):
    row_counts_df = result(
        "transform",
        root / "staging",
        tmp_path / "warehouse",
        "--calendar",
        "2027-01-01",
        "2027-01-31",
    )
    assert row_counts_df.filter("table_name = 'dim_date'").first().n_rows == 31
    assert run("export", tmp_path / "warehouse", tmp_path / "sheets", "--detail") == 0
    assert len(list((tmp_path / "sheets").iterdir())) == 5
    assert (tmp_path / "sheets" / "detail_billetterie.csv").read_text(
        "utf-8"
    ).splitlines() == [
        "\ufeffmatch_id,match,date,category_id,nb_billets,nb_free,revenu_billetterie,avg_price",
        "10,HOME - Alpha,2025-10-04,,4,0,80.00,20.0",
        "11,HOME - Bêta,2025-10-09,,1,0,50.00,50.0",
    ]


def test_manually_added_lake_file_is_staged(
    spark, deliveries, tmp_path, result, caplog
):
    streamed_df = result("stream-deliveries", deliveries, tmp_path)
    assert streamed_df.filter("table_name = 'orders'").first().n_rows == 5
    assert open_lake(spark, tmp_path / "lake").listing("**").count() == 6
    assert "differs from its manifest" not in caplog.text
    write_folder(tmp_path / "lake", {"orders/empty.json": b""})
    assert open_lake(spark, tmp_path / "lake").listing("orders/*").count() == 5
    write_folder(
        tmp_path / "lake", {"orders/by hand.json": b'{"orders": [{"order_id": 9}]}'}
    )
    staged_df = result("stage", tmp_path / "lake", tmp_path / "staging", "--new-only")
    assert staged_df.filter("table_name = 'orders'").first().n_rows == 6


def test_standalone_jobs_with_csv_staging_match_refresh(
    spark, deliveries, root, tmp_path, capsys
):
    assert run("extract", deliveries) == 0
    assert "|all                   |6 " in capsys.readouterr().out
    assert run("load", deliveries, tmp_path / "lake") == 0
    assert run("stage", tmp_path / "lake", tmp_path / "staging", "--csv") == 0
    assert run("transform", tmp_path / "staging", tmp_path / "warehouse") == 0
    assert read_warehouse_rows(spark, tmp_path / "warehouse") == read_warehouse_rows(
        spark, root / "warehouse"
    )


def test_transform_fails_on_unwritable_output(root, tmp_path):
    (tmp_path / "file").write_text("in the way")
    assert run("transform", root / "staging", tmp_path / "file") == 1


def test_export_overwrites_existing_csv_files(root, tmp_path):
    (tmp_path / "revenu_par_match.csv").write_text("earlier")
    assert run("export", root / "warehouse", tmp_path) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "dim_date.csv",
        "dim_matchs.csv",
        "revenu_par_match.csv",
    }
    assert (tmp_path / "revenu_par_match.csv").read_text("utf-8").splitlines() == [
        "\ufeffmatch_id,match,date,competition,lieu,"
        "revenu_billetterie,revenu_buvette,revenu_total,nb_billets,taux_remplissage_pct",
        "10,HOME - Alpha,2025-10-04,LEAGUE,Small,80.00,10.00,90.00,4,50.0",
        '11,HOME - Bêta,2025-10-09,CUP,"Large, ""new""",50.00,5.00,55.00,1,6.2',
        "12,HOME - Alpha,2025-11-02,LEAGUE,Small,0.00,0.00,0.00,0,0.0",
    ]
    assert (
        ",2025-10-04 18:00:00.125,"
        in (tmp_path / "dim_matchs.csv").read_text("utf-8").splitlines()[1]
    )
    assert len((tmp_path / "dim_date.csv").read_text("utf-8").splitlines()) == 1 + 549


def test_reports_fall_back_to_snapshot(spark, root, tmp_path):
    snapshot_dir = tmp_path / "snapshot"
    result_dir = tmp_path / "result"
    assert run("snapshot", root / "warehouse", snapshot_dir) == 0
    assert (
        StoredStar.live_or_snapshot(spark, root / "warehouse", snapshot_dir).origin
        == "live"
    )
    options = [
        "--snapshot",
        snapshot_dir,
        "--competition",
        "LEAGUE",
        "--save",
        result_dir,
    ]
    assert run("query", "revenue_report", tmp_path / "missing", *options) == 0
    expected = ("selected", 2, 90, 45.0, 25.0, "HOME - Alpha", 90, "HOME - Alpha", 0)
    assert_rows_equal(spark.read.parquet(str(result_dir)), [expected])


def test_load_reads_sources_from_registry_file(deliveries, tmp_path):
    (tmp_path / "sources.toml").write_text(
        '[[source]]\nname = "archives"\ntype = "path"\npattern = "**.zip"'
    )
    assert (
        run(
            "load",
            deliveries,
            tmp_path / "lake",
            "--sources",
            tmp_path / "sources.toml",
        )
        == 0
    )
    assert [path.name for path in (tmp_path / "lake" / "archives").iterdir()] == [
        "a.zip"
    ]


def test_stream_revenue_and_customers(spark, root, tmp_path, result):
    staged_dir = Path(get_published_path(spark, root / "staging"))
    revenue_df = result(
        "stream-revenue",
        staged_dir / "tickets",
        staged_dir / "products",
        tmp_path / "revenue",
    )
    assert_rows_equal(revenue_df, [(10, 4, 80), (11, 1, 50)])
    channel_dirs = (
        staged_dir / name
        for name in ("orders", "fb_transactions", "boutique_ventes_avoirs")
    )
    customers_df = result("stream-customers", *channel_dirs, tmp_path / "customers")
    assert_rows_equal(
        customers_df, collect_rows(StoredStar(spark, root / "warehouse").dim_client)
    )


def test_stream_accepts_appends_but_rejects_rewritten_source(
    spark, root, tmp_path, result
):
    staged_dir = f"{get_published_path(spark, root / 'staging')}/fb_transactions"
    source_dir = tmp_path / "feed"
    common_args = (root / "warehouse", tmp_path / "store")
    for n_appends in (1, 2):
        spark.read.parquet(staged_dir).write.parquet(str(source_dir), mode="append")
        revenue_df = result("stream-concessions", source_dir, *common_args).select(
            "session_id", "montant"
        )
        assert_rows_equal(
            revenue_df,
            [(10, 10 * n_appends), (11, 5 * n_appends), (None, 9 * n_appends)],
        )
    assert run("stream-concessions", staged_dir, *common_args) == 1
    write_parquet(spark.read.parquet(str(source_dir)), source_dir)
    assert run("stream-concessions", source_dir, *common_args) == 1


def test_merge_and_stream_write_same_tickets_but_cannot_share_store(
    spark, root, tmp_path
):
    assert run("merge", root / "staging", tmp_path / "merged") == 0
    assert run("stream-exports", root / "lake", tmp_path / "streamed") == 0
    merged_df = open_latest_table(spark, tmp_path / "merged", TICKETS).read()
    streamed_df = Staging(spark, tmp_path / "streamed" / "staging").latest(TICKETS)
    assert merged_df.count() == 6
    assert_rows_equal(streamed_df, collect_rows(merged_df))
    assert run("merge", root / "staging", tmp_path / "streamed") == 1


def test_trained_model_scores_streamed_requests(spark, root, tmp_path):
    spark.sql("SELECT 1L AS request_id, 'Bêta' AS opponent").write.parquet(
        str(tmp_path / "requests")
    )
    assert run("train", root / "warehouse", tmp_path / "model") == 0
    assert (
        run(
            "stream-what-if",
            tmp_path / "requests",
            tmp_path / "model",
            tmp_path / "store",
        )
        == 0
    )
    (response,) = spark.read.parquet(str(tmp_path / "store" / "answers")).collect()
    assert (response.status, response.last_actual, response.delta) == (
        "ok",
        55,
        response.predicted - 55,
    )


def test_daily_refresh_matches_reference_on_sample(spark, sample, tmp_path):
    staging_tables = plain_files.expected_staging_tables(
        plain_files.expected_landed_files(sample)
    )
    staging_dir = write_tables(
        tmp_path,
        **{
            QUALIFIED_NAMES.get(name, name): rows
            for name, rows in staging_tables.items()
        },
    )
    revenue_df = daily_refresh(spark, sample)
    assert_matches_sql(
        revenue_df,
        staging_dir,
        f"SELECT {', '.join(revenue_df.columns)} FROM ({REVENUE_PER_MATCH_SQL})",
    )


def test_log_archive_matches_reference_on_sample(spark, sample):
    assert_rows_equal(
        archive_logs_by_day(spark, sample),
        plain_files.dated_lines(plain_files.read_files_under(sample, "logs/")),
    )


def test_log_archive_overwrites_only_affected_partitions(spark, make_tree, tmp_path):
    # Synthetic logs with an invalid UTF-8 byte, a bare carriage return, a stack trace line and an invalid date.
    files = {
        "a.log": b"2026-01-02 \xe9\r\n2026-01-02 x\ry\n\n  trace\n2026-02-30 no\n2026-01-03 last",
        "deep/_b.log": b"2026-01-03 last\n2026-01-03 " + b"long" * 50 + b"\n",
    }
    archive_dir = tmp_path / "archive"
    write_folder(
        archive_dir,
        {
            "day=2026-01-01/part-0.txt": b"2026-01-01 stays\n",
            "day=2026-01-02/part-0.txt": b"goes\n",
        },
    )
    logs.archive(logs.parse_dated_lines(make_tree(files).lines("**.log")), archive_dir)
    expected = [(date(2026, 1, 1), "2026-01-01 stays"), *plain_files.dated_lines(files)]
    assert_rows_equal(logs.read_archive(spark, archive_dir), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_day_partition_is_sorted_across_part_files(spark, tmp_path, settings, is_large):
    lines_df = spark.range(1000).selectExpr(
        "concat('2026-01-02 ', if(id < 600, 0, hash(id))) AS line"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": not is_large}):
        logs.archive(logs.parse_dated_lines(lines_df), tmp_path)
    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("day=2026-01-02/part-*"))
    ]
    assert [line for part in parts for line in part] == sorted(
        line for (line,) in lines_df.collect()
    )
    assert max(map(len, parts)) < 300 if is_large else len(parts) == 1


@pytest.mark.parametrize("job", [archive_logs_by_day, daily_refresh, load_data_lake])
def test_empty_input_returns_no_rows(spark, folders, job):
    assert job(spark, folders["empty"]).collect() == []
