"""Tests that streaming jobs match the batch results regardless of arrival order or point of failure."""

import json
import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gatetake import schemas
from gatetake.forecast.model import RevenueModel
from gatetake.forecast.queries import what_if
from gatetake.plans.stage import AMOUNT_COLUMNS
from gatetake.reports.queries import match_history
from gatetake.reports.sql import TICKET_REVENUE_SQL
from gatetake.sources.lake import open_lake
from gatetake.sources.registry import DELIVERY_SOURCES
from gatetake.sources.trees import PackedTree
from gatetake.staging.reader import Staging
from gatetake.storage import paths
from gatetake.streaming.customers import maintain_customers
from gatetake.streaming.exports import upsert_exports, ingest_deliveries
from gatetake.streaming.queries import incremental_refresh, stream_deliveries
from gatetake.streaming.requests import score_request_stream
from gatetake.streaming.revenue import (
    maintain_concession_totals,
    maintain_ticket_revenue,
)
from gatetake.streaming.runner import read_table_stream
from gatetake.warehouse.sql import DIM_CLIENT_SQL, FACT_BUVETTE_SQL
from gatetake.warehouse.star import open_star
from tests.support import plain_files
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.tables import COLUMNS, write_folder, write_tables


class LandingZone:
    """Per-table landing directories, streamed at one file per micro-batch."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.n_files = 0

    def deliver(self, data_dir: str, table: str, batches: int = 1) -> None:
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        indices = random.Random(table).sample(range(len(rows)), len(rows))
        (self.root / table).mkdir(parents=True, exist_ok=True)
        for batch in range(batches if len(rows) else 0):
            self.n_files += 1
            pq.write_table(
                rows.take(indices[batch::batches]),
                self.root / table / f"{self.n_files}.parquet",
            )

    def stream(self, table: str):
        return read_table_stream(
            self.spark, self.root / table, COLUMNS[table], files_per_batch=1
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def store(tmp_path) -> Path:
    return tmp_path / "store"


@pytest.fixture
def stop_before_completing(monkeypatch):
    """Return a runner that fails a job's second micro-batch between writing a table's rows and its commit marker."""

    def run_with_failure(job, table: str) -> None:
        write_text = paths.write_text

        def failing_write_text(spark, path, text):
            if re.search(rf"/{table}/batches-\d+-0+1-\w+\.done", path):
                raise OSError("stopped")
            write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(paths, "write_text", failing_write_text)
            job()

    return run_with_failure


def delete_last_commit(store: Path) -> None:
    """Simulate a crash just before Spark committed the last micro-batch to the checkpoint."""
    commits_dir = store / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_ticket_revenue_matches_batch_result(
    folders, landing, store, stop_before_completing
):
    for table in ("tickets", "order_products"):
        landing.deliver(folders["hostile"], table, batches=3)

    def run_job():
        return maintain_ticket_revenue(
            landing.stream("tickets"), landing.stream("order_products"), store
        )

    stop_before_completing(run_job, "revenue")
    run_job()
    delete_last_commit(store)
    _, expected = run_sql(folders["hostile"], TICKET_REVENUE_SQL)
    assert_rows_equal(
        run_job().select("session_id", "revenu_billetterie", "nb_billets"), expected
    )


def test_ticket_is_counted_only_while_product_is_active(landing, store, tmp_path):
    def ingest(**rows_by_table):
        data_dir = write_tables(tmp_path / "arrivals", **rows_by_table)
        for table in ("tickets", "order_products"):
            landing.deliver(data_dir, table)
        return collect_rows(
            maintain_ticket_revenue(
                landing.stream("tickets"), landing.stream("order_products"), store
            )
        )

    ticket = {
        "ticket_id": 1,
        "order_product_id": 1,
        "session_id": 10,
        "amount": Decimal(20),
    }
    product = {"order_product_id": 1, "is_cancelled": False}
    newer_export = {"source_file": "ORDERS_2.json"}
    assert ingest(tickets=[ticket]) == []
    assert ingest(order_products=[product]) == [(10, 1, 20)]
    assert ingest(
        tickets=[ticket | newer_export | {"session_id": 11, "amount": None}]
    ) == [(11, 1, 0)]
    assert (
        ingest(order_products=[product | newer_export | {"is_cancelled": True}]) == []
    )


def test_customers_match_batch_dimension(
    folders, landing, store, stop_before_completing
):
    tables = ("ticket_orders", "fb_transactions", "boutique_lines")
    for table in tables:
        landing.deliver(folders["hostile"], table, batches=3)

    def run_job():
        orders_stream, *pos_streams = map(landing.stream, tables)
        return maintain_customers(orders_stream, pos_streams, store)

    stop_before_completing(run_job, "dim_client")
    run_job()
    delete_last_commit(store)
    assert_rows_equal(run_job(), run_sql(folders["hostile"], DIM_CLIENT_SQL)[1])


def test_customer_is_removed_when_only_order_is_reassigned(landing, store, tmp_path):
    def ingest_order(export_id: int, ext_id: str):
        order = {
            "order_id": 1,
            "source_file": f"ORDERS_{export_id}.json",
            "ext_id": ext_id,
            "customer_id": export_id,
        }
        landing.deliver(
            write_tables(tmp_path / "arrivals", ticket_orders=[order]), "ticket_orders"
        )
        return collect_rows(
            maintain_customers(landing.stream("ticket_orders"), [], store)
        )

    assert ingest_order(2, "A") == [("A", 2)]
    assert ingest_order(3, "B") == [("B", 3)]
    assert ingest_order(1, "late") == [("B", 3)]


def test_concession_totals_match_batch_result(
    spark, folders, landing, store, stop_before_completing
):
    landing.deliver(folders["hostile"], "fb_transactions", batches=3)
    matches = open_star(spark, folders["hostile"]).schedule

    def run_job():
        return maintain_concession_totals(
            landing.stream("fb_transactions"), matches, store
        )

    stop_before_completing(run_job, "totals")
    run_job()
    delete_last_commit(store)
    run_job()
    landing.deliver(folders["hostile"], "fb_transactions")
    doubled = (
        "match_date, famille, session_id, 2 * count(*), 2 * coalesce(sum(montant), 0)"
    )
    assert_rows_equal(
        run_job(),
        run_sql(
            folders["hostile"],
            f"SELECT {doubled} FROM ({FACT_BUVETTE_SQL}) GROUP BY ALL",
        )[1],
    )


def test_upsert_exports_keeps_latest_versions(
    spark, sample, tmp_path, store, stop_before_completing
):
    def make_export(*order_ids) -> bytes:
        return json.dumps(
            {"orders": [{"order_id": order_id} for order_id in order_ids]}
        ).encode()

    lake = {
        path: content
        for path, content in plain_files.read_files_under(sample, "lake/").items()
        if content is not None
    }
    lake |= {
        "orders/zz é+%20.json": make_export(1),
        "orders/_U.json": make_export(2),
        "orders/empty.json": b"",
    }
    lake |= {
        "orders/zzz cut.json": make_export(3),
        "orders/zzz withdrawn.json": make_export(4),
    }
    # These two files first arrive with synthetic bad data and are then overwritten with corrected versions.
    bad_files = {
        "orders/zzz cut.json": make_export(3)[:-5],
        "orders/zzz withdrawn.json": make_export(1, 4, 5, "bad"),
    }
    newer_files = {path: lake[path] for path in sorted(lake)[-45:]}

    def run_job():
        return upsert_exports(
            open_lake(spark, tmp_path / "lake"), store, files_per_batch=1000
        )

    write_folder(tmp_path / "lake", newer_files | bad_files)
    run_job()
    write_folder(
        tmp_path / "lake",
        {
            path: lake[path]
            for path in lake.keys() - newer_files.keys() | bad_files.keys()
        },
    )
    stop_before_completing(run_job, "staging")
    run_job()
    delete_last_commit(store)
    stored_tables = run_job()
    staging = Staging(spark, store / "staging")
    quarantined = []
    for table in schemas.TRANSACTION_TABLES:
        versions, invalid_rows = plain_files.flatten(lake, table)
        assert_rows_equal(
            stored_tables[table.name],
            [row.values() for row in plain_files.latest(versions, table.key)],
        )
        quarantined += invalid_rows
    assert_rows_equal(staging.quarantine().drop("raw_values"), quarantined)
    rejected = [
        (file,)
        for file, (status, _) in plain_files.exports(lake).items()
        if status == "rejected"
    ]
    assert_rows_equal(staging.rejected_files().select("source_file"), rejected)


def test_incremental_refresh_of_packed_lake_keeps_latest_versions(spark, sample):
    lake = plain_files.read_files_under(sample, "lake/")
    expected = [
        (
            table.name,
            row[table.key],
            row["source_file"],
            row["pos"],
            row["order_id"],
            amount,
        )
        for table in schemas.TRANSACTION_TABLES
        for row in plain_files.latest(plain_files.flatten(lake, table)[0], table.key)
        for amount in [row.get("amount_inc_tax", row.get("amount"))]
    ]
    assert_rows_equal(incremental_refresh(spark, sample), expected)


def test_out_of_order_deliveries_match_staging_of_deduplicated_files(
    spark, sample, store, stop_before_completing
):
    deliveries = PackedTree.open(spark, sample)
    stop_before_completing(
        lambda: ingest_deliveries(deliveries, DELIVERY_SOURCES, store), "staging"
    )
    totals_df = stream_deliveries(spark, sample, str(store))
    expected = []
    tables = Staging(spark, store / "staging").tables()
    for name, rows in plain_files.expected_staging_tables(
        plain_files.expected_landed_files(sample)
    ).items():
        assert_rows_equal(tables[name], [row.values() for row in rows])
        for file in {row["source_file"] for row in rows}:
            amounts = [
                row.get(AMOUNT_COLUMNS.get(name)) or 0
                for row in rows
                if row["source_file"] == file
            ]
            expected.append(
                (
                    name,
                    file,
                    len(amounts),
                    sum(amounts) if name in AMOUNT_COLUMNS else None,
                )
            )
    assert_rows_equal(totals_df, expected)


@pytest.mark.parametrize("query", [incremental_refresh, stream_deliveries])
def test_empty_input_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_requests_are_scored_exactly_once(spark, folders, landing, store, tmp_path):
    model = RevenueModel.train(
        match_history(spark, folders["hostile"]), tmp_path / "model"
    )
    landing.deliver(folders["hostile"], "scenario_requests", batches=3)
    score_request_stream(landing.stream("scenario_requests"), model, store)
    delete_last_commit(store)
    scored_df = score_request_stream(landing.stream("scenario_requests"), model, store)
    assert_rows_equal(
        scored_df,
        collect_rows(
            what_if(spark, folders["hostile"], model.root).select(scored_df.columns)
        ),
    )


def test_existing_store_without_checkpoint_is_rejected(folders, landing, store):
    landing.deliver(folders["hostile"], "ticket_orders")
    (store / "orders").mkdir(parents=True)
    with pytest.raises(ValueError, match="no progress"):
        maintain_customers(landing.stream("ticket_orders"), [], store)
