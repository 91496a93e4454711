"""Check the audits and the channel and detail reports against hand-calculated results for a small synthetic season."""

from datetime import date
from decimal import Decimal

import pytest

from gatetake.audits import exports
from gatetake.audits import queries as audits
from gatetake.reports import queries as reports
from gatetake.warehouse.dimensions import Calendar
from tests.support.compare import assert_rows_equal, final_plan
from tests.support.tables import write_tables

E1, E2, E3 = "E1.json", "E2.json", "E3.json"
OCT_1, OCT_3, OCT_4, OCT_8, OCT_9, OCT_20 = (
    date(2025, 10, day) for day in (1, 3, 4, 8, 9, 20)
)


def rows(column_names: str, *values: tuple) -> list[dict]:
    money_columns = ("amount", "amount_inc_tax", "montant")
    records = (dict(zip(column_names.split(), row, strict=True)) for row in values)
    return [
        row | {name: Decimal(row[name]) for name in money_columns if name in row}
        for row in records
    ]


SEASON_TABLES = {
    # Match 2 is rescheduled to the same date as match 3.
    "match_sessions": rows(
        "id source_file name start_at venue_id",
        (1, E1, "H - Est", "2025-10-04", 1),
        (2, E1, "H - Union Est", "2025-10-08", 1),
        (3, E1, "H - EST", "2025-10-09", 1),
        (2, E2, "H - Union Est", "2025-10-09", 2),
    ),
    "venues": rows("id capacity", (1, 8)),
    # Order 1 is a two-match pass. Order 2 is reassigned from customer B to C, and its second export omits ticket 4.
    "ticket_orders": rows(
        "order_id source_file ext_id customer_id creation_date",
        (1, E1, "A", 1, "2025-10-01"),
        (2, E1, "B", 2, "2025-10-03"),
        (3, E1, None, None, "2025-10-03"),
        (2, E2, "C", 3, "2025-10-03"),
    ),
    "order_products": rows(
        "order_product_id source_file order_id amount_inc_tax is_cancelled",
        (10, E1, 1, 50, False),
        (20, E1, 2, 15, False),
        (30, E1, 3, 40, False),
        (30, E3, 3, 40, True),
    ),
    "tickets": rows(
        "ticket_id source_file order_id order_product_id session_id category_id amount creation_date",
        (1, E1, 1, 10, 1, 1, 20, "2025-10-01"),
        (2, E1, 1, 10, 2, 1, 30, "2025-10-01"),
        (3, E1, 2, 20, 1, 1, 10, "2025-10-03"),
        (4, E1, 2, 20, 1, 2, 0, "2025-10-03"),
        (5, E1, 3, 30, 1, 1, 40, "2025-10-03"),
        (6, E1, 9, 90, 1, 1, 7, "2025-10-03"),
        (3, E2, 2, 20, 1, 1, 15, "2025-10-03"),
    ),
    "order_charges": rows("charge_id order_id amount", (1, 1, 2)),
    "order_payments": rows(
        "payment_id order_id amount is_cancelled payment_time",
        (1, 1, 52, True, "2025-10-01T10:00:00"),
        (2, 1, 52, False, "2025-10-01T10:05:00"),
        (3, 2, 15, True, "2025-10-03"),
        (4, 3, 40, False, "2025-10-03"),
    ),
    "fb_transactions": rows(
        "match_id date_match ext_id famille quantite montant moyen_paiement",
        ("t1", "2025-10-04", "A", "drinks", 2, 6, "card"),
        ("t1", "2025-10-04", "D", "drinks", 1, 3, "card"),
        ("t2", "2025-10-04", "", "food", 1, 1, "cash"),
        ("t3", "2025-10-09", "A", "food", 1, 4, "cash"),
        ("t4", "2025-10-20", None, "food", 1, 5, "cash"),
    ),
    "boutique_lines": rows(
        "vente_vente vente_date ext_id ligne_famille ligne_quantite ligne_total",
        ("s1", "04/10/2025", "C", "shirts", 2, "30,00"),
        ("s2", "08/10/2025", "C", "shirts", -1, "-15,00"),
        ("s3", "2025-10-04", "A", "shirts", 1, "5"),
        ("s4", "4/10/2025", None, "caps", 1, "9 €"),
    ),
}

EXPECTED = {
    audits.staging_quality_report: [
        ("ticket_orders", 4, 0, 0, 3, 1, 0, None),
        ("order_products", 4, 0, 0, 3, 1, 0, None),
        ("tickets", 7, 0, 0, 6, 1, 1, 1),
        ("order_charges", 1, 0, 0, 1, 0, 0, None),
        ("order_payments", 4, 0, 0, 4, 0, 0, None),
    ],
    audits.reexported_orders: [(2, 2, E1, E2, True, 1)],
    audits.concession_date_audit: [
        (OCT_4, 1, 3, 2, 10, "matched"),
        (OCT_9, 2, 1, 1, 4, "ambiguous"),
        (OCT_20, 0, 1, 1, 5, "no_match"),
    ],
    audits.revenue_reconciliation: [
        ("billetterie", "superseded", 1, 10),
        ("billetterie", "no_product", 1, 7),
        ("billetterie", "cancelled", 1, 40),
        ("billetterie", "counted", 4, 65),
        ("buvette", "ambiguous_date", 1, 4),
        ("buvette", "no_match", 1, 5),
        ("buvette", "counted", 3, 10),
    ],
    audits.shop_attribution_coverage: [
        ("single_match", 1, 2, 15, 0.75),
        ("several_matches", 1, 1, 5, 0.25),
        ("anonymous", 0, 1, 0, 0.0),
    ],
    audits.shop_format_audit: [
        ("dd/MM/yyyy", "number", 2, 15, OCT_4, OCT_8),
        ("yyyy-MM-dd", "number", 1, 5, OCT_4, OCT_4),
        ("invalid", "invalid", 1, 0, None, None),
    ],
    audits.multi_match_orders: [(2, 1, 2, 50, 2), (1, 1, 2, 15, 0), (0, 1, 0, 0, 0)],
    audits.failed_payment_retries: [(1, 1, 1, 1, 0), (2, 1, 0, 0, 15)],
    audits.order_payment_balance: [
        (1, 50, 2, 52, 0, "settled"),
        (2, 15, 0, 0, 15, "underpaid"),
        (3, 0, 0, 40, -40, "overpaid"),
    ],
    audits.match_reschedules: [(2, E2, OCT_8, OCT_9, 1, 2)],
    audits.opponent_name_variants: [
        ("EST", "Est", 1, 1, True),
        ("EST", "Union Est", 1, 1, False),
        ("Est", "Union Est", 1, 1, False),
    ],
    reports.customer_channel_spend: [
        ("A", 1, 50, 10, 5, 65, 2, 3),
        ("C", 3, 15, 0, 15, 30, 1, 2),
        ("D", None, 0, 3, 0, 3, 0, 1),
    ],
    reports.shop_net_sales: [
        ("2025-10", "shirts", 3, 3, 35, -15, 20, 2),
        (None, "caps", 1, 1, 0, 0, 0, 1),
    ],
    reports.ticket_holder_concessions: [
        (1, 2, 1, 6, 3, 1),
        (2, 1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ],
    reports.ticket_revenue_detail: [
        (1, 1, 2, 0, 35, 17.5),
        (1, 2, 1, 1, 0, 0.0),
        (2, 1, 1, 0, 30, 30.0),
    ],
    reports.concession_revenue_detail: [
        (1, "drinks", "card", 2, 3, 9, 0.9),
        (1, "food", "cash", 1, 1, 1, 0.1),
    ],
    reports.ticket_sales_curve: [
        (1, 3, 1, 20, 1, 20, 12.5),
        (1, 1, 2, 15, 3, 35, 37.5),
        (2, 8, 1, 30, 1, 30, None),
    ],
    reports.backfill_ticket_revenue: [
        (1, E1, 4, 70, 4, 70),
        (1, E2, 4, 75, 0, 5),
        (1, E3, 3, 35, -1, -40),
        (2, E1, 1, 30, 1, 30),
    ],
}


@pytest.fixture(scope="module")
def season(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("season"), **SEASON_TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, season, query):
    assert_rows_equal(query(spark, season), EXPECTED[query])


def test_daily_revenue_with_custom_calendar(spark, season):
    daily_revenue_df = reports.daily_channel_revenue(
        spark, season, Calendar(OCT_1, OCT_4)
    )
    expected = [
        (OCT_1, False, 50, 0, 0, 2, 52),
        (date(2025, 10, 2), False, 0, 0, 0, 0, 0),
        (OCT_3, False, 15, 0, 0, 0, 40),
        (OCT_4, True, 0, 10, 35, 0, 0),
    ]
    assert_rows_equal(daily_revenue_df, expected)


def test_formats_month_names_in_french(spark, tmp_path):
    month_names = "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre".split()
    data_dir = write_tables(
        tmp_path,
        match_sessions=[
            {"id": n, "start_at": f"2026-{n:02d}-01"} for n in range(1, 13)
        ],
    )
    assert_rows_equal(
        reports.format_report_values(spark, data_dir).select(
            "session_id", "month_text"
        ),
        enumerate(month_names, 1),
    )


def test_id_counts_avoid_sort_and_scale_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    tickets = [
        {"ticket_id": i % 60, "source_file": E1 if i < 80 else E2} for i in range(90)
    ]
    tickets += [{"ticket_id": None, "source_file": name} for name in (E1, E2)]
    data_dir = write_tables(
        tmp_path, tickets=tickets, ticket_orders=[{"order_id": 1, "source_file": E3}]
    )
    monkeypatch.setattr(exports, "ROWS_PER_TASK", 1)
    report_df = audits.staging_quality_report(spark, data_dir)
    counts_df = report_df.filter("n_rows > 0").select(
        "table_name", "n_null_ids", "n_ids", "n_reexported"
    )
    assert_rows_equal(counts_df, [("tickets", 2, 60, 10), ("ticket_orders", 0, 1, 0)])
    plan = final_plan(report_df)
    assert "Sort" not in plan
    assert (
        f", {max(93, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in plan
    )
