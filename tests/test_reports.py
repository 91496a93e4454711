"""Tests for reports with no exact SQL equivalent: approximate aggregates, briefs and summaries."""

import json
from datetime import date, datetime

import pytest

from gatetake import examples, schemas, web
from gatetake.reports import queries, sql
from gatetake.reports.kpis import Selection
from gatetake.reports.summaries import (
    SETTING_PREFIX,
    ChatEndpoint,
    with_recorded_summaries,
    with_summaries,
)
from tests.support.compare import assert_rows_equal, final_plan, records, run_sql


@pytest.fixture(params=["sample", "hostile"])
def folder(request, folders) -> str:
    return folders[request.param]


def test_approx_distinct_buyers_is_close_to_exact_count(spark, folder):
    exact = {
        row[:2]: row[2:] for row in run_sql(folder, sql.EXACT_DISTINCT_BUYERS_SQL)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_buyers(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for scope, (n_rows, n_buyers) in exact.items():
        assert estimated[scope] == (n_rows, pytest.approx(n_buyers, rel=0.05, abs=2))


def test_approx_quantiles_are_actual_prices_within_rank_tolerance(spark, folder):
    prices_by_session = dict(run_sql(folder, sql.SORTED_TICKET_PRICES_SQL)[1])
    estimated = queries.approx_ticket_price_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:4] for row in estimated],
        [
            (key, len(prices), prices[0], prices[-1])
            for key, prices in prices_by_session.items()
        ],
    )
    for session_id, n, _, _, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            ranks = [
                rank
                for rank, price in enumerate(prices_by_session[session_id], 1)
                if price == value
            ]
            assert any(abs(rank - probability * n) <= n / 100 + 1 for rank in ranks)


def test_monthly_briefs_include_expected_metrics(spark, folder):
    ordered_matches_sql = f"FROM ({sql.REVENUE_PER_MATCH_SQL}) WHERE match_date IS NOT NULL ORDER BY match_date, session_id"
    matches_by_month = {}
    for match in records(folder, ordered_matches_sql):
        matches_by_month.setdefault(f"{match['match_date']:%Y-%m}", []).append(match)
    briefs = queries.revenue_brief(spark, folder).collect()
    assert sorted(row.period for row in briefs) == list(matches_by_month)
    for row in briefs:
        matches = matches_by_month[row.period]
        revenues = [match["revenu_total"] for match in matches]
        best_and_worst = [
            matches[revenues.index(agg_fn(revenues))]["name"] for agg_fn in (max, min)
        ]
        competitions = ", ".join(
            sorted({match["competition_name"] for match in matches} - {None})
        )
        assert row[1:6] == (len(matches), competitions, sum(revenues), *best_and_worst)
        amounts = [
            sum(revenues),
            sum(revenues) / len(revenues),
            max(revenues),
            min(revenues),
        ]
        expected_texts = [
            f"{round(amount):,} €".replace(",", " ") for amount in amounts
        ]
        expected_texts += [
            f"{matches[index]['match_date']:%d/%m/%Y}" for index in (0, -1)
        ]
        if fill_rates := [
            match["taux_remplissage"]
            for match in matches
            if match["taux_remplissage"] is not None
        ]:
            expected_texts.append(f"{round(sum(fill_rates) / len(fill_rates))}%")
        assert all(
            text in row.brief
            for text in [
                row.period,
                competitions,
                *filter(None, best_and_worst),
                *expected_texts,
            ]
        )


def test_revenue_report_logs_empty_selection_and_ignores_incomplete_date_range(
    spark, sample, caplog
):
    future_date = date(2099, 1, 1)
    selections = {
        "all": Selection(),
        "open": Selection(start=future_date),
        "future": Selection(start=future_date, end=future_date),
    }
    report = {
        row.selection: row[1:]
        for row in queries.revenue_report(spark, sample, selections).collect()
    }
    assert report == {"all": report["all"], "open": report["all"]}
    assert "'future' has no matches" in caplog.text


def test_match_revenue_plan_prunes_inputs_and_avoids_python_udfs_and_cross_joins(
    spark, sample, settings
):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(queries.revenue_per_match(spark, sample))
    for unwanted in (
        "ticket_orders",
        "bar_code",
        "creation_date",
        "Python",
        "Cartesian",
        "NestedLoop",
    ):
        assert unwanted not in plan


def test_duplicate_briefs_are_summarised_once_and_failed_rows_are_kept(spark, tmp_path):
    def fake_send(request):
        """Simulate an LLM endpoint that returns HTTP 429 on the first request for each brief, and always for "down"."""
        assert request.get_header("Authorization") == "Bearer not-a-secret"
        brief = json.loads(request.data)["messages"][1]["content"]
        with open(tmp_path / brief, "a") as call_log:
            call_log.write(".")
        if (tmp_path / brief).read_text() == "." or brief == "down":
            return web.Response(429, error="HTTP 429")
        return web.Response(
            200,
            body=json.dumps(
                {"choices": [{"message": {"content": f"Résumé {brief}\n"}}]}
            ).encode(),
        )

    briefs_df = spark.createDataFrame(
        [("revenue", "a"), ("revenue", "a"), ("prediction", "down")], ["kind", "brief"]
    )
    endpoint = ChatEndpoint(
        "https://model.invalid/chat",
        "small",
        "MADE_UP_TOKEN",
        retry_delays=(0, 0),
        send=fake_send,
    )
    summaries_df = with_summaries(briefs_df, endpoint, tmp_path / "store").drop("kind")
    assert summaries_df.count() == 3
    assert_rows_equal(
        summaries_df,
        [("a", "ok", "Résumé a", None)] * 2 + [("down", "failed", None, "HTTP 429")],
    )
    assert [(tmp_path / brief).read_text() for brief in ("a", "down")] == ["..", "..."]


def test_missing_llm_endpoint_or_token_is_reported(spark, settings, tmp_path):
    assert ChatEndpoint.configured(spark) is None
    briefs_df = spark.sql("SELECT 'revenue' AS kind, 'a' AS brief")
    assert_rows_equal(
        with_summaries(briefs_df, None, tmp_path).select("status", "summary"),
        [("not_configured", None)],
    )
    endpoint_conf = {
        "url": "https://model.invalid/chat",
        "model": "small",
        "tokenVariable": "UNSET_TOKEN",
        "concurrency": 3,
    }
    with settings(
        {SETTING_PREFIX + name: value for name, value in endpoint_conf.items()}
    ):
        endpoint = ChatEndpoint.configured(spark)
    assert endpoint.concurrency == 3
    assert endpoint.ask("revenue", "a") == {
        "error": "environment variable UNSET_TOKEN is not set"
    }


def test_recorded_summaries_use_latest_valid_response(spark):
    def make_body(*contents):
        return json.dumps(
            {"choices": [{"message": {"content": content}} for content in contents]}
        )

    # Synthetic responses: (hour, period, request, status, body).
    responses = [
        (1, "2026-01", None, 200, make_body("older")),
        (2, "2026-01", None, 200, make_body(' "Bilan" été\n', "second choice")),
        (3, "2026-01", None, 200, make_body("cut")[:-3]),
        (3, "2026-01", None, 500, make_body("error page")),
        (1, None, 1, 200, make_body(" ")),
        (1, None, 2, 200, make_body()),
        (1, None, 3, 429, "<html>"),
        (1, None, 4, None, None),
    ]
    rows = [
        (index, datetime(2026, 2, 1, hour), *rest)
        for index, (hour, *rest) in enumerate(responses)
    ]
    briefs_df = spark.createDataFrame(
        [("revenue", "2026-01"), *(("prediction", n) for n in "12345")],
        ["kind", "subject"],
    )
    assert_rows_equal(
        with_recorded_summaries(
            briefs_df,
            spark.createDataFrame(rows, schemas.to_ddl(schemas.MODEL_REPLIES)),
        ).drop("kind"),
        [
            ("2026-01", "recorded", '"Bilan" été', None),
            *(
                (subject, "failed", None, "the answer holds no summary")
                for subject in "12"
            ),
            ("3", "failed", None, "HTTP 429"),
            ("4", "failed", None, "no answer"),
            ("5", "no_reply", None, None),
        ],
    )


def test_selection_briefs_include_filters_and_metrics(spark, folder, caplog):
    matches = records(
        folder, f"FROM ({sql.REVENUE_PER_MATCH_SQL}) ORDER BY match_date, session_id"
    )
    dates = sorted({match["match_date"] for match in matches} - {None})
    selections = {
        "default": (
            sorted({match["competition_name"] for match in matches} - {None}),
            dates[0],
            dates[-1],
        ),
        "winter": (
            ["TROPHÉE OSTRAVENT", "SÉRIE FINALE DES RIVES"],
            date(2025, 12, 1),
            date(2026, 2, 28),
        ),
        "open": (["LIGUE DES SEPT RIVES"], None, None),
    }
    briefs = {
        row.selection: row for row in examples.selection_brief(spark, folder).collect()
    }
    for name, (competitions, start, end) in selections.items():
        matches_in_range = [
            match
            for match in matches
            if not start or start <= (match["match_date"] or date.min) <= end
        ]
        if selected := [
            match
            for match in matches_in_range
            if match["competition_name"] in competitions
        ]:
            row, revenues = briefs.pop(name), [
                match["revenu_total"] for match in selected
            ]
            best_and_worst = [
                selected[revenues.index(agg_fn(revenues))]["name"]
                for agg_fn in (max, min)
            ]
            assert row[1:-1] == (
                ", ".join(competitions),
                start,
                end,
                len(selected),
                sum(revenues),
                *best_and_worst,
            )
            period = (
                f"du {start:%d/%m/%Y} au {end:%d/%m/%Y}" if start else "toute la saison"
            )
            mean = f"{round(sum(revenues) / len(revenues)):,} €".replace(",", " ")
            assert all(text in row.brief for text in (row.competitions, period, mean))
    assert not briefs
    assert "'none' has no matches" in caplog.text
