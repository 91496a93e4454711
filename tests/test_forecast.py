"""Tests for the ridge model and forecast queries, checked against brute-force refits."""

import random
from datetime import date
from functools import cache
from itertools import product

import numpy as np
import pytest

from gatetake import examples
from gatetake.forecast import queries
from gatetake.forecast.model import MATCH_FEATURES, TARGET
from gatetake.operators.ridge import Ridge
from gatetake.operators.validation import held_out_predictions
from gatetake.plans.queries import publish_report_snapshot
from gatetake.reports.queries import revenue_brief
from gatetake.reports.sql import (
    LAST_MATCH_PER_OPPONENT_SQL,
    MATCH_HISTORY_SQL,
    REVENUE_PER_MATCH_SQL,
)
from gatetake.staging.sql import latest
from gatetake.warehouse.sql import FACT_BILLETTERIE_SQL
from tests.support import plain_ridge
from tests.support.compare import assert_rows_equal, records, collect_rows
from tests.support.plain_ridge import (
    ALPHAS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ReferenceRidge,
)
from tests.support.tables import read_rows, write_tables

TOLERANCE = 1e-7
MONTH_NAMES = "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre".split()


@pytest.fixture(scope="module", params=["sample", "hostile"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(scope="module")
def history(folder) -> list[dict]:
    return records(folder, MATCH_HISTORY_SQL)


@pytest.fixture(scope="module")
def held_out(history) -> list[tuple[float, float]]:
    return plain_ridge.nested_leave_one_out(history)


@pytest.fixture(scope="module")
def metrics(history, held_out) -> dict:
    actual = np.array([float(row[TARGET]) for row in history])
    errors = actual - [predicted for _, predicted in held_out]
    mae = np.abs(errors).mean()
    r2 = 1 - (errors**2).mean() / actual.var()
    return {
        "n_matches": len(actual),
        "mean": actual.mean(),
        "mae": mae,
        "mae_pct": 100 * mae / actual.mean(),
        "r2": r2,
    }


@pytest.fixture(scope="module")
def trained(spark, folder, tmp_path_factory) -> tuple[str, list[tuple]]:
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, collect_rows(
        queries.train_revenue_model(spark, folder, model_dir)
    )


@pytest.fixture(scope="module")
def predict(history):
    model = ReferenceRidge(history)
    coefficients = model.best()[2]
    return cache(
        lambda *scenario: model.encode(dict(zip(MATCH_FEATURES.columns, scenario)))
        @ coefficients
    )


def test_coefficient_path(spark, folder, history):
    model = ReferenceRidge(history)
    expected = [
        (k, ALPHAS[k], *term)
        for k, fit in enumerate(model.path())
        for term in zip(model.terms, fit)
    ]
    assert_rows_equal(queries.ridge_fit(spark, folder), expected, TOLERANCE)


def test_alpha_search(spark, folder, history):
    errors = ReferenceRidge(history).errors()
    expected = [
        (k, ALPHAS[k], error, bool(k == errors.argmin()))
        for k, error in enumerate(errors)
    ]
    assert_rows_equal(queries.ridge_alpha_search(spark, folder), expected, TOLERANCE)


def test_nested_cross_validation(spark, folder, history, held_out, metrics):
    expected = [
        (row["session_id"], row[TARGET], *fold) for row, fold in zip(history, held_out)
    ]
    assert_rows_equal(
        queries.nested_loo_predictions(spark, folder), expected, TOLERANCE
    )
    assert_rows_equal(
        queries.regression_metrics(spark, folder), [metrics.values()], TOLERANCE
    )


def test_training_saves_coefficients_levels_and_metrics(
    spark, folder, history, metrics, trained
):
    model = ReferenceRidge(history)
    alpha, _, coefficients = model.best()
    metric_rows = [(name, float(metrics[name])) for name in ("mae", "r2", "n_matches")]
    assert_rows_equal(
        trained[1],
        [*zip(model.terms, coefficients), ("alpha", alpha), *metric_rows],
        TOLERANCE,
    )
    levels_df = (
        queries.model_store(spark, folder, trained[0])
        .dropna(subset="factor")
        .select("factor", "level")
    )
    assert_rows_equal(
        levels_df,
        {
            (factor, row[column])
            for row in history
            for factor, column in CATEGORICAL_FEATURES.items()
        },
    )


def test_scenario_grid(spark, folder, trained, predict):
    lookups = [
        records(folder, f"FROM {latest(table)}") for table in ("competitions", "venues")
    ]
    names = [{row["name"] for row in rows} - {None} for rows in lookups]
    expected = [
        (*scenario, predict(*scenario))
        for scenario in product(*names, range(1, 13), (0, 1))
    ]
    assert_rows_equal(
        queries.score_scenarios(spark, folder, trained[0]), expected, TOLERANCE
    )


def test_what_if(spark, folder, trained, predict, metrics):
    last_matches = {
        row["opponent"]: row for row in records(folder, LAST_MATCH_PER_OPPONENT_SQL)
    }

    def build_response(request: dict) -> tuple:
        last_match = last_matches.get(request["opponent"])
        if not last_match or request["match_month"] not in (None, *range(1, 13)):
            return "bad_month" if last_match else "unknown_opponent", *[None] * 8
        overrides = request | {"month": request["match_month"]}
        non_null_overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        scenario = [
            (last_match | non_null_overrides)[name] for name in MATCH_FEATURES.columns
        ]
        predicted = predict(*scenario)
        return (
            "ok",
            *scenario,
            predicted,
            last_match[TARGET],
            predicted - float(last_match[TARGET]),
            metrics["mae"],
        )

    expected = [
        (row["request_id"], row["opponent"], *build_response(row))
        for row in read_rows(folder, "scenario_requests")
    ]
    assert_rows_equal(queries.what_if(spark, folder, trained[0]), expected, TOLERANCE)


def test_prediction_briefs_include_formatted_values(spark, folder, history, trained):
    predictions_df = queries.what_if(spark, folder, trained[0]).filter("status = 'ok'")
    predictions = {row.request_id: row for row in predictions_df.collect()}
    briefs = queries.prediction_brief(spark, folder, trained[0]).collect()
    assert sorted(row.request_id for row in briefs) == sorted(predictions)
    for row in briefs:
        prediction = predictions[row.request_id]
        assert row.month_text == MONTH_NAMES[prediction.month - 1]
        assert row.day_text == ["semaine", "week-end"][prediction.is_weekend]
        assert row.delta_text == f"{prediction.delta:+,.0f} €".replace(",", " ")
        values = (prediction.predicted, prediction.last_actual, prediction.mae)
        amounts = [f"{round(value):,} €".replace(",", " ") for value in values]
        labels = [
            prediction.opponent,
            prediction.competition_name,
            prediction.venue_name,
            row.month_text,
            row.day_text,
        ]
        assert all(
            text in row.brief
            for text in [*amounts, *filter(None, labels), f"{len(history)} matchs"]
        )


def test_narrative_summaries_cover_every_brief(spark, folder, sample, trained):
    monthly_briefs = [
        ("revenue", row.period, row.brief)
        for row in revenue_brief(spark, folder).collect()
    ]
    prediction_briefs = queries.prediction_brief(spark, folder, trained[0]).collect()
    expected = monthly_briefs + [
        ("prediction", str(row.request_id), row.brief) for row in prediction_briefs
    ]
    summaries_df = queries.narrative_summaries(spark, folder, trained[0])
    assert_rows_equal(summaries_df.select("kind", "subject", "brief"), expected)
    outcomes = {(row.status, bool(row.summary)) for row in summaries_df.collect()}
    sample_outcomes = {("recorded", True), ("failed", False), ("no_reply", False)}
    assert outcomes == (
        sample_outcomes if folder == sample else {("not_configured", False)}
    )


def test_ad_hoc_what_if_requests(spark, folder, history, predict, metrics):
    last_match = min(
        records(folder, LAST_MATCH_PER_OPPONENT_SQL), key=lambda row: row["opponent"]
    )
    opponent = last_match["opponent"]
    actual = last_match[TARGET]

    def build_response(name: str, **overrides) -> tuple:
        scenario = [
            (last_match | overrides)[column] for column in MATCH_FEATURES.columns
        ]
        values = (
            predict(*scenario),
            actual,
            predict(*scenario) - float(actual),
            metrics["mae"],
            last_match["match_date"],
        )
        return (
            name,
            opponent,
            "ok",
            *scenario,
            *values,
            sum(row["opponent"] == opponent for row in history),
        )

    expected = [
        build_response("default"),
        build_response("moved", venue_name="DÔME TRÉVANNE", month=12, is_weekend=1),
        build_response(
            "new_cup", competition_name="COUPE DES ÎLES ULVES", is_weekend=0
        ),
        ("typo", opponent, "bad_month", *[None] * 10),
        ("stranger", "Zorvignac", "unknown_opponent", *[None] * 10),
    ]
    assert_rows_equal(examples.ask_what_if(spark, folder), expected, TOLERANCE)


def test_report_snapshot_results_match_source_tables(
    spark, folder, history, trained, predict, metrics, tmp_path
):
    snapshot_dir = str(tmp_path)
    published_df = publish_report_snapshot(spark, folder, snapshot_dir)
    predictions = {
        row["session_id"]: (
            predict(*map(row.get, MATCH_FEATURES.columns)),
            metrics["mae"],
        )
        for row in history
    }
    expected = [
        (
            *map(match.get, published_df.columns[:-2]),
            *predictions.get(match["session_id"], (None, None)),
        )
        for match in records(folder, REVENUE_PER_MATCH_SQL)
    ]
    assert_rows_equal(published_df, expected, TOLERANCE)
    for report in (examples.revenue_report, examples.match_detail):
        assert_rows_equal(
            report(spark, snapshot_dir), collect_rows(report(spark, folder))
        )
    responses_df = queries.what_if(
        spark, snapshot_dir, requests=f"{folder}/scenario_requests.parquet"
    )
    assert_rows_equal(
        responses_df,
        collect_rows(queries.what_if(spark, folder, trained[0])),
        TOLERANCE,
    )


def test_encodes_and_scores_high_cardinality_venues(spark, tmp_path):
    lookups = {
        "venues": [{"id": i, "name": f"Hall {i}"} for i in range(5000)],
        "competitions": [{"id": 1, "name": "Cup"}],
    }
    matches = [{"id": i, "venue_id": i, "start_at": "2026-01-03"} for i in range(5000)]
    encoded_df = queries.encode_features(
        spark, write_tables(tmp_path / "many", match_sessions=matches, **lookups)
    )
    assert_rows_equal(
        encoded_df.filter("session_id = 7").selectExpr("count(*)", "sum(value)"),
        [(4999 + 2, 3.0)],
    )
    grid_df = queries.score_scenarios(
        spark, write_tables(tmp_path / "few", match_sessions=matches[:3], **lookups)
    )
    assert grid_df.dropna().count() == 5000 * 24


def test_small_group_equations_use_single_block(spark):
    features = (
        "'A' AS competition_name",
        "'X' AS venue_name",
        "id AS month",
        "0 AS is_weekend",
    )
    df = spark.range(80).selectExpr(
        "if(id < 40, 0, id DIV 2) AS team", *features, f"id * id AS {TARGET}"
    )
    multi_block, single_block = (
        Ridge(df, MATCH_FEATURES, TARGET, by=["team"], block_cells=size)
        for size in (4, 100)
    )
    blocks_df = multi_block.in_blocks()[2].select("team", "block").distinct()
    assert_rows_equal(
        blocks_df.groupBy("team").count(),
        [(0, 10), *((team, 1) for team in range(20, 40))],
    )
    assert_rows_equal(multi_block.best(), collect_rows(single_block.best()), TOLERANCE)


def test_fits_one_model_per_team(spark, folder, history):
    team_by_session = {
        row["id"]: row["home_team_id"]
        for row in records(folder, f"FROM {latest('match_sessions')}")
    }
    expected = []
    for team in set(team_by_session.values()) - {None}:
        if (
            len(
                matches := [
                    row for row in history if team_by_session[row["session_id"]] == team
                ]
            )
            >= 2
        ):
            model = ReferenceRidge(matches)
            alpha, error, coefficients = model.best()
            expected += [
                (team, *term, len(matches), alpha, error)
                for term in zip(model.terms, coefficients)
            ]
    assert_rows_equal(queries.ridge_per_team(spark, folder), expected, TOLERANCE)


def test_next_season_forecast(spark, folder, history):
    train_rows = [row for row in history if row["match_date"] < date(2026, 7, 1)]
    model = ReferenceRidge(train_rows)
    coefficients = model.best()[2]
    expected = [
        (
            row["session_id"],
            row["match_date"],
            row["opponent"],
            model.encode(row) @ coefficients,
            has_unseen_level,
            row[TARGET],
        )
        for row in history
        if row not in train_rows
        for has_unseen_level in [
            any(
                all(row[column] != train_row[column] for train_row in train_rows)
                for column in CATEGORICAL_FEATURES.values()
            )
        ]
    ]
    assert_rows_equal(queries.forecast_next_season(spark, folder), expected, TOLERANCE)


def test_feature_importance(spark, folder, history):
    fits = {}
    for dropped in ("none", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES):
        factors = {
            name: column
            for name, column in CATEGORICAL_FEATURES.items()
            if name != dropped
        }
        model = ReferenceRidge(
            history, factors, [name for name in NUMERIC_FEATURES if name != dropped]
        )
        alpha, error, _ = model.best()
        fits[dropped] = alpha, error, 1 - error / model.y.var()
    expected = [
        (dropped, *fit, fits["none"][2] - fit[2]) for dropped, fit in fits.items()
    ]
    assert_rows_equal(queries.revenue_drivers(spark, folder), expected, TOLERANCE)


def test_ticket_price_model(spark, folder):
    sql = f"FROM ({FACT_BILLETTERIE_SQL}) JOIN ({MATCH_HISTORY_SQL}) USING (session_id) WHERE amount IS NOT NULL"
    model = ReferenceRidge(
        records(folder, sql),
        CATEGORICAL_FEATURES | {"category": "category_id"},
        target="amount",
        alphas=[1],
    )
    (fit,) = model.path()
    metric_rows = [
        ("n_tickets", float(len(model.y))),
        ("mae", np.abs(model.x @ fit - model.y).mean()),
    ]
    assert_rows_equal(
        queries.ticket_price_model(spark, folder),
        [*zip(model.terms, fit), *metric_rows],
        TOLERANCE,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.ridge_fit,
        queries.ridge_alpha_search,
        queries.nested_loo_predictions,
        queries.train_revenue_model,
        queries.score_scenarios,
        queries.prediction_brief,
        examples.ask_what_if,
        examples.selection_brief,
        publish_report_snapshot,
        queries.ridge_per_team,
        queries.forecast_next_season,
        queries.revenue_drivers,
        queries.ticket_price_model,
    ],
)
def test_empty_input_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def random_matches(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    samples = zip(
        rng.choices(["B", "C", None], k=count), rng.choices([1, 2, 12], k=count)
    )
    return [
        (
            name,
            rng.choice("XY"),
            month,
            rng.randint(0, 1),
            rng.gauss(900 * (name == "C") + 50 * month, 200),
        )
        for name, month in samples
    ]


SMALL_HISTORIES = {
    "one match": random_matches(1, 1),
    "two matches": [("B", "X", 1, 0, 10.0), ("C", "Y", 12, 1, 5000.0)],
    "three matches": random_matches(3, 3),
    "repeated features": random_matches(60, 4),
    "lone baseline": [("A", "X", 3, 0, 700.0), *random_matches(12, 5)],
    "two lone baselines in one match": [
        ("A", "W", 3, 0, 700.0),
        *random_matches(12, 6),
    ],
    "lone baselines in two matches": [
        ("A", "X", 3, 0, 700.0),
        ("B", "W", 4, 1, 10.0),
        *random_matches(12, 7),
    ],
    "lone baseline before null": [
        ("A", "X", 3, 0, 700.0),
        *((None, *row[1:]) for row in random_matches(8, 8)),
    ],
    "lone later level": [("Z", "Z", 3, 0, 700.0), *random_matches(12, 9)],
    "equal features": [
        ("B", "X", 12, 1, revenue) for revenue in (1.0, 20.0, 300.0, 45.5)
    ],
    "equal revenues": [(*row[:4], 1234.56) for row in random_matches(9, 10)],
    "no revenue": [(*row[:4], 0.0) for row in random_matches(9, 11)],
    "one earner": [
        ("B", "X", 1, 0, 98765.43),
        *((*row[:4], 0.0) for row in random_matches(9, 12)),
    ],
    "one outlier": [("B", "X", 1, 0, 1e9), *random_matches(20, 13)],
    "large and close together": [
        (*row[:4], 1e11 + row[4]) for row in random_matches(40, 14)
    ],
}


@pytest.mark.parametrize("matches", SMALL_HISTORIES.values(), ids=SMALL_HISTORIES)
def test_small_and_degenerate_histories(spark, matches):
    schema = "competition_name string, venue_name string, month int, is_weekend int, revenu_total double, id int"
    df = spark.createDataFrame(
        [(*match, match_id) for match_id, match in enumerate(matches)], schema
    )
    rows = [dict(zip(df.columns, match)) for match in matches]
    ridge = Ridge(df, MATCH_FEATURES, TARGET, block_cells=4)

    expected_best = [ReferenceRidge(rows).best()[:2]] if len(rows) >= 2 else []
    assert_rows_equal(
        ridge.search().filter("is_best").select("alpha", "loo_mse"), expected_best, 1e-6
    )

    folds = plain_ridge.nested_leave_one_out(rows) if len(rows) >= 3 else []
    predictions_df = held_out_predictions(ridge, df, tile_cells=4)
    assert_rows_equal(
        predictions_df.select("id", "alpha", "predicted"),
        [(i, *fold) for i, fold in enumerate(folds)],
        1e-6,
    )
