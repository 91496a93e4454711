"""Revenue model training, evaluation and scoring queries over staging tables or a built warehouse.

If `model_dir` is given, the model is loaded from there. Otherwise it is loaded from `data_dir` if that is a
published report snapshot. If neither applies, a new model is trained and saved first.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake import schemas
from gatetake.forecast import scenarios, studies
from gatetake.forecast.model import MATCH_FEATURES, TARGET, RevenueModel, evaluate_model
from gatetake.forecast.scenarios import Question
from gatetake.operators.encoding import encode
from gatetake.operators.frames import union_with_label
from gatetake.operators.ridge import Ridge
from gatetake.operators.validation import held_out_predictions
from gatetake.reports.briefs import prediction_briefs
from gatetake.reports.matches import build_match_features
from gatetake.reports.queries import match_history, revenue_brief
from gatetake.reports.summaries import (
    ChatEndpoint,
    with_recorded_summaries,
    with_summaries,
)
from gatetake.staging.reader import Staging
from gatetake.storage.scratch import materialize, scratch_path
from gatetake.storage.tables import find_table, read_table
from gatetake.warehouse.star import DerivedStar, open_star


def _load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> RevenueModel:
    saved_model = RevenueModel(spark, model_dir or data_dir)
    if model_dir or saved_model.exists():
        return saved_model
    return RevenueModel.train(
        match_history(spark, data_dir), scratch_path(spark, "model")
    )


def _score_requests(
    spark: SparkSession, data_dir: str, model: RevenueModel, requests: str | None
) -> DataFrame:
    if requests:
        requests_df = spark.read.schema(
            schemas.to_ddl(schemas.SCENARIO_REQUESTS)
        ).parquet(requests)
    else:
        requests_df = read_table(
            spark, data_dir, "scenario_requests", columns=schemas.SCENARIO_REQUESTS
        )
    return scenarios.score_requests(requests_df, model)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the features of each dated match: competition and venue indicators, month and weekend flag."""
    return encode(
        build_match_features(open_star(spark, data_dir).dim_matchs),
        MATCH_FEATURES,
        "session_id",
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularization path: the coefficients at each candidate alpha."""
    ridge_path = Ridge(match_history(spark, data_dir), MATCH_FEATURES, TARGET).path()
    return ridge_path.filter("NOT is_baseline").select(
        "alpha_index", "alpha", "term", "coefficient"
    )


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out error for each candidate alpha and flag the best one."""
    return Ridge(match_history(spark, data_dir), MATCH_FEATURES, TARGET).search()


def nested_loo_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each match's revenue with that match held out from encoding, alpha selection and fitting."""
    history = materialize(match_history(spark, data_dir), "history")
    predictions = held_out_predictions(Ridge(history, MATCH_FEATURES, TARGET), history)
    return predictions.select(
        "session_id", F.col(TARGET).alias("actual"), "alpha", "predicted"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error and R² of the nested leave-one-out predictions."""
    history = materialize(match_history(spark, data_dir), "history")
    return evaluate_model(Ridge(history, MATCH_FEATURES, TARGET), history)


def train_revenue_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Evaluate, fit and save the model, then return its summary."""
    return RevenueModel.train(
        match_history(spark, data_dir), out or scratch_path(spark, "model")
    ).summary()


def model_store(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved terms with their factors, levels and baselines, sufficient for scoring in another tool."""
    return _load_or_train_model(spark, data_dir, model_dir).terms


def score_scenarios(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict revenue for every staged competition and venue, by month and weekend flag."""
    staging = Staging(spark, data_dir)
    model = _load_or_train_model(spark, data_dir, model_dir)
    return scenarios.score_grid(
        staging.latest(schemas.COMPETITIONS), staging.latest(schemas.VENUES), model
    )


def what_if(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Score the `requests` table (default: `scenario_requests`), with the model's MAE as the error margin."""
    return _score_requests(
        spark, data_dir, _load_or_train_model(spark, data_dir, model_dir), requests
    )


def ask_what_if(
    spark: SparkSession,
    data_dir: str,
    questions: Mapping[str, Question] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score named what-if questions without a requests table. The model is trained at most once."""
    return scenarios.score_questions(
        questions or {"default": Question()},
        _load_or_train_model(spark, data_dir, model_dir),
    )


def prediction_brief(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Build a text brief for each successfully scored what-if request."""
    model = _load_or_train_model(spark, data_dir, model_dir)
    return prediction_briefs(
        _score_requests(spark, data_dir, model, requests),
        model.figures.get("n_matches"),
    )


def narrative_summaries(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Add an LLM summary to each monthly brief, and to each what-if brief if there are requests.

    The LLM is set in the session config, and its responses are cached in `out` for later runs. If none is
    configured, the recorded responses in `model_replies` are used, provided that table exists in `data_dir`.
    """
    briefs = {
        "revenue": revenue_brief(spark, data_dir).selectExpr(
            "period AS subject", "brief"
        )
    }
    if requests or find_table(spark, data_dir, "scenario_requests"):
        predictions = prediction_brief(spark, data_dir, model_dir, requests)
        briefs["prediction"] = predictions.selectExpr(
            "string(request_id) AS subject", "brief"
        )
    endpoint = ChatEndpoint.configured(spark)
    if endpoint is None and find_table(spark, data_dir, "model_replies"):
        replies = read_table(
            spark, data_dir, "model_replies", columns=schemas.MODEL_REPLIES
        )
        return with_recorded_summaries(union_with_label(briefs, "kind"), replies)
    return with_summaries(
        union_with_label(briefs, "kind"),
        endpoint,
        out or scratch_path(spark, "summaries"),
    )


def ridge_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each home team in the staged sessions."""
    return studies.fit_team_models(
        match_history(spark, data_dir), DerivedStar(Staging(spark, data_dir)).schedule
    )


def forecast_next_season(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 7, 1)
) -> DataFrame:
    """Return predicted and actual revenue for the new season, training on matches before `first_day`."""
    return studies.forecast_from_date(match_history(spark, data_dir), first_day)


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance as the loss in predictive power when each feature is dropped."""
    return studies.compute_factor_importance(match_history(spark, data_dir))


def ticket_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model of ticket price on the match features and price category."""
    star = open_star(spark, data_dir)
    return studies.fit_ticket_price_model(star.live_tickets, star.dim_matchs)
