"""Additional ridge analyses: per-team models, season forecasts, feature ablation and ticket prices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.forecast.model import MATCH_FEATURES, TARGET
from gatetake.operators.encoding import Features, LinearModel
from gatetake.operators.joins import lookup_join
from gatetake.operators.ridge import Ridge
from gatetake.reports.matches import build_match_features
from gatetake.storage.scratch import materialize, materialize_measured

TICKET_FEATURES = Features(
    {**MATCH_FEATURES.factors, "category": "category_id"}, MATCH_FEATURES.numbers
)


def fit_team_models(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Fit one model per home team with at least two matches, each with its own factor levels and alpha."""
    teams = schedule.selectExpr("session_id AS scheduled_id", "home_team_id")
    matches = history.join(teams, F.equal_null("session_id", "scheduled_id"))
    return (
        Ridge(matches, MATCH_FEATURES, TARGET, by=["home_team_id"])
        .best()
        .filter("NOT is_baseline")
        .selectExpr(
            "home_team_id",
            "term",
            "coefficient",
            "n_rows AS n_matches",
            "alpha",
            "loo_mse",
        )
    )


def forecast_from_date(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on matches before `cutoff_date` and predict those on or after it. Requires two or more training matches."""
    history = materialize(history, "history")
    is_training = F.col("match_date") < cutoff_date
    terms = materialize(
        Ridge(history.filter(is_training), MATCH_FEATURES, TARGET).best(), "terms"
    )
    model = LinearModel.from_terms(MATCH_FEATURES, terms)
    return model.score(history.filter(~is_training & F.lit(bool(model.slopes)))).select(
        "session_id",
        "match_date",
        "opponent",
        "predicted",
        "unseen_level",
        F.col(TARGET).alias("actual"),
    )


def compute_factor_importance(history: DataFrame) -> DataFrame:
    """Compute the decrease in leave-one-out R² when each feature is dropped.

    A feature is dropped by holding it constant, so all variants can be trained in a single grouped fit.
    """
    history, target_stats = materialize_measured(
        history, "history", F.var_pop(TARGET).alias("variance")
    )
    feature_columns = {
        **MATCH_FEATURES.factors,
        **{name: name for name in MATCH_FEATURES.numbers},
    }
    variants = history.withColumn(
        "dropped", F.explode(F.lit(["none", *feature_columns]))
    ).withColumns(
        {
            column: F.when(F.col("dropped") != name, F.col(column))
            for name, column in feature_columns.items()
        }
    )
    ridge = Ridge(
        variants.fillna(0, list(MATCH_FEATURES.numbers)),
        MATCH_FEATURES,
        TARGET,
        by=["dropped"],
    )
    loo_r2 = 1 - F.try_divide("loo_mse", F.lit(target_stats["variance"]))
    variant_metrics = (
        ridge.search()
        .filter("is_best")
        .select("dropped", "alpha", "loo_mse", loo_r2.alias("loo_r2"))
    )
    full_r2 = F.max(F.when(F.col("dropped") == "none", F.col("loo_r2")))
    return (
        variant_metrics.agg(
            F.collect_list(F.struct("*")).alias("variants"), full_r2.alias("full_r2")
        )
        .select(F.inline("variants"), "full_r2")
        .selectExpr(*variant_metrics.columns, "full_r2 - loo_r2 AS r2_loss")
    )


def fit_ticket_price_model(
    tickets: DataFrame, matches: DataFrame, alpha: float = 1.0
) -> DataFrame:
    """Regress ticket price on match features and price category. Return the coefficients, ticket count and MAE."""
    features = build_match_features(matches).select(
        "session_id", *MATCH_FEATURES.columns
    )
    training_df = lookup_join(
        tickets.dropna(subset="amount"),
        materialize(features, "matches"),
        "session_id",
        how="inner",
    )
    training_df = materialize(
        training_df.select(*TICKET_FEATURES.columns, "amount"), "prices"
    )
    terms = materialize(
        Ridge(training_df, TICKET_FEATURES, "amount", alphas=[alpha]).path(), "terms"
    )
    scored = LinearModel.from_terms(TICKET_FEATURES, terms).score(training_df)
    metrics = scored.selectExpr(
        "double(count(*)) AS n_tickets", "avg(abs(amount - predicted)) AS mae"
    )
    coefficients = terms.filter("NOT is_baseline").selectExpr(
        "term", "coefficient AS value"
    )
    return coefficients.union(metrics.dropna().unpivot([], None, "term", "value"))
