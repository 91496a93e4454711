"""Score hypothetical matches with a saved model."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.forecast.model import RevenueModel
from gatetake.operators.joins import lookup_join
from gatetake.reports.matches import build_match_features, get_latest_match_per_opponent

_QUESTION_SCHEMA = (
    "request_id string, opponent string, competition_name string, venue_name string,"
    " match_month int, is_weekend boolean"
)


class Question(NamedTuple):
    """A what-if scenario. Unset fields come from the latest match against `opponent` (default: first by name)."""

    opponent: str | None = None
    competition: str | None = None
    venue: str | None = None
    month: int | None = None
    weekend: bool | None = None


def score_requests(requests: DataFrame, model: RevenueModel) -> DataFrame:
    """Score a batch or streaming DataFrame of what-if requests.

    Each scenario applies the request's overrides to the latest match against the opponent. Requests with status
    `unknown_opponent` or `bad_month` are retained with null result columns.
    """
    defaults = get_latest_match_per_opponent(model.history).select(
        "opponent", F.struct("*").alias("last")
    )
    status = (
        F.when(F.isnull("last"), "unknown_opponent")
        .when(~F.col("match_month").between(1, 12), "bad_month")
        .otherwise("ok")
    )
    feature_columns = {
        "competition_name": F.coalesce("competition_name", "last.competition_name"),
        "venue_name": F.coalesce("venue_name", "last.venue_name"),
        "month": F.coalesce("match_month", "last.month"),
        "is_weekend": F.coalesce(F.col("is_weekend").cast("int"), "last.is_weekend"),
    }
    predicted = F.col("predicted")
    result_columns = {
        **{name: F.col(name) for name in feature_columns},
        "predicted": predicted,
        "last_actual": F.col("last.revenu_total"),
        "delta": predicted - F.col("last.revenu_total"),
        "mae": F.lit(model.figures.get("mae")).cast("double"),
    }
    masked_columns = [
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in result_columns.items()
    ]
    scenarios = lookup_join(requests, defaults, "opponent").withColumns(
        {"status": status, **feature_columns}
    )
    return model.linear.score(scenarios).select(
        "request_id", "opponent", "status", *masked_columns
    )


def score_questions(
    questions: Mapping[str, Question], model: RevenueModel
) -> DataFrame:
    """Score named questions as requests, adding the latest match date and match count for each opponent.

    Returns no rows if the model could not be trained.
    """
    opponent_stats = model.history.groupBy("opponent").agg(
        F.max("match_date").alias("last_date"), F.count("*").alias("n_meetings")
    )
    (default_opponent,) = opponent_stats.agg(F.min("opponent")).first()
    request_rows = [
        (name, *question) for name, question in questions.items() if model.figures
    ]
    requests = model.spark.createDataFrame(request_rows, _QUESTION_SCHEMA)
    requests = requests.withColumn(
        "opponent", F.ifnull("opponent", F.lit(default_opponent))
    )
    scored = lookup_join(
        score_requests(requests, model), opponent_stats, "opponent"
    ).withColumnRenamed("request_id", "question")
    return scored.withColumns(
        {
            name: F.when(F.col("status") == "ok", F.col(name))
            for name in opponent_stats.columns[1:]
        }
    )


def score_matches(matches: DataFrame, model: RevenueModel) -> DataFrame:
    """Add each match's `predicted` revenue and the model's `mae`. Both are null for a match without a date."""
    scored = model.linear.score(build_match_features(matches))
    dated_matches = scored.select(
        *matches.columns,
        "predicted",
        F.lit(model.figures.get("mae")).cast("double").alias("mae")
    )
    return dated_matches.unionByName(
        matches.filter("match_date IS NULL"), allowMissingColumns=True
    )


def score_grid(
    competitions: DataFrame, venues: DataFrame, model: RevenueModel
) -> DataFrame:
    """Predict revenue for every combination of competition name, venue name, month and weekend flag."""
    distinct_names = [
        df.select("name").dropna().distinct() for df in (competitions, venues)
    ]
    # The cross join is intentional: the output is the full Cartesian product.
    grid = (
        distinct_names[0]
        .toDF("competition_name")
        .crossJoin(distinct_names[1].toDF("venue_name"))
    )
    grid = grid.selectExpr("*", "explode(sequence(1, 12)) AS month")
    grid = grid.selectExpr("*", "explode(array(0, 1)) AS is_weekend")
    return model.linear.score(grid).drop("unseen_level")
