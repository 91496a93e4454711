"""Short French briefs of KPIs and predictions, used by a person or language model to write a summary."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.functions.display import (
    format_day_month_year,
    euros,
    month_name,
    join_sentences,
    format_percent,
    phrase,
    format_signed_euros,
)
from gatetake.functions.text import blank_to_null
from gatetake.reports.kpis import Selection


def _format_match_revenue(heading: str, prefix: str) -> Column:
    name_suffix = F.coalesce(phrase(" (", F.col(f"{prefix}_match"), ")"), F.lit(""))
    return phrase(heading, euros(f"{prefix}_revenue"), name_suffix, ".")


def with_revenue_brief(kpis: DataFrame, scope: Column) -> DataFrame:
    """Add a `brief` column to the output of `compute_kpis`. `scope` describes the matches each row covers."""
    brief = join_sentences(
        phrase("Recettes de billetterie et de buvette pour ", scope, "."),
        phrase("Nombre de matchs : ", F.col("n_matches"), "."),
        phrase(
            "Dates : du ",
            format_day_month_year("first_date"),
            " au ",
            format_day_month_year("last_date"),
            ".",
        ),
        phrase("Compétitions : ", blank_to_null("competitions"), "."),
        phrase(
            "Recette cumulée : ",
            euros("total_revenue"),
            ", soit ",
            euros("avg_revenue"),
            " par match.",
        ),
        _format_match_revenue("Plus forte recette : ", "best"),
        _format_match_revenue("Plus faible recette : ", "worst"),
        phrase("Salles remplies en moyenne à ", format_percent("avg_fill_rate"), "."),
    )
    return kpis.withColumn("brief", brief)


def with_selection_brief(
    kpis: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Add each selection's `competitions`, `start_date`, `end_date` and `brief` to `kpis_by_selection` output."""
    criteria = [
        (name, ", ".join(selection.competitions), *selection.period)
        for name, selection in selections.items()
    ]
    schema = "selection string, competitions string, start_date date, end_date date"
    joined = kpis.drop("competitions").join(
        kpis.sparkSession.createDataFrame(criteria, schema), "selection"
    )
    period = phrase(
        "la période du ",
        format_day_month_year("start_date"),
        " au ",
        format_day_month_year("end_date"),
    )
    return with_revenue_brief(joined, F.coalesce(period, F.lit("toute la saison")))


def prediction_briefs(predictions: DataFrame, n_matches: int | None) -> DataFrame:
    """Build a brief for each successfully scored what-if request. `n_matches` is the model's training set size."""
    formatted = predictions.filter(F.col("status") == "ok").withColumns(
        {
            "month_text": month_name(F.col("month")),
            "day_text": F.when(F.col("is_weekend") == 1, "week-end").otherwise(
                "semaine"
            ),
            "delta_text": format_signed_euros(F.col("delta")),
        }
    )
    brief = join_sentences(
        phrase(
            "Scénario contre ",
            F.col("opponent"),
            " (",
            F.col("month_text"),
            ", ",
            F.col("day_text"),
            ").",
        ),
        phrase("Compétition : ", F.col("competition_name"), "."),
        phrase("Salle : ", F.col("venue_name"), "."),
        phrase(
            "Recette attendue de la billetterie et de la buvette : ",
            euros("predicted"),
            ".",
        ),
        phrase("La dernière rencontre a rapporté ", euros("last_actual"), "."),
        phrase("Écart : ", F.col("delta_text"), "."),
        phrase("Le modèle se trompe en moyenne de ", euros("mae"), "."),
        phrase("Il a appris sur ", F.lit(n_matches), " matchs."),
    )
    return formatted.select(
        "request_id",
        "opponent",
        "predicted",
        "last_actual",
        "month_text",
        "day_text",
        "delta_text",
        brief.alias("brief"),
    )
