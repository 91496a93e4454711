"""Match revenue KPIs for any selection or grouping of matches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.functions.dates import day_name, format_year_month
from gatetake.functions.money import mean, total


@dataclass(frozen=True)
class Selection:
    """Criteria for filtering matches by competition and date range.

    `competitions=None` selects all competitions; an empty list selects none. The date range is inclusive and
    applies only when both `start` and `end` are set.
    """

    competitions: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None

    @property
    def period(self) -> tuple[date, date] | tuple[None, None]:
        return (self.start, self.end) if self.start and self.end else (None, None)

    def spelled_out(self, matches: DataFrame) -> "Selection":
        """Default `competitions` to all non-null names in `matches`. If no field is set, also use their date range."""
        if self.competitions is not None:
            return self
        competition_names = F.sort_array(F.collect_set("competition_name"))
        defaults = Selection(
            *matches.agg(
                competition_names, F.min("match_date"), F.max("match_date")
            ).first()
        )
        return (
            defaults
            if self == Selection()
            else Selection(defaults.competitions, self.start, self.end)
        )

    def condition(self) -> Column:
        condition = F.lit(True)
        if self.competitions is not None:
            condition &= F.col("competition_name").isin(list(self.competitions))
        if self.start and self.end:
            condition &= F.col("match_date").between(self.start, self.end)
        return condition


def _min_revenue_match_aggs(revenue: Column, prefix: str) -> list[Column]:
    """Build aggregates for the lowest-`revenue` match. Break ties by earliest date, then lowest ID, nulls last."""
    sort_key = F.struct(
        revenue,
        F.isnull("match_date"),
        "match_date",
        F.isnull("session_id"),
        "session_id",
    )
    match = F.min_by(F.struct("session_id", "name", "revenu_total"), sort_key)
    return [
        match["session_id"].alias(f"{prefix}_session_id"),
        match["name"].alias(f"{prefix}_match"),
        match["revenu_total"].alias(f"{prefix}_revenue"),
    ]


def compute_kpis(matches: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute KPIs for each non-empty group. The average fill rate is a mean of ratios, not weighted by capacity."""
    revenue = F.col("revenu_total")
    return (
        matches.groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_matches"),
            total(revenue).alias("total_revenue"),
            mean(revenue).alias("avg_revenue"),
            F.avg("taux_remplissage").alias("avg_fill_rate"),
            F.array_join(F.sort_array(F.collect_set("competition_name")), ", ").alias(
                "competitions"
            ),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            *_min_revenue_match_aggs(-revenue, "best"),
            *_min_revenue_match_aggs(revenue, "worst"),
        )
        .filter("n_matches > 0")
    )


def kpis_by_selection(
    matches: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute KPIs for each named selection in a single pass. Selections may overlap."""
    names = F.array(
        *(F.when(selection.condition(), name) for name, selection in selections.items())
    )
    selected = matches.withColumn(
        "selection", F.explode(F.array_compact(names.cast("array<string>")))
    )
    return compute_kpis(selected, "selection")


def kpis_by_factor(matches: DataFrame) -> DataFrame:
    """Compute KPIs for each competition, venue, month and weekday in a single pass."""
    factors = {
        "competition": F.col("competition_name"),
        "venue": F.col("venue_name"),
        "month": format_year_month("match_date"),
        "weekday": day_name("match_date"),
    }
    unpivoted = matches.withColumns(factors).unpivot(
        matches.columns, list(factors), "factor", "level"
    )
    return compute_kpis(unpivoted, "factor", "level")
