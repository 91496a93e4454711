"""Audits of changes and inconsistencies in the match schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.dates import utc_date
from gatetake.functions.text import opponent_name, distinct_words
from gatetake.operators.containment import find_subset_pairs
from gatetake.operators.sequences import with_previous
from gatetake.operators.versions import first_per_key


def find_rescheduled_matches(session_versions: DataFrame) -> DataFrame:
    """Find match date or venue changes between exports. Date changes also affect concession revenue attribution."""
    per_export = first_per_key(
        session_versions.dropna(subset="id"), ["id", "source_file"], [F.asc("pos")]
    ).select(
        F.col("id").alias("session_id"),
        "source_file",
        utc_date("start_at").alias("date"),
        "venue_id",
    )
    return (
        with_previous(per_export, ["session_id"], ["source_file"], ["date", "venue_id"])
        .filter(F.col("previous") != F.struct("date", "venue_id"))
        .selectExpr(
            "session_id",
            "source_file",
            "previous.date AS old_date",
            "date AS new_date",
            "previous.venue_id AS old_venue_id",
            "venue_id AS new_venue_id",
        )
    )


def find_opponent_name_variants(matches: DataFrame) -> DataFrame:
    """Find opponent name pairs that may refer to the same club because one contains all the words of the other."""
    opponents = (
        matches.groupBy(opponent_name("name").alias("opponent"))
        .agg(F.count("*").alias("n_matches"))
        .withColumn("words", distinct_words("opponent"))
    )
    return (
        find_subset_pairs(opponents, "opponent", "words")
        .selectExpr("least(subset, superset) AS a", "greatest(subset, superset) AS b")
        .selectExpr(
            "a.opponent AS opponent_a",
            "b.opponent AS opponent_b",
            "a.n_matches AS n_matches_a",
            "b.n_matches AS n_matches_b",
            "size(a.words) = size(b.words) AS same_words",
        )
    )
