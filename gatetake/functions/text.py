"""String column expressions for keys, names and pattern matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null so that anonymous buyers are not merged into one customer."""
    return F.nullif(text, F.lit(""))


def matches_regex(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def opponent_name(match_name: Column | str) -> Column:
    """Extract the text after the last " - " in a match name, or the full name if there is no separator."""
    return F.substring_index(match_name, " - ", -1)


def distinct_words(text: Column | str) -> Column:
    """Split on spaces and return the distinct, non-empty words in lowercase."""
    return F.array_distinct(F.array_remove(F.split(F.lower(text), " "), ""))
