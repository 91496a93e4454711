"""Parse dates and timestamps from source feed strings. Invalid dates return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from gatetake.functions.text import as_column, matches_regex

# Spark's casts accept far more than ISO 8601, so input is validated against these patterns first.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"

_SECONDS_PER_DAY = 86_400

# Date formats used by the shop feed, mapped to their validation regexes.
SHOP_DATE_FORMATS = {
    "dd/MM/yyyy": r"\d\d/\d\d/" + _YEAR_PATTERN,
    "dd-MM-yyyy": r"\d\d-\d\d-" + _YEAR_PATTERN,
    "yyyy-MM-dd": _DATE_PATTERN,
}


def instant(text: Column | str) -> Column:
    """Strictly parse an ISO 8601 timestamp. A missing offset defaults to UTC and a missing time to midnight."""
    zoned_text = (
        F.when(
            matches_regex(
                text, f"{_DATE_PATTERN}{_TIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})"
            ),
            as_column(text),
        )
        .when(
            matches_regex(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(matches_regex(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return zoned_text.try_cast(TimestampType())


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or return null if invalid."""
    prefix = F.substring(text, 1, 10)
    return F.when(matches_regex(prefix, _DATE_PATTERN), prefix.try_cast(DateType()))


def utc_date(text: str) -> Column:
    """Return the UTC date of an ISO 8601 string column, falling back to the date prefix if the time is malformed."""
    # The date only changes if the offset crosses midnight, so most rows skip the expensive timestamp parse.
    may_cross_midnight = F.expr(f"""CASE substr(`{text}`, -6, 1)
            WHEN '+' THEN substr(`{text}`, 12, 5) < substr(`{text}`, -5)
            WHEN '-' THEN octet_length(`{text}`) > 10
            ELSE false END""")
    timestamp = F.when(
        may_cross_midnight
        & matches_regex(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN),
        F.col(text).try_cast(TimestampType()),
    )
    adjusted_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    )
    return F.coalesce(adjusted_date, parse_date_prefix(text))


def shop_date(text: Column | str) -> Column:
    """Parse a date that fully matches one of the shop formats, or return null if invalid."""
    return F.coalesce(
        *(
            F.when(matches_regex(text, pattern), F.try_to_date(text, fmt))
            for fmt, pattern in SHOP_DATE_FORMATS.items()
        )
    )


def detect_shop_date_format(text: Column | str) -> Column:
    """Return the shop date format whose regex matches, without checking that the date is valid."""
    return F.coalesce(
        *(
            F.when(matches_regex(text, pattern), fmt)
            for fmt, pattern in SHOP_DATE_FORMATS.items()
        )
    )


def is_weekend(date: Column | str) -> Column:
    return F.weekday(date) >= 5


def day_name(date: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(date, "EEEE")


def format_year_month(date: Column | str) -> Column:
    return F.date_format(date, "yyyy-MM")
