"""Format values for French-language reports. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month names in calendar order.
MONTH_NAMES = [
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
]


def euros(amount: Column | str) -> Column:
    """Format as whole euros with half-even rounding and a space as the thousands separator: 12 345 €."""
    return F.concat(
        F.translate(F.format_number(F.bround(amount), 0), ",", " "), F.lit(" €")
    )


def format_signed_euros(amount: Column) -> Column:
    """Format as whole euros with an explicit sign: +1 200 €."""
    return F.concat(F.when(amount < 0, "-").otherwise("+"), euros(F.abs(amount)))


def format_percent(rate: Column | str) -> Column:
    return F.concat(F.bround(rate).cast("bigint").cast("string"), F.lit("%"))


def format_day_month_year(date: Column | str) -> Column:
    return F.date_format(date, "dd/MM/yyyy")


def month_name(month: Column) -> Column:
    """Return the French name for months 1 to 12, or null for any other number."""
    return F.get(F.lit(MONTH_NAMES), month - 1)


def sentence_case(label: Column | str) -> Column:
    """Convert an uppercase label to sentence case, leaving the first character unchanged."""
    return F.concat(F.substring(label, 1, 1), F.lower(F.substr(label, F.lit(2))))


def phrase(*parts: Column | str) -> Column:
    """Concatenate string literals and column values. The result is null if any value is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def join_sentences(*sentences: Column) -> Column:
    """Join sentences with spaces, skipping nulls."""
    return F.concat_ws(" ", *sentences)
