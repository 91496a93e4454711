"""Column expressions for monetary amounts. Amounts stay decimal so that sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetake.functions.text import as_column, matches_regex
from gatetake.schemas import MONEY, MONEY_TOTAL


def comma_amount(text: Column | str) -> Column:
    """Parse an amount with a decimal comma or point to cent precision.

    Returns null if the text contains thousands separators or a currency symbol.
    """
    normalized = F.translate(F.trim(text), ",", ".")
    return F.when(
        matches_regex(normalized, r"[+-]?(?:\d+\.?\d*|\.\d+)"),
        normalized.try_cast(MONEY),
    )


def coalesce_amount(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount over a group, optionally filtered by `where`. Returns zero if there are no values."""
    return coalesce_amount(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding. Returns null if `denominator` is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Compute a group's mean amount from its exact sum, because a decimal average would be rounded."""
    return safe_divide(F.sum(amount), F.count(amount))


def fill_rate(tickets_col: str, capacity_col: str) -> Column:
    """Return tickets as an uncapped percentage of capacity, or null if capacity is null or zero."""
    return safe_divide(F.col(tickets_col) * 100, F.col(capacity_col))


def rounded_fill_rate(tickets_col: str, capacity_col: str, decimals: int) -> Column:
    """Return the fill rate rounded half to even, using decimal arithmetic so that ties are exact."""
    exact_rate = F.try_divide(
        F.col(tickets_col).cast("decimal(15,0)") * 100, capacity_col
    )
    return F.bround(exact_rate, decimals).cast(f"decimal(18,{decimals})")
