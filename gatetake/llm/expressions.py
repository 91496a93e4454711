"""Column expressions that process large arrays within a row in near-linear time."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending to an accumulator would take quadratic time."""

    def add_shifted(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            add_shifted,
        )

    return let(values.cast("array<bigint>"), scan)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
