"""Tests for column expressions, checked against hand-computed values."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gatetake.functions import display
from gatetake.functions.dates import instant, shop_date, utc_date
from gatetake.functions.files import matches_glob
from gatetake.functions.money import comma_amount, rounded_fill_rate
from gatetake.functions.text import opponent_name
from tests.support.compare import assert_rows_equal

TIMESTAMPS_AROUND_MIDNIGHT = [
    datetime(2026, 1, 1, tzinfo=timezone(timedelta(minutes=offset)))
    + timedelta(minutes=minutes, seconds=seconds)
    for offset in (-720, -150, -1, 0, 1, 60, 345, 840)
    for minutes in range(0, 1440, 15)
    for seconds in (-0.001, 0)
]

CASES = {
    "UTC dates": (
        utc_date,
        {
            "2026-01-02T00:30:00.000+01:00": date(2026, 1, 1),
            "1969-12-31T00:30:00+01:00": date(1969, 12, 30),
            "2026-01-02 23:59:59": date(2026, 1, 2),
            "2026-01-02T00:61:00+02:00": date(2026, 1, 2),
            "2026-01-02 vers midi": date(2026, 1, 2),
            **dict.fromkeys(
                [
                    "2026-02-30T10:00:00Z",
                    "2026-1-2",
                    "2026",
                    " 2026-01-02",
                    "today",
                    "",
                    None,
                ]
            ),
            **{
                ts.isoformat(): ts.astimezone(UTC).date()
                for ts in TIMESTAMPS_AROUND_MIDNIGHT
            },
        },
    ),
    "instants": (
        instant,
        {
            "2026-03-08": datetime(2026, 3, 8),
            "2026-03-08 02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000),
            "2026-03-08T02:30:00-01:30": datetime(2026, 3, 8, 4),
            **dict.fromkeys(
                [
                    "2026-03-08T02:30",
                    "2026-03-08T24:00:00",
                    "2026-03-08\n",
                    "2026-03-08 soir",
                ]
            ),
        },
    ),
    "shop dates": (
        shop_date,
        dict.fromkeys(["04/10/2025", "04-10-2025", "2025-10-04"], date(2025, 10, 4))
        | dict.fromkeys(
            ["31/02/2026", "1/2/2026", "01/02/2026 10:00", "2026/01/17", "04/10-2025"]
        ),
    ),
    "shop amounts": (
        comma_amount,
        {"12,50": Decimal("12.50"), " -5.005 ": Decimal("-5.01"), "+7": 7}
        | dict.fromkeys(["1 234,5", "1.234,5", "5 €", "1e3", ",", "9" * 17]),
    ),
    "opponents": (
        opponent_name,
        {
            "A - B - C": "C",
            "Solo": "Solo",
            "A - Saint-Denis ": "Saint-Denis ",
            None: None,
        },
    ),
    "labels": (
        display.sentence_case,
        {"ÉCRIN DE L'ŒIL": "Écrin de l'œil", "dÔME": "dôme", "": ""},
    ),
    "euros": (
        lambda column: display.euros(F.col(column).cast("decimal(28,2)")),
        {
            "1234566.50": "1 234 566 €",
            "999.50": "1 000 €",
            "-0.50": "0 €",
            "-1234.51": "-1 235 €",
        },
    ),
    "signed euros": (
        lambda column: display.format_signed_euros(F.col(column).cast("double")),
        {"1200.5": "+1 200 €", "0": "+0 €", "-0.2": "-0 €", "-1.5": "-2 €", None: None},
    ),
    "globs": (
        lambda path: matches_glob(path, "a+b/[!x]?/*.c"),
        {
            "a+b/yz/.c": True,
            "aab/yz/1.c": False,
            "a+b/xz/1.c": False,
            "a+b/yz/1/2.c": False,
            "a+b/yz/1.c\n": False,
        },
    ),
}


@pytest.mark.parametrize(("function", "expected"), CASES.values(), ids=CASES)
def test_column_expression(spark, function, expected):
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows_equal(
        df.select("text", function("text").alias("result")), expected.items()
    )


def test_fill_rate_rounds_half_to_even(spark):
    sales_df = spark.createDataFrame(
        [(6500, 8000), (6700, 8000), (7772, 8000), (9, 8), (9, 0)],
        "n bigint, seats bigint",
    )
    expected = [
        (Decimal("81.2"),),
        (Decimal("83.8"),),
        (Decimal("97.2"),),
        (Decimal("112.5"),),
        (None,),
    ]
    assert_rows_equal(sales_df.select(rounded_fill_rate("n", "seats", 1)), expected)
