"""Synthetic document generators and pure Python reference implementations for the operator tests."""

import random
import re
from collections.abc import Iterable
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "result",
    "node",
    "line",
    "size",
    "key",
    "copy",
    "doc_key",
    "text_key",
    "spans",
    "host",
    "vector",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(
    spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns whose names collide with operator columns."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    extra_columns["meta.tags"] = F.create_map(F.lit("a"), F.array(F.lit(1)))
    return (
        spark.createDataFrame(list(rows), schema).coalesce(3).withColumns(extra_columns)
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert sorted_rows(result_df.select(*CONFLICTING_COLUMN_NAMES).distinct()) == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    ]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def meets_jaccard_threshold(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def groups(n_rows: int, has_edge) -> tuple[list[set[int]], list[int]]:
    """Return the connected component and degree of each row by comparing all pairs."""
    components = [{row} for row in range(n_rows)]
    degrees = [0] * n_rows
    for a, b in combinations(range(n_rows), 2):
        if has_edge(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    return components, degrees


def smallest_id(rows: list[tuple], members: set[int]) -> int | None:
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )
