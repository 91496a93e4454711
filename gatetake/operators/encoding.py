"""Feature encoding and scoring for linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import first_per_key

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Features:
    """Model inputs: `factors` maps names to categorical columns, and `numbers` lists unscaled numeric columns.

    Each factor level is one-hot encoded as `<name>=<level>` or `<name>_null`. Levels are sorted by value with
    nulls last. The first level is the baseline, and its coefficient is fixed at zero.
    """

    factors: Mapping[str, str]
    numbers: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.factors.values(), *self.numbers]

    def _indicator_sql(self, factor: str) -> str:
        return (
            f"coalesce(concat('{factor}=', `{self.factors[factor]}`), '{factor}_null')"
        )

    def indicators(self) -> list[Column]:
        """Return one expression per factor giving the name of the row's active indicator."""
        return [F.expr(self._indicator_sql(factor)) for factor in self.factors]

    def terms(self) -> Column:
        """Encode a row as a sparse array of terms: the intercept, one indicator per factor, then numeric features."""

        def build_term_sql(
            name: str, value: str = "1", factor: str = "NULL", level: str = "NULL"
        ) -> str:
            level_number_sql = f"if(typeof({level}) = 'string', NULL, try_cast({level} AS decimal(38,10)))"
            return (
                f"struct({name} AS term, string({factor}) AS factor, string({level}) AS level,"
                f" {level_number_sql} AS level_number, double({value}) AS value)"
            )

        terms = [
            build_term_sql(f"'{INTERCEPT}'"),
            *(
                build_term_sql(
                    self._indicator_sql(name), "1", f"'{name}'", f"`{column}`"
                )
                for name, column in self.factors.items()
            ),
            *(build_term_sql(f"'{name}'", f"`{name}`") for name in self.numbers),
        ]
        return F.expr(f"array({', '.join(terms)})")


def with_level_rank(terms: pd.DataFrame) -> pd.DataFrame:
    """Add `rank` to a model's distinct terms: the level's position in its factor (baseline is 1), or 0 otherwise."""
    sorted_terms = terms.sort_values(
        ["factor", "level_number", "level", "term"], na_position="last"
    )
    return sorted_terms.assign(
        rank=(sorted_terms.groupby("factor").cumcount() + 1).fillna(0)
    )


def encode(df: DataFrame, features: Features, key: str) -> DataFrame:
    """Build a long-format design matrix for any number of levels: one row per `key` and `feature`, including zeros."""
    terms = (
        df.select(F.inline(features.terms()))
        .drop("value")
        .distinct()
        .where(F.col("term") != INTERCEPT)
    )
    level_order = [F.asc_nulls_last("level_number"), F.asc_nulls_last("level")]
    baselines = first_per_key(terms.dropna(subset="factor"), ["factor"], level_order)
    feature_names = terms.join(baselines, "term", "left_anti").selectExpr(
        "term AS feature"
    )
    value = F.try_element_at(F.map_from_arrays("terms.term", "terms.value"), "feature")
    # The cross join is intentional: the output needs every (key, feature) pair.
    dense_df = df.select(key, features.terms().alias("terms")).crossJoin(feature_names)
    return dense_df.select(key, "feature", F.zeroifnull(value).alias("value"))


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: the intercept and slopes by name, plus a table of level coefficients (zero for baselines)."""

    features: Features
    slopes: Mapping[str, float]
    levels: DataFrame

    @classmethod
    def from_terms(cls, features: Features, terms: DataFrame) -> LinearModel:
        """Build a model from a stored table of `term` and `coefficient`. An empty table gives null predictions."""
        terms = terms.select("term", "coefficient")
        return cls(
            features,
            dict(
                terms.where(F.col("term").isin(INTERCEPT, *features.numbers)).collect()
            ),
            terms,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and an `unseen_level` flag. Levels not seen in training are scored as the baseline."""
        effect_cols = [f"_effect_{factor}" for factor in self.features.factors]
        for indicator, effect_col in zip(
            self.features.indicators(), effect_cols, strict=True
        ):
            df = lookup_join(
                df.withColumn("_term", indicator),
                self.levels.toDF("_term", effect_col),
                "_term",
            )
        numeric_effects = (
            F.col(name) * self.slopes.get(name) for name in self.features.numbers
        )
        predicted = sum(
            [*map(F.zeroifnull, effect_cols), *numeric_effects],
            F.lit(self.slopes.get(INTERCEPT)).cast("double"),
        )
        scored_df = df.withColumns(
            {
                "predicted": predicted,
                "unseen_level": F.exists(F.array(*effect_cols), F.isnull),
            }
        )
        return scored_df.drop("_term", *effect_cols)
