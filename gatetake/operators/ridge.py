"""Ridge regression with the penalty chosen by leave-one-out cross-validation, for one model or one per group.

The fit minimises the sum of squared errors plus alpha times the sum of squared coefficients, and leaves the
intercept unpenalised. Rows are read once and aggregated into cells (groups of rows with identical features).
Spark builds each model's normal equations from its cells and cogroups them with blocks of those cells, so a
task holds one small system and a bounded number of cells. Leave-one-out errors need no refitting: a row's
error is its residual divided by one minus its leverage (the PRESS residual; Allen, 1974).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.operators.encoding import INTERCEPT, Features, with_level_rank
from gatetake.operators.joins import lookup_join
from gatetake.schemas import to_ddl
from gatetake.storage.scratch import materialize_measured

# Candidate penalties: 30 log-spaced values from 0.01 to 1000.
ALPHAS = tuple(10 ** (-2 + 5 * index / 29) for index in range(30))

# Relative tolerance for treating two results as equal.
NUMERICAL_TOLERANCE = 1e-11

BLOCK_CELLS = 20_000

_MODEL_FIELDS = {
    "terms": "array<struct<term string, factor string, level string, is_baseline boolean, coefficients array<double>>>",
    "n_rows": "bigint",
    "scale": "double",
    "errors": "array<double>",
}


@dataclass(frozen=True)
class RidgeSolution:
    """Ridge fits for several penalties. For penalty i, the system's inverse is `basis * shrinkage[i] @ basis.T`."""

    terms: pd.Index
    basis: np.ndarray
    shrinkage: np.ndarray
    coefficients: np.ndarray

    def place(self, cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Project cells onto the basis, returning their coordinates and their mean residual for each penalty."""
        values = np.stack(cells["values"])
        col_indices = self.terms.get_indexer(np.stack(cells["names"]).ravel()).reshape(
            values.shape
        )
        design_matrix = np.zeros((len(cells), len(self.terms)))
        np.put_along_axis(design_matrix, col_indices, values, axis=1)
        return (
            design_matrix @ self.basis,
            cells["mean"].to_numpy() - self.coefficients @ design_matrix.T,
        )


class NormalEquations:
    """One model's normal equations, assembled from aggregated sums into a square system over its terms."""

    def __init__(self, entries: pd.DataFrame):
        self.terms = with_level_rank(entries[entries["other"] == INTERCEPT]).set_index(
            "term"
        )
        self.n_rows = self.terms.at[INTERCEPT, "xx"]
        row_indices, col_indices = (
            self.terms.index.get_indexer(entries[column])
            for column in ("other", "term")
        )
        self._gram = np.zeros((len(self.terms), len(self.terms)))
        self._gram[row_indices, col_indices] = self._gram[col_indices, row_indices] = (
            entries["xx"]
        )

    def solve(
        self, alphas: Sequence[float], also_zero: Sequence[str] = ()
    ) -> RidgeSolution:
        """Solve for all penalties with one eigendecomposition, fixing baseline and `also_zero` coefficients at zero."""
        terms = self.terms
        is_intercept = self.terms.index == INTERCEPT
        is_free = (
            (terms["rank"].to_numpy() != 1)
            & ~is_intercept
            & ~terms.index.isin(also_zero)
        )
        means = terms["xx"].to_numpy()[is_free] / self.n_rows
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._gram[np.ix_(is_free, is_free)] - self.n_rows * np.outer(means, means)
        )

        # The first basis vector is the intercept; the others are centred and therefore independent of it.
        basis = np.zeros((len(terms), len(eigenvalues) + 1))
        basis[is_intercept] = np.append(1, -means @ eigenvectors)
        basis[is_free, 1:] = eigenvectors
        # Mask zero-variance directions, where the sums contain only floating-point noise.
        has_variance = eigenvalues > 1e-14 * eigenvalues.max(initial=1)
        shrinkage = 1 / np.array(
            [
                np.append(self.n_rows, eigenvalues * has_variance + alpha)
                for alpha in alphas
            ]
        )
        moments = terms["xy"].to_numpy() @ basis * np.append(True, has_variance)
        return RidgeSolution(
            terms.index, basis, shrinkage, (shrinkage * moments) @ basis.T
        )


class BlockPartitioning:
    """Hash partitioning of cells into blocks of at most roughly `size` cells.

    `own` is a SQL expression for a cell's block id, and `every` explodes to all block ids. The block count is
    global by default; pass `count_sql` to supply a per-group count.
    """

    def __init__(self, n_cells: int, size: int, count_sql: str | None = None):
        self.count = max(ceil(n_cells / size), 1)
        self.own = f"int(pmod(hash(cell), {count_sql or self.count}))"
        self.every = f"explode(sequence(0, int({count_sql or self.count}) - 1))"

    def combine(
        self, partials: DataFrame, keys: Sequence[str], summed: Sequence[str]
    ) -> DataFrame:
        """Merge per-block results into one row per key.

        The `summed` arrays are added element-wise. Other columns must be identical across a key's blocks.
        """
        if self.count == 1:
            return partials
        array_sum_sql = "reduce(collect_list({}), array(0D), (a, b) -> zip_with(a, b, (x, y) -> ifnull(x, 0) + y))"
        agg_templates = {
            name: array_sum_sql if name in summed else "first({})"
            for name in partials.columns
            if name not in keys
        }
        return partials.groupBy(*keys).agg(
            *(
                F.expr(sql.format(name)).alias(name)
                for name, sql in agg_templates.items()
            )
        )


def best_index_sql(errors_sql: str, n_rows: str | int, scale: str) -> str:
    """Build SQL for the index of the lowest squared error, taking the first of any ties within numerical tolerance.

    `scale` is the magnitude of the values the errors were computed from. With only two rows, each is predicted
    by the other regardless of the penalty, so all penalties tie.
    """
    threshold = f"array_min({errors_sql}) * (1 + {NUMERICAL_TOLERANCE}) + pow({scale} * {NUMERICAL_TOLERANCE}, 2)"
    return f"if({n_rows} > 2, int(array_position(transform({errors_sql}, error -> error <= {threshold}), true)) - 1, 0)"


def _fit_block(
    cells: pd.DataFrame, entries: pd.DataFrame, alphas: Sequence[float], offset: float
) -> dict:
    """Compute a model's coefficients and this block's contribution to its leave-one-out error, for every penalty."""
    equations = NormalEquations(entries)
    solution = equations.solve(alphas)
    coordinates, residuals = solution.place(cells)
    leverages = solution.shrinkage @ coordinates.T**2
    squared_errors = (
        cells["scatter"].to_numpy() + cells["n"].to_numpy() * residuals**2
    ) / (1 - leverages) ** 2
    coefficients = solution.coefficients + offset * (solution.terms == INTERCEPT)
    terms = equations.terms.assign(
        is_baseline=equations.terms["rank"] == 1, coefficients=coefficients.T.tolist()
    )
    return {
        "terms": terms.reset_index().to_dict("records"),
        "n_rows": int(equations.n_rows),
        "scale": terms.at[INTERCEPT, "xy"] / equations.n_rows,
        "errors": squared_errors.sum(axis=1) / equations.n_rows,
    }


class Ridge:
    """Ridge regression of `target`, with one model per non-null combination of the `by` columns.

    The target and numeric features must not be null. Rows are eagerly aggregated into cells. The `_sql`
    attributes are expressions that map a row to its target and cell, and an alpha index to its penalty.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        target: str,
        by: Sequence[str] = (),
        alphas: Sequence[float] = ALPHAS,
        block_cells: int = BLOCK_CELLS,
    ):
        self.features = features
        self.by = list(by)
        self.alphas = [float(alpha) for alpha in alphas]
        self.target_sql = target_sql = f"double(`{target}`)"
        self.alpha_sql = f"array({', '.join(f'{alpha!r}D' for alpha in self.alphas)})[alpha_index] AS alpha"
        # Group by order of magnitude too, so an outlier cannot cause precision loss in the sums for other rows.
        self.magnitude_sql = f"floor(log10(abs({target_sql}))) AS magnitude"
        self.cell_sql = (
            f"to_json(struct({', '.join(features.columns)}, magnitude)) AS cell"
        )

        cell_aggs = (
            "count(*) AS n",
            f"avg({target_sql}) AS mean",
            f"var_pop({target_sql}) * count(*) AS scatter",
        )
        global_aggs = (
            "count(*) AS n_cells",
            "ifnull(sum(n), 0) AS n_rows",
            "ifnull(min(mean), 0) AS offset",
        )
        grouped = df.dropna(subset=self.by).groupBy(
            *self.by, *features.columns, F.expr(self.magnitude_sql)
        )
        self._cells, metrics = materialize_measured(
            grouped.agg(*map(F.expr, cell_aggs)), "cells", *map(F.expr, global_aggs)
        )
        self.n_cells = metrics["n_cells"]
        self.n_rows = metrics["n_rows"]
        self.offset = metrics["offset"]
        self._block_cells = block_cells

    @cached_property
    def cells(self) -> DataFrame:
        """One row per `cell`, with its term `names` and `values` and the target's count, mean and centred sum of squares.

        To preserve precision, `offset` is subtracted from the means and later added back to the intercept.
        """
        return self._cells.withColumn("terms", self.features.terms()).selectExpr(
            *self.by,
            self.cell_sql,
            "terms.term AS names",
            "terms.value AS values",
            "n",
            f"mean - ({self.offset!r}D) AS mean",
            "scatter",
        )

    @cached_property
    def equations(self) -> DataFrame:
        """The upper triangle of each model's normal equations in sparse form, including baseline terms."""
        products_sql = ", ".join(
            f"struct(terms[{i}].term AS other, terms[{j}] AS entry, n * terms[{i}].value * terms[{j}].value AS xx)"
            for i, j in combinations_with_replacement(
                range(1 + len(self.features.columns)), 2
            )
        )
        return (
            self._cells.withColumn("terms", self.features.terms())
            .selectExpr("*", f"inline(array({products_sql}))")
            .groupBy(
                *self.by,
                "other",
                "entry.term",
                "entry.factor",
                "entry.level",
                "entry.level_number",
            )
            .agg(
                F.expr("sum(xx) AS xx"),
                F.expr(f"sum(xx * (mean - ({self.offset!r}D))) AS xy"),
            )
        )

    def in_blocks(self) -> tuple[BlockPartitioning, DataFrame, DataFrame]:
        """Return the partitioning, the cells with their `block`, and each model's equations replicated to its blocks."""
        cells = self.cells
        equations = self.equations
        block_size = self._block_cells
        blocks = BlockPartitioning(self.n_cells, block_size)
        if self.by and blocks.count > 1:
            block_counts = self._cells.groupBy(*self.by).agg(
                F.ceil(F.count("*") / block_size).alias("n_blocks")
            )
            cells = lookup_join(cells, block_counts, *self.by)
            equations = lookup_join(equations, block_counts, *self.by)
            blocks = BlockPartitioning(self.n_cells, block_size, "n_blocks")
        # Re-alias the columns to avoid ambiguous references, since the equations and cells share lineage.
        equations = equations.toDF(*equations.columns).withColumn(
            "block", F.expr(blocks.every)
        )
        return blocks, cells.withColumn("block", F.expr(blocks.own)), equations

    @cached_property
    def _models(self) -> DataFrame:
        by = self.by
        alphas = self.alphas
        offset = self.offset

        def fit(key: tuple, cells: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
            # Leave-one-out error is undefined for single-row models; they are filtered out wherever it is used.
            with np.errstate(divide="ignore", invalid="ignore"):
                records = (
                    []
                    if cells.empty
                    else [
                        dict(zip(by, key)) | _fit_block(cells, entries, alphas, offset)
                    ]
                )
            return pd.DataFrame(records)

        blocks, cells, equations = self.in_blocks()
        schema = {
            name: dtype for name, dtype in self._cells.dtypes if name in by
        } | _MODEL_FIELDS
        partials = (
            cells.groupBy(*by, "block")
            .cogroup(equations.groupBy(*by, "block"))
            .applyInPandas(fit, to_ddl(schema))
        )
        return blocks.combine(partials, by, summed=["errors"])

    def _with_best(self, index_col: str) -> DataFrame:
        return self._models.where("n_rows >= 2").withColumn(
            index_col, F.expr(best_index_sql("errors", "n_rows", "scale"))
        )

    def _terms(self, models: DataFrame, *extra_exprs: str) -> DataFrame:
        term_exprs = (
            "term",
            "factor",
            "level",
            "is_baseline",
            "coefficients[alpha_index] AS coefficient",
        )
        return models.selectExpr("*", "inline(terms)").selectExpr(
            *self.by, self.alpha_sql, *term_exprs, *extra_exprs
        )

    def path(self) -> DataFrame:
        """Return the regularisation path: every term's coefficient for every penalty."""
        alpha_indices_sql = (
            f"explode(sequence(0, {len(self.alphas) - 1})) AS alpha_index"
        )
        return self._terms(
            self._models.selectExpr("*", alpha_indices_sql), "alpha_index"
        )

    def search(self) -> DataFrame:
        """Return the leave-one-out mean squared error per penalty, for models with at least two rows."""
        errors = self._with_best("best").selectExpr(
            "*", "posexplode(errors) AS (alpha_index, loo_mse)"
        )
        return errors.selectExpr(
            *self.by,
            "alpha_index",
            self.alpha_sql,
            "loo_mse",
            "alpha_index = best AS is_best",
        )

    def best(self) -> DataFrame:
        """Return every term's coefficient for the penalty selected by `search`, with `loo_mse` and `n_rows`."""
        return self._terms(
            self._with_best("alpha_index"), "errors[alpha_index] AS loo_mse", "n_rows"
        )
