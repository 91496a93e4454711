"""Exact nested leave-one-out cross-validation of a ridge model, without refitting for each row.

Let d be a row's target minus its cell mean. Holding the row out changes every leverage by an amount that
depends only on its cell, and every residual by an amount linear in d. The row's prediction error is therefore
linear in d, and the inner leave-one-out error used to select its fold's penalty is quadratic in d. The polynomial
coefficients are computed per cell and penalty, in tiles of bounded size, and then evaluated for each row.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gatetake.operators.joins import lookup_join
from gatetake.operators.ridge import (
    NUMERICAL_TOLERANCE,
    BlockPartitioning,
    NormalEquations,
    Ridge,
    RidgeSolution,
    best_index_sql,
)
from gatetake.schemas import to_ddl

TILE_CELLS = 1024

# Per cell and penalty: a row's prediction error is m0 + m1 * d, and its fold's inner error is c0 + c1 * d + c2 * d^2.
_COEFFICIENTS = ("m0", "m1", "c0", "c1", "c2")


def _group_folds_by_encoding(
    equations: NormalEquations, held_out: pd.DataFrame
) -> dict[tuple[str, ...], list[int]]:
    """Group cell indices by the levels that become baselines when one of the cell's rows is held out.

    If that row is the only one with a factor's baseline level, the second level becomes the baseline.
    """
    terms = equations.terms
    second_levels = {
        factor: term for term, factor in terms.loc[terms["rank"] == 2, "factor"].items()
    }
    singleton_baselines = terms.loc[(terms["rank"] == 1) & (terms["xx"] == 1), "factor"]
    folds = defaultdict(list)
    for index, names in enumerate(held_out["names"]):
        folds[
            tuple(
                second_levels[singleton_baselines[name]]
                for name in names
                if name in singleton_baselines
            )
        ].append(index)
    return folds


def _held_out_coefficients(
    solution: RidgeSolution, held_out: pd.DataFrame, scored: pd.DataFrame
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the `held_out` cells' polynomial coefficients per penalty, counting only errors on the `scored` cells."""
    (held_out_coords, held_out_residuals), (scored_coords, scored_residuals) = (
        solution.place(held_out),
        solution.place(scored),
    )
    n = scored["n"].to_numpy()
    scatter = scored["scatter"].to_numpy()
    # The held-out row is still included in its own cell's sums, so its contribution must be subtracted.
    is_same_cell = held_out["cell"].to_numpy()[:, None] == scored["cell"].to_numpy()
    for alpha_index, shrinkage in enumerate(solution.shrinkage):
        influence = held_out_coords * shrinkage @ scored_coords.T
        m1 = 1 / (1 - held_out_coords**2 @ shrinkage)
        m0 = m1 * held_out_residuals[alpha_index]
        residual = scored_residuals[alpha_index] + influence * m0[:, None]
        slope = influence * m1[:, None]
        weight = (
            np.where(
                is_same_cell & (n == 1),
                np.inf,
                1 - scored_coords**2 @ shrinkage - influence * slope,
            )
            ** -2
        )
        same_cell_weight = (weight * is_same_cell).sum(axis=1)
        c0 = weight @ scatter + (weight * residual**2) @ n - same_cell_weight * m0**2
        c1 = 2 * ((weight * residual * slope) @ n - same_cell_weight * m0 * m1)
        c2 = (weight * slope**2) @ n - same_cell_weight * m1**2
        yield m0, m1, c0, c1, c2


def _compute_tile_coefficients(
    cells: pd.DataFrame, entries: pd.DataFrame, alphas: Sequence[float]
) -> pd.DataFrame:
    held_out = cells[cells["is_held"]]
    scored = cells[~cells["is_held"]]
    if held_out.empty or scored.empty:
        return pd.DataFrame()
    equations, results = NormalEquations(entries), []
    for new_baselines, indices in _group_folds_by_encoding(equations, held_out).items():
        solution = equations.solve(alphas, also_zero=new_baselines)
        folds = held_out.iloc[indices]
        coefficients = np.stack(
            list(_held_out_coefficients(solution, folds, scored)), axis=-1
        ).tolist()
        results.append(
            folds[["cell", "mean"]].assign(
                **dict(zip(_COEFFICIENTS, coefficients, strict=True))
            )
        )
    return pd.concat(results)


def _cell_coefficients(ridge: Ridge, tile_cells: int) -> DataFrame:
    alphas = ridge.alphas
    blocks = BlockPartitioning(ridge.n_cells, tile_cells)
    cells = ridge.cells if ridge.n_rows >= 3 else ridge.cells.limit(0)
    held_out = cells.selectExpr(
        "*", "true AS is_held", f"{blocks.own} AS held", f"{blocks.every} AS scored"
    )
    scored = cells.selectExpr(
        "*", "false AS is_held", f"{blocks.every} AS held", f"{blocks.own} AS scored"
    )
    equations = ridge.equations.selectExpr(
        "*", f"{blocks.every} AS held", f"{blocks.every} AS scored"
    )
    tiles = (
        held_out.union(scored)
        .groupBy("held", "scored")
        .cogroup(equations.groupBy("held", "scored"))
    )
    schema = {
        "cell": "string",
        "mean": "double",
        **dict.fromkeys(_COEFFICIENTS, "array<double>"),
    }
    partials = tiles.applyInPandas(
        lambda tile, entries: _compute_tile_coefficients(tile, entries, alphas),
        to_ddl(schema),
    )
    return blocks.combine(partials, ["cell"], summed=["c0", "c1", "c2"])


def held_out_predictions(
    ridge: Ridge, df: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Add out-of-fold `alpha` and `predicted` columns to the training rows of a single model.

    Levels, baselines, penalty and fit all come from the other rows. The result is empty for fewer than three rows.
    """
    keyed_df = df.selectExpr("*", ridge.magnitude_sql).selectExpr("*", ridge.cell_sql)
    # If the terms cancel to floating-point noise, the other rows are fitted exactly, so treat the error as zero.
    error_sql = "constant + d * (c1[i] + d * c2[i])"
    errors_sql = f"transform(c0, (constant, i) -> if({error_sql} > {NUMERICAL_TOLERANCE} * constant, {error_sql}, 0))"
    predicted_sql = f"{ridge.target_sql} - m0[alpha_index] - m1[alpha_index] * d"
    return (
        lookup_join(
            keyed_df, _cell_coefficients(ridge, tile_cells), "cell", how="inner"
        )
        .selectExpr("*", f"{ridge.target_sql} - ({ridge.offset!r}D) - mean AS d")
        .selectExpr("*", f"{errors_sql} AS errors")
        .selectExpr(
            "*",
            f"{best_index_sql('errors', ridge.n_rows - 1, scale='m0[0]')} AS alpha_index",
        )
        .selectExpr(*df.columns, ridge.alpha_sql, f"{predicted_sql} AS predicted")
    )


def error_metrics(predictions: DataFrame, target: str) -> DataFrame:
    """Compute `n_rows`, `mean`, `mae`, `mae_pct` and `r2` over all predictions. Empty input returns no rows."""
    metrics_df = predictions.selectExpr(
        "count(*) AS n_rows",
        f"double(sum(`{target}`)) / count(*) AS mean",
        f"avg(abs(`{target}` - predicted)) AS mae",
        f"1 - try_divide(avg(pow(`{target}` - predicted, 2)), var_pop(`{target}`)) AS r2",
    ).where("n_rows > 0")
    return metrics_df.selectExpr(
        "n_rows", "mean", "mae", "try_divide(100 * mae, mean) AS mae_pct", "r2"
    )
