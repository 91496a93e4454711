"""Brute-force reference ridge regression that encodes and fits every fold from scratch."""

import numpy as np

ALPHAS = np.logspace(-2, 3, 30)
CATEGORICAL_FEATURES = {"competition": "competition_name", "venue": "venue_name"}
NUMERIC_FEATURES = ("month", "is_weekend")


class ReferenceRidge:
    def __init__(
        self,
        rows: list[dict],
        categorical_features=CATEGORICAL_FEATURES,
        numeric_features=NUMERIC_FEATURES,
        target="revenu_total",
        alphas=ALPHAS,
    ):
        self.numbers = numeric_features
        self.alphas = np.array(alphas)
        self.indicators = {
            f"{feature}_null" if level is None else f"{feature}={level}": (
                column,
                level,
            )
            for feature, column in categorical_features.items()
            for level in sorted(
                {row[column] for row in rows}, key=lambda level: (level is None, level)
            )[1:]
        }
        self.terms = ["intercept", *self.indicators, *numeric_features]
        self.x = np.array([self.encode(row) for row in rows])
        self.y = np.array([float(row[target]) for row in rows])
        self._penalties = self.alphas[:, None, None] * np.diag(
            [0] + [1] * (len(self.terms) - 1)
        )

    def encode(self, row: dict) -> np.ndarray:
        one_hot = [row[column] == level for column, level in self.indicators.values()]
        return np.array(
            [1, *one_hot, *(row[name] for name in self.numbers)], dtype=float
        )

    def _fit(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.linalg.solve(x.T @ x + self._penalties, x.T @ y)

    def path(self) -> np.ndarray:
        """Return the regularisation path: the coefficients for each alpha."""
        return self._fit(self.x, self.y)

    def errors(self) -> np.ndarray:
        """Return the leave-one-out MSE per alpha. Centring `y` changes only the intercept and preserves precision."""
        x, y = self.x, self.y - self.y.mean()
        return np.mean(
            [
                (self._fit(np.delete(x, i, 0), np.delete(y, i)) @ x[i] - y[i]) ** 2
                for i in range(len(y))
            ],
            0,
        )

    def best(self) -> tuple[float, float, np.ndarray]:
        """Return (alpha, MSE, coefficients) for the alpha with the lowest leave-one-out error."""
        errors = self.errors()
        best_index = np.flatnonzero(
            np.isclose(errors, errors.min(), rtol=1e-10, atol=1e-9)
        )[0]
        return self.alphas[best_index], errors[best_index], self.path()[best_index]


def nested_leave_one_out(rows: list[dict]) -> list[tuple[float, float]]:
    """Return (alpha, prediction) for each row, from a model tuned and fitted on all other rows."""
    results = []
    for index, row in enumerate(rows):
        model = ReferenceRidge(rows[:index] + rows[index + 1 :])
        alpha, _, coefficients = model.best()
        results.append((alpha, model.encode(row) @ coefficients))
    return results
