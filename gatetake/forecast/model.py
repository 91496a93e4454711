"""Train the match revenue model and persist it as Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.operators.encoding import Features, LinearModel
from gatetake.operators.frames import union_all
from gatetake.operators.ridge import Ridge
from gatetake.operators.validation import error_metrics, held_out_predictions
from gatetake.storage import paths
from gatetake.storage.layers import Layers, get_published_path
from gatetake.storage.paths import Location
from gatetake.storage.tables import find_table, write_parquet

# Opponent is deliberately excluded: most appear only once or twice a season, too few samples to learn from.
MATCH_FEATURES = Features(
    {"competition": "competition_name", "venue": "venue_name"}, ("month", "is_weekend")
)
TARGET = "revenu_total"

# Nested cross-validation holds out one match for evaluation and another to select alpha.
MIN_MATCHES = 3


def evaluate_model(ridge: Ridge, history: DataFrame) -> DataFrame:
    """Compute error metrics on held-out matches."""
    metrics = error_metrics(held_out_predictions(ridge, history), TARGET)
    return metrics.withColumnsRenamed({"n_rows": "n_matches", "mean": "mean_revenue"})


class RevenueModel:
    """The latest model saved under `root`, stored as three Parquet tables: `terms`, `metrics` and `match_history`."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = root
        self._folder = get_published_path(spark, root)

    @classmethod
    def train(cls, history: DataFrame, root: Location) -> RevenueModel:
        """Train and replace the model under `root`. Readers see the previous version until all tables are written."""
        with Layers(history.sparkSession, root).replacing() as folder:
            return cls.train_into(history, folder)

    @classmethod
    def train_into(cls, history: DataFrame, folder: Location) -> RevenueModel:
        """Write the history, nested leave-one-out metrics and a model fitted on all matches to a new folder.

        With too few matches the terms and metrics are empty, and every prediction is null.
        """
        model = cls(history.sparkSession, folder)
        model.history = write_parquet(history, paths.join(folder, "match_history"))
        ridge = Ridge(model.history, MATCH_FEATURES, TARGET)
        model.metrics = write_parquet(
            evaluate_model(ridge, model.history), paths.join(folder, "metrics")
        )
        terms = ridge.best().filter(F.col("n_rows") >= MIN_MATCHES)
        model.terms = write_parquet(
            terms.drop("n_rows", "loo_mse"), paths.join(folder, "terms")
        )
        return model

    def exists(self) -> bool:
        return bool(find_table(self.spark, self._folder, "terms"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(paths.join(self._folder, name))

    @cached_property
    def terms(self) -> DataFrame:
        """The coefficient of each term, with the selected alpha and each indicator's factor and level."""
        return self._table("terms")

    @cached_property
    def metrics(self) -> DataFrame:
        return self._table("metrics")

    @cached_property
    def history(self) -> DataFrame:
        return self._table("match_history")

    @cached_property
    def linear(self) -> LinearModel:
        return LinearModel.from_terms(MATCH_FEATURES, self.terms)

    @cached_property
    def figures(self) -> dict:
        """The single `metrics` row as a dict, empty if the model could not be trained."""
        row = self.metrics.first()
        return row.asDict() if row else {}

    def summary(self) -> DataFrame:
        """Return the coefficients, alpha and evaluation metrics as (`term`, `value`) rows."""
        metrics = self.metrics.selectExpr("mae", "r2", "double(n_matches) AS n_matches")
        return union_all(
            [
                self.terms.filter("NOT is_baseline").selectExpr(
                    "term", "coefficient AS value"
                ),
                self.terms.filter("term = 'intercept'").selectExpr(
                    "'alpha' AS term", "alpha AS value"
                ),
                metrics.unpivot([], None, "term", "value"),
            ]
        )
