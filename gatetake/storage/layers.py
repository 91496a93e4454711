"""Tables with atomic appends and overwrites, stored as layer directories that become visible on commit."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.operators.skew import has_hot_key
from gatetake.operators.versions import get_latest_versions, merged
from gatetake.schemas import Columns, to_ddl
from gatetake.storage import paths
from gatetake.storage.paths import Location
from gatetake.storage.tables import IncompleteWriteError, conform_to_schema

MAX_LAYERS = 16
KEY_RANGES = 32

_MARKER = re.compile(r"(batches-(\d+)-(\d+)(?:-\w+)?)\.done")


class Layer(NamedTuple):
    """A directory containing the output of batches `first` through `last`."""

    first: int
    last: int
    path: str


class Layers:
    """The layers of numbered batches under a root. A layer that starts at batch 0 supersedes all earlier ones.

    Each write attempt creates a new directory and then a commit marker beside it, so readers see either the old or
    the new state after a failure. Nothing is ever overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: Location):
        self.spark, self.root = spark, root

    def _complete(self) -> list[Layer]:
        markers = filter(
            None, map(_MARKER.fullmatch, paths.children(self.spark, self.root))
        )
        return [
            Layer(int(marker[2]), int(marker[3]), paths.join(self.root, marker[1]))
            for marker in markers
        ]

    def _attempts(self) -> list[str]:
        names = paths.children(self.spark, self.root)
        return [
            paths.join(self.root, name)
            for name in names
            if _MARKER.fullmatch(f"{name}.done")
        ]

    def live(self, before: int | None = None) -> list[Layer]:
        """Return the widest committed layers covering all batches, or those earlier than `before`, oldest first."""
        live_layers = []
        for layer in sorted(
            self._complete(), key=lambda layer: (layer.first, -layer.last)
        ):
            if (before is None or layer.last < before) and (
                not live_layers or layer.first > live_layers[-1].last
            ):
                live_layers.append(layer)
        return live_layers

    def is_unfinished(self) -> bool:
        """Return whether writes have been attempted but none has committed."""
        return not self._complete() and bool(self._attempts())

    def folders(self) -> list[str]:
        """Return the live layer directories, or the root itself if there are no layers."""
        if self.is_unfinished():
            raise IncompleteWriteError(f"no run has been completed in {self.root}")
        return [layer.path for layer in self.live()] or [str(self.root)]

    def next_batch(self) -> int:
        return max((layer.last + 1 for layer in self._complete()), default=0)

    @contextmanager
    def _publishing(self, first_batch: int, last_batch: int) -> Iterator[str]:
        path = paths.join(
            self.root,
            f"batches-{first_batch:09d}-{last_batch:09d}-{uuid.uuid4().hex[:8]}",
        )
        yield path
        paths.write_text(self.spark, f"{path}.done", "")

    def appending(self) -> AbstractContextManager[str]:
        """Yield an output directory and commit it as an additional live layer if the block succeeds."""
        return self._publishing(self.next_batch(), self.next_batch())

    def replacing(self) -> AbstractContextManager[str]:
        """Yield an output directory and commit it as the only live layer if the block succeeds."""
        return self._publishing(0, self.next_batch())

    def superseded(self) -> list[str]:
        """List directories not needed by new readers or a rerun of the last batch. Do not call during a write."""
        retained_paths = {
            layer.path
            for layer in (*self.live(), *self.live(before=self.next_batch() - 1))
        }
        return [path for path in self._attempts() if path not in retained_paths]


def get_published_path(spark: SparkSession, root: Location) -> str:
    """Return the directory with the current tables for a root that is always fully overwritten."""
    return Layers(spark, root).folders()[-1]


class LayeredTable(Layers):
    """A merge-on-read table that combines the rows of its batches with the reduce function `fold`.

    `fold`, such as a sum or the latest version per key, must be associative: reducing its own output with more rows
    must equal reducing all rows at once. Update cost then scales with the batch, not the table, and rerunning a
    batch writes nothing. If `key` is set, each layer is sorted by it to enable data skipping in `near`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        columns: Columns,
        fold: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ):
        super().__init__(spark, root)
        self.columns = columns
        self._fold = fold
        self.key = key

    def _scan(self, layers: list[Layer]) -> DataFrame:
        if not layers:
            return conform_to_schema(self.spark.range(0).limit(0), self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            *(layer.path for layer in layers)
        )

    def _as_layer(self, df: DataFrame) -> DataFrame:
        """Reduce rows for storage, then range-partition and sort them by the key if there is one."""
        reduced_df = conform_to_schema(self._fold(df), self.columns)
        return (
            reduced_df.repartitionByRange(self.key).sortWithinPartitions(self.key)
            if self.key
            else reduced_df
        )

    def _write(self, first_batch: int, last_batch: int, df: DataFrame) -> DataFrame:
        if committed := [
            layer
            for layer in self._complete()
            if (layer.first, layer.last) == (first_batch, last_batch)
        ]:
            return self._scan(committed[:1])
        layer_df = self._as_layer(conform_to_schema(df, self.columns))
        with self._publishing(first_batch, last_batch) as path:
            layer_df.write.parquet(path)
        return self._scan([Layer(first_batch, last_batch, path)])

    def _compact(self, before: int) -> None:
        """Compact the newest layers once `MAX_LAYERS` is reached, stopping at one larger than their combined size."""
        candidates = self.live(before)
        if len(candidates) < MAX_LAYERS:
            return
        sizes = {
            layer: paths.get_disk_usage(self.spark, layer.path)[1]
            for layer in candidates
        }
        to_compact = []
        while len(candidates) > MAX_LAYERS // 2 or (
            candidates and sizes[candidates[-1]] <= sum(map(sizes.get, to_compact))
        ):
            to_compact.insert(0, candidates.pop())
        self._write(to_compact[0].first, to_compact[-1].last, self._scan(to_compact))

    def add(self, batch: int, df: DataFrame) -> DataFrame:
        """Reduce and append a batch, and return its rows as stored."""
        self._compact(before=batch)
        return self._write(batch, batch, df)

    def replace(self, batch: int, df: DataFrame) -> None:
        """Overwrite the table with `df` as of the given batch."""
        self._write(0, batch, df)

    def unfolded(self, before: int | None = None) -> DataFrame:
        """Return the stored rows without reducing across layers."""
        return self._scan(self.live(before))

    def near(
        self, keys: DataFrame, column: str, before: int | None = None
    ) -> DataFrame:
        """Return the `unfolded` rows whose `column` falls within a few ranges covering its values in `keys`.

        The range predicates are pushed down to the Parquet scan, which skips files, row groups and pages outside them.
        """
        if not self.live(before):
            return self.unfolded(before)
        key = F.col(column)
        ranges = (
            keys.select(key)
            .distinct()
            .repartitionByRange(KEY_RANGES, key)
            .groupBy(F.spark_partition_id())
        )
        bounds = ranges.agg(F.min(key), F.max(key), F.bool_or(key.isNull())).collect()
        predicates = (
            key.between(low, high) | (key.isNull() & has_null)
            for _, low, high, has_null in bounds
        )
        return self.unfolded(before).filter(reduce(or_, predicates, F.lit(False)))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch."""
        layers = self.live(before)
        return (
            conform_to_schema(self._fold(self._scan(layers)), self.columns)
            if len(layers) > 1
            else self._scan(layers)
        )


class LatestTable(LayeredTable):
    """A table of the latest version per key. Only a newer version replaces a row, and it replaces all columns."""

    def __init__(self, spark: SparkSession, root: Location, columns: Columns, key: str):
        super().__init__(
            spark, root, columns, lambda df: get_latest_versions(df, key), key
        )

    def _as_layer(self, df: DataFrame) -> DataFrame:
        """Deduplicate within range partitions, so full rows are shuffled once instead of twice.

        That shuffle includes every version, so hot keys are deduplicated before it. The entire batch is
        deduplicated first if that would remove more than half of its rows.
        """
        n_rows, n_keys = df.agg(F.count("*"), F.approx_count_distinct(self.key)).first()
        if n_rows > 2 * n_keys:
            return super()._as_layer(df)
        is_hot_key = has_hot_key(df, self.key)
        pre_reduced_df = df.filter(~is_hot_key).unionByName(
            self._fold(df.filter(is_hot_key))
        )
        return self._fold(
            pre_reduced_df.repartitionByRange(self.key)
        ).sortWithinPartitions(self.key)

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert rows as the next batch. Merging the same or older versions leaves the table unchanged.

        Return the merged table, evaluated lazily, with each key's `action`: `inserted`,
        `updated` or `kept`.
        """
        batch = self.next_batch()
        incoming = self.add(batch, df)
        return merged(self.unfolded(before=batch), incoming, self.key)
