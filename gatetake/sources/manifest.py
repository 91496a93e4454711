"""The lake manifest: a log of every file processed by a load and its outcome.

It lets later jobs avoid listing the lake and reopening old archives, and it is the complete record of failures.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.operators.versions import first_per_key
from gatetake.schemas import INTEGER, TEXT
from gatetake.sources.registry import Source
from gatetake.storage import paths
from gatetake.storage.layers import LayeredTable
from gatetake.storage.paths import Location

LANDED_OUTCOMES = ("new", "changed", "unchanged")
SUPERSEDED = "superseded"
FILE_KEY_COLUMNS = ("source", "file_name")

# `file_path` and `modified_at` refer to the source archive, loose file or endpoint.
ENTRY_SCHEMA = {
    "source": TEXT,
    "file_name": TEXT,
    "file_path": TEXT,
    "modified_at": "timestamp_ntz",
    "member": TEXT,
    "size_bytes": INTEGER,
    "sha256": TEXT,
    "outcome": TEXT,
    "error": TEXT,
}

# Storage errors that may clear on retry, as opposed to errors in the archive itself.
_TRANSIENT_ERROR_PATTERN = (
    "^(OSError|FileNotFoundError|PermissionError|TimeoutError|Connection)"
)


def _source_config_fingerprint(sources: Sequence[Source]) -> str:
    """Hash the zip source configs so that archives are reprocessed when the member selection changes."""
    zip_configs = sorted(
        (source.name, source.pattern or "", source.members)
        for source in sources
        if source.type == "zip"
    )
    return sha256(repr(zip_configs).encode()).hexdigest()[:16]


def failures(entries: DataFrame) -> DataFrame:
    """Return the entries for files with a read error, write error or name collision."""
    failed = entries.filter(~F.col("outcome").isin(*LANDED_OUTCOMES, SUPERSEDED))
    return failed.selectExpr(
        "source", "file_path", "member", "outcome AS status", "error"
    )


class Manifest(LayeredTable):
    """A table with one batch of entries per load, stored in the lake's `_manifest` folder."""

    def __init__(self, spark: SparkSession, lake: Location):
        columns = {**ENTRY_SCHEMA, "declaration": TEXT, "batch": INTEGER}
        super().__init__(
            spark, paths.join(lake, "_manifest"), columns, lambda entries: entries
        )

    def record(self, entries: DataFrame, sources: Sequence[Source]) -> DataFrame:
        batch_id = self.next_batch()
        batch_entries = entries.withColumns(
            {
                "declaration": F.lit(_source_config_fingerprint(sources)),
                "batch": F.lit(batch_id),
            }
        )
        return self.add(batch_id, batch_entries).select(*ENTRY_SCHEMA)

    def held(self) -> DataFrame:
        """Return the latest successfully landed entry for each file in the lake."""
        return first_per_key(
            self.unfolded().filter(F.col("outcome").isin(*LANDED_OUTCOMES)),
            FILE_KEY_COLUMNS,
            [F.desc("batch")],
        )

    def unopened(self, archives: DataFrame, sources: Sequence[Source]) -> DataFrame:
        """Filter a listing to the archives that no load has fully processed with the current source config."""
        is_retryable = (F.col("outcome") == "unwritable") | F.coalesce(
            F.col("error").rlike(_TRANSIENT_ERROR_PATTERN), F.lit(False)
        )
        attempts = self.unfolded().filter(
            F.col("declaration") == _source_config_fingerprint(sources)
        )
        retry_flags = attempts.groupBy("file_path", "modified_at", "batch").agg(
            F.bool_or(is_retryable).alias("retry")
        )
        return archives.join(
            retry_flags.filter("NOT retry"), ["file_path", "modified_at"], "left_anti"
        )
