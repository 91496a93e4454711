"""Raw file trees, backed by either a folder on shared storage or a table with one file per row."""

from __future__ import annotations

import io
import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil
from operator import or_
from typing import BinaryIO

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.functions.files import content_sha256, decode_utf8_lossy, matches_glob
from gatetake.operators.frames import map_rows, repartition_if_small, union_all
from gatetake.schemas import FLAG, INTEGER, SOURCE_FILES, TEXT, Columns
from gatetake.storage import paths
from gatetake.storage.folders import Folder, fingerprint
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize, materialize_measured
from gatetake.storage.tables import conform_to_schema, find_table, read_table

Opener = Callable[[], BinaryIO]
Visitor = Callable[[dict, Opener], Iterator[dict]]
Parse = Callable[[DataFrame], DataFrame]

# Spark builds a scan's file index in a single process, so folders are scanned in batches of about this many files.
SCAN_FILES = 200_000

# Broadcast lists of requested files up to this size to avoid shuffling packed file contents.
BROADCAST_BYTES = 128 << 20

# Files above this size are too large for a single task.
SPLIT_BYTES = 64 << 20

# Estimated cost of opening a file, in bytes read. Spark's default of 4 MB limits a task to 32 files.
OPEN_BYTES = 64 << 10

# Target cost per task, in bytes, for files read through Python.
TASK_BYTES = 16 << 20

_FILE = {"file_path": TEXT, "modified_at": "timestamp_ntz", "size_bytes": INTEGER}

# A file's `version` changes when its content does.
LISTING = {**_FILE, "version": TEXT}

# Paths that Spark's file sources treat as hidden files, incomplete copies, URIs or globs.
_SKIPPED_BY_SPARK = r"(^|/)[._]|\._COPYING_$|[:\\*?\[\]{}]"


def _glob_base_dir(pattern: str) -> str:
    """Return the deepest directory containing all possible matches of a pattern, with its trailing slash."""
    return re.match(r"([^*?\[]*/)?", pattern)[0]


def _matches_any(patterns: tuple[str, ...]) -> Column:
    # A prefix filter can be pushed down to skip Parquet row groups; a regex filter cannot.
    prefix = posixpath.commonprefix([_glob_base_dir(pattern) for pattern in patterns])
    predicates = (matches_glob("file_path", pattern) for pattern in patterns)
    return F.col("file_path").startswith(prefix) & reduce(or_, predicates, F.lit(False))


def _identity(files: DataFrame) -> DataFrame:
    return files


def _split_lines(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path",
        F.explode(F.split(decode_utf8_lossy("content"), "\n")).alias("line"),
    )


def _scan_file_list(
    spark: SparkSession,
    files: list[str],
    file_format: str,
    *columns: Column,
    **options: str,
) -> DataFrame:
    """Scan a list of files and select `columns`, partitioning by data size rather than file count.

    These settings are session-scoped, so the scan uses a separate session. The caller's session is not modified,
    and anything configured there also applies to the scan.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": OPEN_BYTES,
        # By default, Spark launches one task per file just to get its size and keeps that cached after the scan.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.hive.filesourcePartitionFileCacheSize": 0,
    }
    scan_session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    df = paths.load_files(scan_session, files, file_format, **options).select(*columns)
    # A union inherits the session of its left side, which binds the result to the caller's session.
    return conform_to_schema(spark.range(0).limit(0), dict(df.dtypes)).union(df)


class FileTree(ABC):
    """Files addressed by glob patterns over their relative paths. Includes empty and hidden files."""

    spark: SparkSession

    @abstractmethod
    def listing(self, *patterns: str) -> DataFrame:
        """Return a `LISTING` snapshot of matching files without reading them. Later arrivals do not change it."""

    @abstractmethod
    def only(self, listing: DataFrame) -> FileTree:
        """Return a tree restricted to the given subset of this tree's `listing`."""

    @abstractmethod
    def find(self, *patterns: str) -> DataFrame:
        """Return the matching files, with at least `file_path`, `modified_at` and `size_bytes`."""

    @abstractmethod
    def locate(self, df: DataFrame) -> DataFrame:
        """Prepare rows for another `visit`. Their `file_path` must come from an earlier `find`."""

    @abstractmethod
    def visit(self, files: DataFrame, visitor: Visitor, columns: Columns) -> DataFrame:
        """Call `visitor(row, open_file)` on executors for rows derived from `find`. Opening may raise `OSError`."""

    @abstractmethod
    def read(self, pattern: str, parse: Parse = _identity) -> DataFrame:
        """Apply `parse` to the `file_path` and `content` of matching files. `content` is null if unreadable."""

    @abstractmethod
    def fingerprints(self, *patterns: str) -> DataFrame:
        """Return the `find` result with a `sha256` column. The hash and size are null for unreadable files."""

    @abstractmethod
    def unreadable(self, pattern: str) -> DataFrame:
        """Return the `file_path` of each matching file that cannot be opened."""

    def splittable(self, pattern: str) -> DataFrame | None:
        """Return the `listing` of matching files to split by line across tasks, or None if there are none."""
        return None

    def lines(self, pattern: str) -> DataFrame:
        """Return each non-empty `line` of the matching UTF-8 files, split on LF or CRLF."""
        return self.lines_by_file(pattern).select("line")

    def lines_by_file(self, pattern: str) -> DataFrame:
        """Return the same rows as `lines`, each with its `file_path`."""
        line = F.when(
            F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)
        ).otherwise(F.col("line"))
        return self._raw_lines(pattern).withColumn("line", line).filter("line <> ''")

    def _raw_lines(self, pattern: str) -> DataFrame:
        return self.read(pattern, _split_lines)


class PackedTree(FileTree):
    """Files stored as table rows to avoid the small files problem."""

    def __init__(self, files: DataFrame):
        self.spark = files.sparkSession
        self._files = files

    @classmethod
    def open(cls, spark: SparkSession, data_dir: Location) -> PackedTree:
        """Open the `source_files` table of a data folder."""
        return cls(read_table(spark, data_dir, "source_files", columns=SOURCE_FILES))

    def under(self, folder: str) -> PackedTree:
        """Return the subtree rooted at `folder`."""
        path = F.col("file_path")
        subtree_files = self._files.filter(path.startswith(folder + "/"))
        return PackedTree(
            subtree_files.withColumn(
                "file_path", F.substr(path, F.lit(len(folder) + 2))
            )
        )

    def listing(self, *patterns: str) -> DataFrame:
        return conform_to_schema(
            self._files.filter(_matches_any(patterns)).withColumn(
                "version", F.col("modified_at")
            ),
            LISTING,
        )

    def _joined(self, df: DataFrame) -> DataFrame:
        n_bytes = F.expr("sum(octet_length(to_json(struct(*)))) AS n_bytes")
        min_path = F.min("file_path").alias("low")
        max_path = F.max("file_path").alias("high")
        requested, metrics = materialize_measured(
            df, "wanted-files", n_bytes, min_path, max_path
        )
        files = self._files.filter(
            F.col("file_path").between(metrics["low"], metrics["high"])
        )
        return files.join(
            (
                F.broadcast(requested)
                if (metrics["n_bytes"] or 0) <= BROADCAST_BYTES
                else requested
            ),
            "file_path",
        )

    def only(self, listing: DataFrame) -> PackedTree:
        return PackedTree(self._joined(listing.select("file_path")))

    def find(self, *patterns: str) -> DataFrame:
        files = repartition_if_small(self._files.filter(_matches_any(patterns)))
        return files.withColumn("size_bytes", F.octet_length("content").cast(INTEGER))

    def locate(self, df: DataFrame) -> DataFrame:
        return repartition_if_small(self._joined(df))

    def visit(self, files: DataFrame, visitor: Visitor, columns: Columns) -> DataFrame:
        def open_content(content: bytes | None) -> BinaryIO:
            if content is None:
                raise OSError("no content")
            return io.BytesIO(content)

        return map_rows(
            files,
            lambda row: visitor(row, partial(open_content, row.pop("content"))),
            columns,
        )

    def read(self, pattern: str, parse: Parse = _identity) -> DataFrame:
        return parse(self.find(pattern))

    def fingerprints(self, *patterns: str) -> DataFrame:
        return self.find(*patterns).withColumn("sha256", content_sha256("content"))

    def unreadable(self, pattern: str) -> DataFrame:
        return self._files.filter(
            F.isnull("content") & _matches_any((pattern,))
        ).select("file_path")


class FolderTree(FileTree):
    """A folder accessible to all executors. Uses the given `listing`, or lists the files on the executors.

    Contents are read with Spark's native file sources, falling back to Python for files they would skip or fail on.
    """

    def __init__(
        self, spark: SparkSession, root: Location, listing: DataFrame | None = None
    ):
        self.spark = spark
        self._folder = Folder(paths.qualify(spark, root))
        self._listings = (
            {} if listing is None else {"": conform_to_schema(listing, LISTING)}
        )
        self._probes: dict[str, tuple[DataFrame, dict]] = {}

    def _dealt(self, names: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Repartition file paths for parallelism, since each row is small but expensive to process.

        Hash partitioning keeps each path in the same partition even if a lost listing is recomputed with new files.
        """
        partition_columns = (
            name for name, dtype in names.dtypes if not dtype.startswith("array")
        )
        n_shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return names.repartition(
            n_partitions
            or max(n_shuffle_partitions, self.spark.sparkContext.defaultParallelism),
            *partition_columns,
        )

    def _list(self, prefix: str) -> DataFrame:
        folder = self._folder
        columns = {**_FILE, "is_file": FLAG}

        def list_entries(directory: str) -> Iterator[dict]:
            for path, info in folder.entries(directory):
                if info.type in (FileType.File, FileType.Directory):
                    yield dict(
                        zip(
                            columns,
                            (path, info.mtime, info.size, info.is_file),
                            strict=True,
                        )
                    )

        def walk_files(entry: dict) -> Iterator[dict]:
            if entry["is_file"]:
                yield entry
            else:
                for child in list_entries(entry["file_path"]):
                    yield from walk_files(child)

        entries = map_rows(
            self.spark.range(0, 1, numPartitions=1),
            lambda _: list_entries(prefix.rstrip("/")),
            columns,
        )
        files = map_rows(self._dealt(entries), walk_files, columns)
        version = F.concat_ws(" ", "modified_at", "size_bytes")
        return materialize(files.select(*_FILE, version.alias("version")), "listing")

    def listing(self, *patterns: str) -> DataFrame:
        prefixes = set()
        for folder in sorted(map(_glob_base_dir, patterns)):
            prefix = next(
                (prefix for prefix in self._listings if folder.startswith(prefix)),
                folder,
            )
            if prefix not in self._listings:
                self._listings[prefix] = self._list(prefix)
            prefixes.add(prefix)
        root_prefixes = [
            prefix
            for prefix in prefixes
            if not any(prefix.startswith(other) for other in prefixes - {prefix})
        ]
        parts = [self._listings[prefix] for prefix in root_prefixes] or [
            conform_to_schema(self.spark.range(0), LISTING)
        ]
        return union_all(parts).filter(_matches_any(patterns))

    def only(self, listing: DataFrame) -> FolderTree:
        return FolderTree(self.spark, self._folder.root, listing)

    def find(self, *patterns: str) -> DataFrame:
        return self.listing(*patterns).drop("version")

    def locate(self, df: DataFrame) -> DataFrame:
        return df

    def visit(
        self,
        files: DataFrame,
        visitor: Visitor,
        columns: Columns,
        n_partitions: int | None = None,
    ) -> DataFrame:
        folder = self._folder
        repartitioned = self._dealt(files, n_partitions)
        return map_rows(
            repartitioned,
            lambda row: visitor(row, partial(folder.open, row["file_path"])),
            columns,
        )

    def _inspect(
        self,
        files: DataFrame,
        extract_values: Callable[[BinaryIO], tuple],
        columns: Columns,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Open each file and add the `columns` returned by `extract_values`, or nulls on an I/O error."""

        def visitor(file: dict, open_file: Opener) -> Iterator[dict]:
            try:
                with open_file() as stream:
                    values = dict(zip(columns, extract_values(stream), strict=True))
            except OSError:
                values = dict.fromkeys(columns)
            yield {**file, **values}

        return self.visit(files, visitor, {**_FILE, **columns}, n_partitions)

    def _probed(self, pattern: str) -> tuple[DataFrame, dict]:
        """Return matching files with `opens`, `is_ordinary` and `is_splittable` flags, plus metrics per category."""
        if pattern not in self._probes:
            # No content is read or buffered here, so one task per core is enough for any number of files.
            n_cores = self.spark.sparkContext.defaultParallelism
            files = self._inspect(
                self.find(pattern), lambda _: (True,), {"opens": FLAG}, n_cores
            )
            is_skipped = (F.col("size_bytes") == 0) | F.col("file_path").rlike(
                _SKIPPED_BY_SPARK
            )
            is_spark_readable = F.isnotnull("opens") & ~is_skipped
            is_splittable = is_spark_readable & (F.col("size_bytes") > SPLIT_BYTES)
            probed = files.withColumns(
                {"is_ordinary": is_spark_readable, "is_splittable": is_splittable}
            )
            count_conditions = {
                "n_ordinary": "is_ordinary",
                "n_awkward": "NOT is_ordinary",
                "n_splittable": "is_splittable",
            }
            counts = (
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
            fallback_bytes = F.expr(
                "zeroifnull(sum(if(is_ordinary, 0, size_bytes))) AS awkward_bytes"
            )
            self._probes[pattern] = materialize_measured(
                probed, "probed", *counts, fallback_bytes
            )
        return self._probes[pattern]

    def _scan(
        self, pattern: str, scan: Callable[[list[str]], DataFrame], parse: Parse
    ) -> DataFrame:
        """Apply `scan` to the paths Spark can read and `parse` to the other files' contents, then union the results."""
        files, metrics = self._probed(pattern)
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._folder.root)
        n_scans = ceil(metrics["n_ordinary"] / SCAN_FILES)
        parts = []
        for scan_index in range(n_scans):
            batch_files = files.filter(
                f"is_ordinary AND pmod(hash(file_path), {n_scans}) = {scan_index}"
            ).select("file_path")
            if batch := [
                paths.join(escaped_root, path)
                for path in batch_files.toArrow()["file_path"].to_pylist()
            ]:
                parts.append(
                    scan(batch) if n_scans == 1 else materialize(scan(batch), "scanned")
                )
        if metrics["n_awkward"] or not parts:
            fallback_files = files.filter("NOT is_ordinary")
            cost_bytes = metrics["awkward_bytes"] + metrics["n_awkward"] * OPEN_BYTES
            n_partitions = ceil(cost_bytes / TASK_BYTES) or 1
            contents = self._inspect(
                fallback_files,
                lambda file: (file.read(),),
                {"content": "binary"},
                n_partitions,
            )
            parts.append(parse(contents.select("file_path", "content")))
        return union_all(parts)

    def _relative(self, path: Column | str) -> Column:
        return F.substr(path, F.lit(len(paths.join(self._folder.root, "")) + 1)).alias(
            "file_path"
        )

    def read(self, pattern: str, parse: Parse = _identity) -> DataFrame:
        def scan(files: list[str]) -> DataFrame:
            return parse(
                _scan_file_list(
                    self.spark,
                    files,
                    "binaryFile",
                    self._relative("path"),
                    F.col("content"),
                )
            )

        return self._scan(pattern, scan, parse)

    def splittable(self, pattern: str) -> DataFrame | None:
        files, metrics = self._probed(pattern)
        if not metrics["n_splittable"]:
            return None
        return self.listing(pattern).join(
            files.filter("is_splittable"), "file_path", "left_semi"
        )

    def _raw_lines(self, pattern: str) -> DataFrame:
        def scan(files: list[str]) -> DataFrame:
            # The scan reports paths as URIs with literal plus signs. Escape them so they are not decoded as spaces.
            path = self._relative(
                F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
            )
            return _scan_file_list(
                self.spark,
                files,
                "text",
                path,
                decode_utf8_lossy("value").alias("line"),
                lineSep="\n",
            )

        return self._scan(pattern, scan, _split_lines)

    def fingerprints(self, *patterns: str) -> DataFrame:
        return self._inspect(
            self.find(*patterns), fingerprint, {"size_bytes": INTEGER, "sha256": TEXT}
        )

    def unreadable(self, pattern: str) -> DataFrame:
        return self._probed(pattern)[0].filter("opens IS NULL").select("file_path")


def packed_lake(spark: SparkSession, data_dir: Location) -> PackedTree:
    """Open the `lake` subtree of a data folder's `source_files` table."""
    return PackedTree.open(spark, data_dir).under("lake")


def open_tree(spark: SparkSession, folder: Location) -> FileTree:
    """Open a folder as a `PackedTree` if it has a `source_files` table, otherwise as a `FolderTree`."""
    return (
        PackedTree.open(spark, folder)
        if find_table(spark, folder, "source_files")
        else FolderTree(spark, folder)
    )
