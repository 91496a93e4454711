"""Path utilities that resolve paths as Spark does, through the cluster's Hadoop file system."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

Location = str | PathLike


def join(root: Location, *names: str) -> str:
    return "/".join([str(root).rstrip("/"), *names])


def resolve(spark: SparkSession, path: Location) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: Location) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every executor."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: Location) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: Location) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def count_children(spark: SparkSession, folder: Location, pattern: str) -> int:
    """Count a directory's immediate children that match a glob, without fetching their names from the JVM."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.isDirectory(hadoop_path):
        return 0
    return len(
        filesystem.listStatus(
            hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
    )


def children(spark: SparkSession, folder: Location) -> list[str]:
    """Return the sorted child names in a directory of tables or layers, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def get_disk_usage(spark: SparkSession, path: Location) -> tuple[int, int]:
    """Return the number of files under a path and their total size in bytes."""
    filesystem, hadoop_path = resolve(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def load_files(
    spark: SparkSession, files: Sequence[str], file_format: str, **options: str
) -> DataFrame:
    """Load one or more files like `spark.read.load`, passing the paths in one JVM call instead of one per file."""
    java_paths = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(files))
    )
    return DataFrame(
        spark.read.format(file_format).options(**options)._jreader.load(java_paths),
        spark,
    )


def read_text(spark: SparkSession, path: Location) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: Location, text: str) -> None:
    """Write a small text file, such as a commit marker or run metadata."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode(errors="replace")))
    finally:
        stream.close()
