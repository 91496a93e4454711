"""Stream zip archive members in place, so that neither the archive nor a member has to fit in memory."""

import gzip
import lzma
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetake.schemas import INTEGER, TEXT
from gatetake.sources.registry import Source
from gatetake.sources.trees import FileTree, FolderTree, Opener
from gatetake.storage.folders import fingerprint

# Approximate split size for distributing an archive stored in a directory across tasks.
SPLIT_BYTES = 32 << 20

# Exceptions the standard library raises for corrupt or encrypted data and unsupported compression methods.
READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
)

_MEMBER_SCHEMA = {
    "file_path": TEXT,
    "modified_at": "timestamp_ntz",
    "share": "int",
    "source": TEXT,
    "member": TEXT,
    "file_name": TEXT,
    "size_bytes": INTEGER,
    "sha256": TEXT,
    "error": TEXT,
}


def _is_gzipped(member: str) -> bool:
    return member.lower().endswith(".gz")


@contextmanager
def open_member(archive: ZipFile, member: str) -> Iterator[BinaryIO]:
    """Open an archive member as a binary stream, also decompressing gzip if its name ends in .gz."""
    with archive.open(member) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb") if _is_gzipped(member) else stream
        )


def _inspect_member(archive: ZipFile, member: str) -> dict:
    name = posixpath.basename(member)
    metadata = {
        "member": member,
        "file_name": name.rpartition(".")[0] if _is_gzipped(member) else name,
    }
    try:
        with open_member(archive, member) as content:
            metadata["size_bytes"], metadata["sha256"] = fingerprint(content)
    except READ_ERRORS as error:
        metadata["error"] = repr(error)
    return metadata


def scan_archive_members(
    tree: FileTree, sources: Sequence[Source], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the size, hash and status of every member matching a source. Contents are read only within tasks.

    The status is `corrupt` if a member cannot be read, or `collision` if another readable member of the same archive
    has the same target file name. An archive that cannot be opened yields one `unreadable` row.
    """

    def read_split(row: dict, open_file: Opener) -> Iterator[dict]:
        split_metadata = {
            name: row[name] for name in ("file_path", "modified_at", "share")
        }
        matching_sources = [
            source
            for source, selected in zip(sources, row["selected"], strict=True)
            if selected
        ]
        try:
            with open_file() as stream, ZipFile(stream) as archive:
                files = dict.fromkeys(
                    name for name in archive.namelist() if not name.endswith("/")
                )
                for member in list(files)[row["share"] :: row["shares"]]:
                    for name in {
                        source.name
                        for source in matching_sources
                        if fnmatchcase(member, source.members)
                    }:
                        yield {
                            **split_metadata,
                            "source": name,
                            **_inspect_member(archive, member),
                        }
        except READ_ERRORS as error:
            yield {**split_metadata, "error": repr(error)}

    # In a packed tree, an archive is a single binary value that one task must read. Splitting would only duplicate it.
    n_splits = (
        F.ceil(F.col("size_bytes") / split_bytes)
        if isinstance(tree, FolderTree)
        else F.lit(1)
    )
    splits = (
        tree.find(*{source.pattern for source in sources})
        .withColumn("selected", F.array(*(source.selects() for source in sources)))
        .withColumn("shares", F.greatest(n_splits, F.lit(1)).cast("int"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    )
    file_name_window = Window.partitionBy("file_path", "source", "file_name")
    status = (
        F.when(F.isnull("member"), "unreadable")
        .when(F.isnull("sha256"), "corrupt")
        .when(F.count("sha256").over(file_name_window) > 1, "collision")
        .otherwise("ok")
    )
    return (
        tree.visit(splits, read_split, _MEMBER_SCHEMA)
        .withColumns(
            {"status": status, "first_share": F.min("share").over(file_name_window)}
        )
        .filter("member IS NOT NULL OR share = first_share")
        .drop("first_share")
    )
