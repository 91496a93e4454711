"""Byte-level access to a shared directory, for tasks that read or write raw files."""

import hashlib
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

CHUNK_BYTES = 1 << 20

# Writes go to a hidden temporary file with this suffix first, so readers never see a partial file.
TEMP_FILE_SUFFIX = ".gatetake-draft"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def fingerprint(stream: BinaryIO) -> tuple[int, str]:
    """Return a stream's size and SHA-256 hex digest, reading it in chunks."""
    digest, size = hashlib.sha256(), 0
    while chunk := stream.read(CHUNK_BYTES):
        digest.update(chunk)
        size += len(chunk)
    return size, digest.hexdigest()


class Folder:
    """The files under a fully qualified root (see `paths.qualify`), addressed by relative path."""

    def __init__(self, root: str):
        self.root = root

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"([\w+.-]+):(?://([^/]*))?(.*)", self.root, re.DOTALL
        ).groups("")
        return fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
        )

    @property
    def _filesystem(self) -> fs.FileSystem:
        return self._connection[0]

    def _path(self, name: str) -> str:
        return posixpath.join(self._connection[1], name)

    def entries(self, name: str = "") -> Iterator[tuple[str, fs.FileInfo]]:
        """List a subdirectory's immediate children by path relative to the root. A missing directory yields nothing.

        Local listings are streamed. On other file systems, PyArrow can only fetch the full listing at once.
        """
        directory = self._path(name)
        filesystem = self._filesystem
        if filesystem.type_name == "local" and os.path.isdir(directory):
            infos = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(directory)
            )
        else:
            infos = filesystem.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            )
        return ((info.path.removeprefix(self._path("")), info) for info in infos)

    def size(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if it does not exist."""
        return self._filesystem.get_file_info(self._path(name)).size

    def open(self, name: str) -> BinaryIO:
        """Open a seekable stream over a file's raw bytes."""
        return self._filesystem.open_input_file(self._path(name))

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Yield an output stream, then atomically create or replace the file on success. Safe to retry."""
        target_path = self._path(name)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
        self._filesystem.create_dir(parent_dir)
        stream = self._filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            self._filesystem.move(temp_path, target_path)
        except Exception:
            self._filesystem.delete_file(temp_path)
            raise

    def put(self, name: str, content: BinaryIO) -> None:
        """Create or replace a file with the contents of a stream."""
        with self.create(name) as stream:
            shutil.copyfileobj(content, stream, CHUNK_BYTES)
