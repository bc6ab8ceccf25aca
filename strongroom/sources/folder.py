"""File operations under a root directory on local disk, HDFS or an object store.

There is deliberately no delete operation: an archive only adds files, moves them, and truncates those
that it is asked to erase.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Entry = tuple[str, int | None]

# Directories for in-progress writes and for files that would otherwise be overwritten.
STAGING_DIR = "_unfinished"
_DISPLACED_DIR = "displaced"

_OBJECT_STORE_TYPES = ("s3", "gcs")
_CHUNK_BYTES = 8 << 20

# Escape sequences for object key segments that are not valid file system names.
_SEGMENT_ESCAPES = {"": "%empty%", ".": "%dot%", "..": "%dots%"}
_SEGMENT_UNESCAPES = {escaped: segment for segment, escaped in _SEGMENT_ESCAPES.items()}

# Sentinel for a file that was listed without fetching its size.
UNKNOWN_SIZE = -1


class Folder:
    """A root directory. Paths are relative to it, are interpreted literally and cannot traverse outside it."""

    def __init__(self, location: str) -> None:
        self.is_local = location.startswith("file:") or "://" not in location
        if self.is_local:
            self._base = os.path.abspath(
                location.removeprefix("file://").removeprefix("file:")
            )
            self._store = fs.LocalFileSystem()
            self.uri = f"file://{self._base}"
        else:
            self.uri = location.rstrip("/")
            self._store, self._base = fs.FileSystem.from_uri(
                self.uri.replace("s3a://", "s3://", 1)
            )

    def exists(self, path: str) -> bool:
        return (
            self._store.get_file_info(self._resolve(path)).type != fs.FileType.NotFound
        )

    def info(self, path: str) -> fs.FileInfo:
        """Return a file's metadata, including size and modification time, or raise ``FileNotFoundError``."""
        if not (info := self._store.get_file_info(self._resolve(path))).is_file:
            raise FileNotFoundError(f"no such file: {path!r}")
        return info

    def entries(
        self, path: str = "", recursive: bool = False, measure: bool = True
    ) -> Iterator[Entry]:
        """List the path and size of each entry in a directory, if it exists. Subdirectories have size ``None``.

        On a mounted file system each size needs a separate stat call; pass ``measure=False`` to skip these.
        """
        directory = self._resolve(path) if path else self._base
        if self.is_local:
            listing = _scan_folder(directory, recursive, measure)
        else:
            selector = fs.FileSelector(
                directory, allow_not_found=True, recursive=recursive
            )
            listing = (
                (entry.path, entry.size)
                for entry in self._store.get_file_info(selector)
            )
        return (
            (
                _replace_path_segments(
                    abs_path[len(self._base) + 1 :], _SEGMENT_UNESCAPES
                ),
                size,
            )
            for abs_path, size in listing
        )

    def sha256(self, path: str) -> str:
        with self._store.open_input_file(self._resolve(path)) as source:
            return hashlib.file_digest(source, "sha256").hexdigest()

    def read(self, path: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read ``length`` bytes starting at ``offset``, or the whole file by default."""
        with self._store.open_input_file(self._resolve(path)) as source:
            return source.read_at(
                source.size() - offset if length is None else length, offset
            )

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's content in chunks."""
        with self._store.open_input_file(self._resolve(path)) as source:
            yield from iter(partial(source.read, _CHUNK_BYTES), b"")

    def write(self, path: str, content: bytes | Iterable[bytes]) -> int:
        """Atomically write a file from bytes or an iterable of chunks, and return its size."""
        staging_path, size = self.write_unfinished(content)
        if self.is_local and self._link(staging_path, path):
            os.unlink(self._resolve(staging_path).encode())
        else:
            self.move(staging_path, path)
        return size

    def write_unfinished(self, content: bytes | Iterable[bytes]) -> tuple[str, int]:
        """Write a uniquely named staging file that readers ignore, and return its path and size."""
        # Use one directory per process to avoid contention on the directory lock.
        path = f"{STAGING_DIR}/{os.getpid()}/{uuid.uuid4().hex}"
        with self._new_file(path) as sink:
            sink.writelines([content] if isinstance(content, bytes) else content)
            return path, sink.tell()

    def claim(self, path: str, content: bytes) -> bool:
        """Create a file on a mounted file system if it does not exist. Only one concurrent writer succeeds."""
        staging_path = self._resolve(self.write_unfinished(content)[0])
        try:
            os.link(staging_path, self._with_parents(path))
        except FileExistsError:
            return False
        finally:
            os.unlink(staging_path)
        return True

    def make_folder(self, path: str) -> None:
        self._store.create_dir(self._resolve(path))

    def empty(self, path: str) -> None:
        """Truncate a file to zero bytes without keeping a backup."""
        self._store.open_output_stream(self._resolve(path), compression=None).close()

    def move(self, source: str, destination: str) -> None:
        """Rename a file. Object stores do this by completing a copy and then deleting the original.

        An existing destination file with different content is preserved under ``displaced/``.
        """
        if self.exists(destination) and self.sha256(source) != self.sha256(destination):
            self.move(destination, f"{_DISPLACED_DIR}/{uuid.uuid4().hex}/{destination}")
        self._store.move(self._resolve(source), self._with_parents(destination))

    def _new_file(self, path: str) -> BinaryIO:
        if not self.is_local:
            return self._store.open_output_stream(
                self._with_parents(path), buffer_size=1 << 16
            )
        try:
            return open(self._resolve(path).encode(), "xb")
        except FileNotFoundError:
            return open(self._with_parents(path).encode(), "xb")

    def _link(self, source: str, destination: str) -> bool:
        """Try to hard-link a file to an unused path. Unlike cross-directory renames, links can run concurrently."""
        try:
            os.link(
                self._resolve(source).encode(), self._with_parents(destination).encode()
            )
        except OSError:
            return False
        return True

    def _resolve(self, path: str) -> str:
        if not path or "\0" in path:
            raise OSError(f"not a path: {path!r}")
        return f"{self._base}/{_replace_path_segments(path, _SEGMENT_ESCAPES)}"

    def _with_parents(self, path: str) -> str:
        resolved_path = self._resolve(path)
        if self._store.type_name not in _OBJECT_STORE_TYPES:
            self._store.create_dir(posixpath.dirname(resolved_path))
        return resolved_path


def _replace_path_segments(path: str, replacements: dict[str, str]) -> str:
    return "/".join(replacements.get(segment, segment) for segment in path.split("/"))


def _scan_folder(directory: str, recursive: bool, measure: bool) -> Iterator[Entry]:
    """Lazily list a mounted directory. PyArrow would load the whole listing into memory."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        directory
    ) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                yield entry.path, (
                    None
                    if entry.is_dir()
                    else entry.stat().st_size if measure else UNKNOWN_SIZE
                )
            if recursive and entry.is_dir():
                yield from _scan_folder(entry.path, recursive, measure)
