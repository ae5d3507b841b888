"""File I/O inside Spark tasks, for operations that Spark's readers and writers do not support.

Uses Arrow filesystems to access local or mounted directories, S3, GCS and HDFS. No method loads
more of a file into memory than was requested.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to the equivalent Arrow options.
_S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}
_CHUNK_BYTES = 8 * 2**20
_LINE_SEARCH_BYTES = 2**16


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the offset of the first line starting at or after `offset`, or `size` if there is none."""
    if offset == 0 or offset >= size:
        return min(offset, size)
    for start in range(offset - 1, size, _LINE_SEARCH_BYTES):
        newline_index = file.read_at(min(_LINE_SEARCH_BYTES, size - start), start).find(
            b"\n"
        )
        if newline_index >= 0:
            return start + newline_index + 1
    return size


class TaskFolder:
    """A directory at an absolute, percent-encoded URI. File names are relative to this directory."""

    def __init__(self, uri: str, s3_options: Mapping[str, str] | None = None):
        self._uri = uri.rstrip("/")
        uri = re.sub(r"^s3[an]:", "s3:", self._uri)
        if s3_options and uri.startswith("s3://"):
            self._files = fs.S3FileSystem(**s3_options)
            self._root = unquote(uri.removeprefix("s3://"))
        else:
            self._files, self._root = fs.FileSystem.from_uri(uri)

    def _path(self, name: str) -> str:
        return f"{self._root}/{name}" if name else self._root

    def spark_path(self, name: str) -> str:
        """Return a file's path as Spark's file sources report it: percent-decoded, with any empty host omitted."""
        folder = unquote(self._uri.replace(":///", ":/", 1))
        return f"{folder}/{name}" if name else folder

    def entries(self, name: str, recursive: bool) -> dict[str, fs.FileInfo]:
        """Return metadata for the file `name`, or for its contents if it is a directory, keyed by relative path."""
        file_infos = [self._files.get_file_info(self._path(name))]
        if not file_infos[0].is_file:
            selector = fs.FileSelector(
                self._path(name), allow_not_found=True, recursive=recursive
            )
            file_infos = self._files.get_file_info(selector)
        return {info.path[len(self._root) + 1 :]: info for info in file_infos}

    def is_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._files.get_file_info(self._path(name)).is_file

    def read_lines(self, name: str, start: int, end: int, size: int) -> bytes | None:
        """Read the whole lines starting in the byte range [`start`, `end`), within the file's first `size` bytes.

        Return None if the file is missing or access is denied. Other errors may be transient and are
        re-raised so that Spark retries the task.
        """
        try:
            with self._files.open_input_file(self._path(name)) as file:
                read_start, read_end = (
                    _find_line_start(file, offset, min(size, file.size()))
                    for offset in (start, end)
                )
                return file.read_at(read_end - read_start, read_start)
        except OSError as error:
            if isinstance(
                error, FileNotFoundError | PermissionError
            ) or "ACCESS_DENIED" in str(error):
                return None
            raise

    def chunks(self, name: str, size: int | None = None) -> Iterator[bytes]:
        """Yield the whole file, or exactly its first `size` bytes, in chunks of a few megabytes."""
        with self._files.open_input_file(self._path(name)) as file:
            size = file.size() if size is None else size
            if size > file.size():
                raise OSError(f"{self.spark_path(name)} has become shorter")
            for start in range(0, size, _CHUNK_BYTES):
                yield file.read_at(min(_CHUNK_BYTES, size - start), start)

    def write(self, name: str, chunks: Iterable[bytes]) -> int:
        """Write a file and return its size.

        Data goes to a temporary file that is renamed on completion, so a failed task leaves no partial target file.
        """
        parent = posixpath.dirname(self._path(name))
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        self._files.create_dir(parent)
        stream = self._files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                size = sum(map(stream.write, chunks))
            self._files.move(temp_path, self._path(name))
        except OSError:
            self._files.delete_file(temp_path)
            raise
        return size

    def extend(self, name: str, offset: int, chunks: Iterable[bytes]) -> int:
        """Write `chunks` starting at byte `offset` and return the new file size. This operation is idempotent.

        Local and mounted files are extended in place. Object stores cannot append, so there the file is rewritten.
        """
        if not isinstance(self._files, fs.LocalFileSystem):
            return self.write(name, chain(self.chunks(name, offset), chunks))
        with open(self._path(name), "r+b") as file:
            if file.seek(0, 2) < offset:
                raise OSError(f"{self.spark_path(name)} has become shorter")
            return file.seek(offset) + sum(map(file.write, chunks))

    def mark_superseded(self, name: str) -> None:
        """Rename a file with a `.superseded` suffix so that it is retained but ignored by all jobs."""
        with suppress(FileNotFoundError):
            self._files.move(
                self._path(name),
                f"{self._path(name)}.{uuid.uuid4().hex[:8]}.superseded",
            )


FolderOpener = Callable[[str], TaskFolder]


def make_folder_opener(spark: SparkSession) -> FolderOpener:
    """Return a `TaskFolder` factory for use in tasks, configured with the session's S3 endpoint and credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    s3_options = {
        option: value
        for conf_key, option in _S3_OPTIONS.items()
        if (value := hadoop_conf.get(conf_key))
    }
    return partial(TaskFolder, s3_options=s3_options)
