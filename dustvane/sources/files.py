"""File and directory utilities for local file systems, HDFS and object stores."""

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class FileStore:
    """Wrapper around the Hadoop FileSystem for ``path``, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(path).getFileSystem(hadoop_conf)

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def uri(self, path: str, ascii_only: bool = True) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.toASCIIString() if ascii_only else uri.toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches any file or directory."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's non-hidden entry names, sorted; empty if it doesn't exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file. May raise ``EOFError`` if it is only partially written."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        try:
            with closing(self._system.open(self._path(path))) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                raise EOFError(path) from error
            raise

    def remembered(self, path: str, default_factory: Callable[[], str]) -> str:
        """Read a small file, first creating it atomically from ``default_factory`` if missing."""
        if not self.exists(path):
            temp_path = f"{path}-{uuid.uuid4().hex}"
            self.write_text(temp_path, default_factory())
            self.rename(temp_path, path)
        return self.read_text(path)

    def discard_own(self, directory: str) -> None:
        """Recursively delete a directory that the caller created during this run."""
        self._system.delete(self._path(directory), True)

    def discard_own_at_exit(self, directory: str) -> None:
        """Like :meth:`discard_own`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(directory))


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
