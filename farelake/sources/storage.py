"""File operations on any storage that Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Append components to a path or URL."""
    return "/".join([root.rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path or URL."""
    return path.rstrip("/").rpartition("/")[2]


def literal(path: str) -> str:
    """Escape a path so that Spark's readers do not treat it as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Storage:
    """Metadata operations using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._open(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob pattern."""
        fs, glob_path = self._open(join(literal(folder), pattern))
        return sorted(
            status.getPath().toString() for status in fs.globStatus(glob_path) or ()
        )

    def data_files(self, folder: str) -> list[str]:
        """Recursively list the files that Spark would read, as sorted paths relative to `folder`."""
        files_df = self._spark.read.load(
            literal(folder), "binaryFile", recursiveFileLookup=True
        )
        fs, hadoop_path = self._open(folder)
        prefix = fs.makeQualified(hadoop_path).toUri().getPath()
        paths = (unquote(urlsplit(url).path) for url in files_df.inputFiles())
        return sorted(path.removeprefix(prefix).lstrip("/") for path in paths)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path.toString(), path)

    def copy(self, source: str, target: str) -> None:
        """Copy a small file, overwriting the target."""
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self._open(source), *self._open(target), False, True, self._settings
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder within one file system."""
        fs, source_path = self._open(source)
        if not fs.rename(source_path, self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def settings(self, pattern: str) -> dict[str, str]:
        """Return the Hadoop configuration entries whose keys match a regular expression."""
        return dict(self._settings.getValByRegex(pattern))

    def _open(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, storage: Storage, parent: str, prefix: str) -> None:
        self._storage = storage
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = join(parent, self.name)

    def discard(self, *subpath: str) -> None:
        """Recursively delete this run's folder, or only `subpath` within it."""
        fs, hadoop_path = self._storage._open(join(self.path, *subpath))
        fs.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
