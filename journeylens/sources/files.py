"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    name: str
    size: int


class FolderSize(NamedTuple):
    """The count, total size and maximum size of the data files at or below a path. Sizes are in bytes."""

    files: int
    total: int
    largest: int


class FileSystemClient:
    """Lists, renames, reads and writes small files on the file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme and resolved against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def require(self, path: str) -> None:
        """Raise if ``path`` does not exist, so that a mistyped directory is not treated as empty."""
        if not self.exists(path):
            raise FileNotFoundError(f"no such folder: {self.qualified(path)}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_scratch_folder(self, parent_dir: str, label: str) -> str:
        """Create a uniquely named directory under ``parent_dir`` that is deleted when the application exits."""
        path = f"{parent_dir.rstrip('/')}/journeylens-{label}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent_dir: str, label: str) -> Iterator[str]:
        """Yield a scratch directory and delete it when the context exits."""
        path = self.make_scratch_folder(parent_dir, label)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
            self._fs.cancelDeleteOnExit(self._path(path))

    def matching(self, pattern: str) -> list[FileInfo]:
        """List the files and directories that match a glob pattern, sorted by path."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        sizes = {status.getPath().toString(): status.getLen() for status in statuses}
        return [
            FileInfo(path, path.rpartition("/")[2], sizes[path])
            for path in sorted(sizes)
        ]

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_path, path)


def measure_folder(spark: SparkSession, path: str) -> FolderSize:
    """Compute size statistics for ``path`` from Spark's file listing (distributed if needed) without opening files."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return FolderSize(
        *files_df.selectExpr(
            "count(*)", "nvl(sum(length), 0)", "nvl(max(length), 0)"
        ).first()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="journeylens-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    parent_dir = get_shared_dir(spark)
    return FileSystemClient(spark, parent_dir).make_scratch_folder(parent_dir, label)


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Provide an empty directory on shared storage, deleted on context exit so long-running jobs don't leak it."""
    parent_dir = get_shared_dir(spark)
    return FileSystemClient(spark, parent_dir).temporary_folder(parent_dir, label)
