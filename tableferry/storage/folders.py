"""Directories on any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache, cached_property
from urllib.parse import quote

from pyspark.sql import SparkSession

from tableferry.errors import StateError


class Folder:
    """An append-only directory: files can be read and added, but not deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, relative_path: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{relative_path}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def for_object(self, name: str) -> Folder:
        """Return the subdirectory for a schema or table."""
        return self / escape_file_name(name)

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._file_system.exists(self._hadoop_path(name))

    def names(self) -> list[str]:
        """List the directory's entry names in ascending order."""
        statuses = self._file_system.listStatus(self._hadoop_path())
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_path = self._hadoop_path(f".{uuid.uuid4().hex}")
        final_path = self._hadoop_path(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            self._file_system.delete(temp_path, False)
            raise StateError(f"{self.path}/{name} was written by another run")

    def create_child(self, name: str) -> ManagedDirectory:
        """Create a subdirectory; fail if it already exists."""
        child = ManagedDirectory(self.spark, f"{self.path}/{name}")
        if child.exists():
            raise StateError(f"{child.path} already exists")
        self._file_system.mkdirs(self._hadoop_path(name))
        return child

    def fresh_child(self, prefix: str) -> ManagedDirectory:
        """Return a uniquely named subdirectory, which is created on first write."""
        return ManagedDirectory(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def _hadoop_path(self, name: str = ""):
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return path_class(f"{self.path}/{name}")

    @cached_property
    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedDirectory(Folder):
    """A directory created by this run, and therefore the only kind the run may delete.

    Instances come from ``create_child``, ``fresh_child`` and ``own_child``. When used as a context
    manager, the directory is deleted on exit.
    """

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path(), True)

    def own_child(self, name: str) -> ManagedDirectory:
        """Return an existing subdirectory, such as a written partition, as a managed directory."""
        if name not in self.names():
            raise StateError(f"{self.path} has no entry {name}")
        return ManagedDirectory(self.spark, f"{self.path}/{name}")

    def hand_over(self, name: str, destination: ManagedDirectory) -> None:
        """Move the entry ``name`` to ``destination``, an unused path from ``fresh_child``."""
        new_path = destination._hadoop_path()
        self._file_system.mkdirs(new_path.getParent())
        if not self._file_system.rename(self._hadoop_path(name), new_path):
            raise StateError(f"cannot move {self.path}/{name} to {destination.path}")

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()


def escape_file_name(name: str) -> str:
    """Escape an object name to prevent path traversal and keep Spark from treating it as hidden."""
    escaped = quote(name, safe="").replace(".", "%2E")
    return f"%5F{escaped[1:]}" if escaped.startswith("_") else escaped


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """A new folder under ``spark.checkpoint.dir``, whose content survives the loss of executors."""
    return Folder(spark, _get_checkpoint_root(spark)).fresh_child(prefix)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StateError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    """Return a temporary directory to use as the checkpoint root in local mode."""
    temp_dir = tempfile.mkdtemp(prefix="tableferry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
