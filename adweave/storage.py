"""Utilities for managing folders and intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adweave.errors import SettingsError, TableStateError


class Location:
    """A file or folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._path.getParent().toString())

    @property
    def literal_path(self) -> str:
        """The path with glob characters such as `*` and `[` escaped, so Spark readers treat them literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def url_path(self) -> str:
        """The absolute, percent-encoded path, as it appears in the URLs of the files under it."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def has_entries(self) -> bool:
        """Return whether this is a non-empty folder."""
        return self.exists() and self._system.listStatusIterator(self._path).hasNext()

    def names(self, *, folders_only: bool = False) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise TableStateError(f"Could not create {self.path}.")


class WorkFolder(Location):
    """A uniquely named temporary folder owned by the running job.

    This is the only kind of location that the library deletes. When used as a context manager,
    it is deleted on exit.
    """

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent.path}/adweave-{uuid.uuid4().hex}")

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new Parquet table in this folder and read it back."""
        location = self / uuid.uuid4().hex
        df.write.parquet(location.path)
        return df.sparkSession.read.schema(df.schema).parquet(location.literal_path)

    def move_to(self, target: Location) -> None:
        """Rename this folder to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise TableStateError(f"Could not create {target.path}.")

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the folder, or only `entry` if given."""
        self._system.delete((self / entry)._path if entry else self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_folder = WorkFolder(Location(spark, Path(tempfile.gettempdir()).as_uri()))
        sc.setCheckpointDir(temp_folder.path)
        temp_folder.remove_on_exit()
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_work_folder(spark: SparkSession) -> WorkFolder:
    """Return a new work folder under the shared folder."""
    return WorkFolder(get_shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage, so the result survives executor loss.

    The result is stored as Parquet until the application exits. Unlike a checkpoint, this allows
    column pruning, predicate pushdown and join planning based on the actual size.
    """
    work_folder = create_work_folder(df.sparkSession)
    materialized_df = work_folder.keep(df)
    work_folder.remove_on_exit()
    return materialized_df
