"""Shared storage and scratch folders that are accessible from every node in the cluster."""

from __future__ import annotations

import atexit
import json
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI_SCHEME_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(/.*)", re.DOTALL)

# Per-session stack of previous shuffle cleanup settings, with one entry for each thread that enabled cleanup.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A folder on a local file system, HDFS or an object store. Safe to use inside Spark tasks.

    ``location`` is the path or URI used by Spark, and ``path`` is the path within the Arrow file system ``files``.
    """

    location: str
    files: fs.FileSystem
    path: str

    @classmethod
    def at(cls, location: str) -> Folder:
        location = location.rstrip("/")
        if uri_match := _URI_SCHEME_PATTERN.fullmatch(location):
            uri = f"{_ARROW_SCHEMES.get(uri_match[1], uri_match[1])}:{quote(uri_match[2], safe='/:@')}"
            return cls(location, *fs.FileSystem.from_uri(uri))
        return cls(location, fs.LocalFileSystem(), os.path.abspath(location))

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.location}/{name}", self.files, f"{self.path}/{name}")

    def make(self) -> Folder:
        self.files.create_dir(self.path)
        return self

    def has(self, name: str) -> bool:
        return (
            self.files.get_file_info(f"{self.path}/{name}").type != fs.FileType.NotFound
        )

    def sizes(self) -> dict[str, int | None]:
        """Return each entry's size by name (None for subfolders), or an empty dict if the folder does not exist."""
        entries = self.files.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return {entry.base_name: entry.size for entry in entries}

    def open(self, name: str) -> pa.NativeFile:
        return self.files.open_input_file(f"{self.path}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        return self.files.open_output_stream(f"{self.path}/{name}", compression=None)

    def read_bytes(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON file atomically, so readers never see a partial document."""
        self.files.move(self._draft(document), f"{self.path}/{name}")

    def create_json(self, name: str, document: Any) -> bool:
        """Like :meth:`write_json`, but return False if the file exists. Only one concurrent writer succeeds.

        This relies on a hard link or a non-overwriting rename, as on HDFS. Object stores support neither, so they
        detect an existing file but not a concurrent write.
        """
        return not self.has(name) and self._claim(name, self._draft(document))

    @contextmanager
    def create_once(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a file for writing and commit it atomically. If several task attempts write it, only one is kept."""
        temp_name = f".{generate_unique_name()}.draft"
        with self.create(temp_name) as file:
            yield file
        self._claim(name, f"{self.path}/{temp_name}")

    def _claim(self, name: str, temp_path: str) -> bool:
        is_local = isinstance(self.files, fs.LocalFileSystem)
        try:
            (os.link if is_local else self.files.move)(temp_path, f"{self.path}/{name}")
        except OSError:
            if not self.has(name):
                raise
            self.files.delete_file(temp_path)
            return False
        if is_local:
            self.files.delete_file(temp_path)
        return True

    def _draft(self, document: Any) -> str:
        name = f".{generate_unique_name()}.draft"
        with self.make().create(name) as file:
            file.write(json.dumps(document).encode())
        return f"{self.path}/{name}"


def open_file(location: str) -> pa.NativeFile:
    folder, _, name = location.rpartition("/")
    return Folder.at(folder).open(name)


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


def resolve_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve ``location`` as Spark does, using the cluster's default file system if it has no URI scheme."""
    if _URI_SCHEME_PATTERN.fullmatch(location):
        return Folder.at(location)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return Folder.at(
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not location:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapdock-"))
        location = sc.getCheckpointDir()
    return resolve_folder(spark, location)


def create_shared_folder(spark: SparkSession, prefix: str) -> Folder:
    return (get_shared_folder(spark) / f"{prefix}-{generate_unique_name()}").make()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder under the shared folder. It is deleted when the process exits."""
    scratch = create_shared_folder(spark, "scratch")
    atexit.register(_remove_scratch, scratch)
    return scratch


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back, so it is computed only once.

    The copy survives executor loss and gives the planner accurate size statistics. Upstream shuffle files are freed.
    """
    spark = df.sparkSession
    location = (create_scratch_folder(spark) / "rows").location
    with releasing_shuffles(spark):
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up an action's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # The last thread to exit restores the original setting.
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def _remove_scratch(scratch: Folder) -> None:
    if scratch.sizes():
        scratch.files.delete_dir(scratch.path)
