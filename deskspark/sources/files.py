"""Helpers for Hadoop file system paths and scratch folders accessible to all executors."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import SparkSession

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "scratch_of_scope", default=None
)
_active_scratch_folders: dict[str, tuple] = {}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(root: str, path: str) -> str:
    """Resolve ``path`` against ``root``, leaving absolute paths and URIs unchanged."""
    return (
        path
        if path.startswith("/") or urlparse(path).scheme
        else f"{root.rstrip('/')}/{path}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def has_uncommitted_write(spark: SparkSession, path: str) -> bool:
    """Return whether a write to the folder was started but not committed."""
    return exists(spark, f"{path}/_temporary") and not exists(spark, f"{path}/_SUCCESS")


def create_folder_with_cleanup(
    spark: SparkSession, folder: str
) -> Callable[[], object]:
    """Create a folder and return a callback that deletes it. The callback is a no-op if the folder already existed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    created = not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)
    return lambda: created and fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def require_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for checkpoints.

    Where that is unset, a new folder in the session's warehouse stands in until the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = _create_temp_folder(
            spark,
            f"{spark.conf.get('spark.sql.warehouse.dir')}/deskspark-{uuid.uuid4().hex}",
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return qualify_path(
        spark, f"{require_shared_folder(spark)}/deskspark-{purpose}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when its :func:`scratch_scope` or the application exits."""
    folder = _create_temp_folder(spark, make_unique_path(spark, "scratch"))
    _active_scratch_folders[folder] = _get_filesystem_and_path(spark, folder)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


def release_scratch(folder: str) -> None:
    """Delete a folder created by :func:`scratch_folder` in this run. Other paths are ignored."""
    if entry := _active_scratch_folders.pop(folder, None):
        fs, hadoop_path = entry
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            release_scratch(folder)


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
