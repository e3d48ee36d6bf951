"""File and directory utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives any of them: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellframe-"))
    return sc.getCheckpointDir()


class ManagedTempDir:
    """A randomly named temporary directory owned by this run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.spark = spark
        self.name = f"{label}_{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, path = _get_fs_and_path(self.spark, self.path)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = _get_fs_and_path(self.spark, self.path)
        fs.deleteOnExit(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_data_files_recursive(spark: SparkSession, *locations: str) -> set[str]:
    """Recursively list data files as paths relative to their location. Missing locations are skipped."""
    relative_paths = set()
    for location in locations:
        if exists(spark, location):
            dir_name = location.rsplit("/", 1)[1]
            input_files = spark.read.load(
                location, "binaryFile", recursiveFileLookup=True
            ).inputFiles()
            relative_paths.update(
                path.rsplit(f"{dir_name}/", 1)[1] for path in input_files
            )
    return relative_paths


def list_data_files(spark: SparkSession, location: str) -> set[str]:
    """Return the names of the data files in a directory, or an empty set if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    names = (
        (status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else ()
    )
    return {name for name in names if not name.startswith((".", "_"))}


def make_dirs(spark: SparkSession, location: str) -> None:
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def is_same_file_system(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two locations share a file system, so data can be moved without copying it through Spark."""
    return (
        _get_fs_and_path(spark, first)[0]
        .getUri()
        .equals(_get_fs_and_path(spark, second)[0].getUri())
    )


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a directory, or resume an interrupted move.

    Directory renames are not atomic on object stores, so a failure can leave files in both locations.
    """
    fs, source_path = _get_fs_and_path(spark, source)
    destination_path = _get_fs_and_path(spark, destination)[1]
    if not fs.exists(destination_path):
        fs.mkdirs(destination_path.getParent())
        if not fs.rename(source_path, destination_path):
            raise OSError(f"could not move {source} to {destination}")
    elif fs.isDirectory(source_path):
        for status in fs.listStatus(source_path):
            name = status.getPath().getName()
            move(spark, f"{source}/{name}", f"{destination}/{name}")


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no file system API of its own."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
