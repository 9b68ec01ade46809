"""Helpers for the working directory shared by all executors, set by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories that this process created and is therefore allowed to delete.
_OWN_FOLDERS: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plumbline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory for intermediate files that is deleted on application exit."""
    folder = new_folder(spark, "scratch")
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_area(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively when the context exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, path = _locate(spark, folder)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


def materialize(df: DataFrame, area: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in the shared directory and reading it back.

    Unlike a cache, the result survives executor loss, and later scans benefit from column pruning.
    It is kept for the lifetime of the given `scratch_area`, or of the application by default.
    """
    spark = df.sparkSession
    path = f"{area or scratch_folder(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitions and their order, for iterative model fitting."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists, on any file system that Spark can read."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI Spark resolves a path to, for non-Spark readers and writers."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subdirectories, or an empty list if `folder` is missing."""
    fs, path = _locate(spark, folder)
    if not fs.exists(path):
        return []
    entries = fs.listStatus(path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Move a file or directory into `folder`, creating `folder` if needed."""
    make_folder(spark, folder)
    fs, path = _locate(spark, source)
    _, target = _locate(spark, f"{folder}/{path.getName()}")
    if not fs.rename(path, target):
        raise OSError(f"Could not move {source} into {folder}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    fs, path = _locate(spark, location)
    fs.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, path = _locate(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _locate(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def claim_folder(spark: SparkSession, folder: str) -> None:
    """Register this process as the owner of `folder`, which must not exist yet."""
    if exists(spark, folder):
        raise FileExistsError(folder)
    _OWN_FOLDERS.add(folder)


def remove_if_claimed(spark: SparkSession, folder: str) -> bool:
    """Delete `folder` only if this process owns it, and return whether it was deleted."""
    if folder not in _OWN_FOLDERS:
        return False
    _OWN_FOLDERS.remove(folder)
    fs, path = _locate(spark, folder)
    return fs.delete(path, True)


def _locate(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
