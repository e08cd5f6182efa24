"""File system operations missing from the DataFrame API, for any Hadoop URI.

Only Spark writes overwrite stored data. Only directories created by ``temporary_folder`` are
deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from stafflake.errors import UnsafeOverwriteError
from stafflake.session import unique_work_dir

# Name prefixes of data files, commit markers and staging directories in Spark output.
OUTPUT_FILE_PREFIXES = ("part-", "_SUCCESS", "_COMMITTED", "_temporary", "__magic")


def _jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = _hadoop_path(spark, path)
    return (
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        target,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog and readers resolve relative paths differently."""
    fs, target = _get_fs_and_path(spark, path)
    return fs.makeQualified(target).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, target = _get_fs_and_path(spark, path)
    return fs.exists(target)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, with the prefix removed.

    A missing directory returns an empty list.
    """
    fs, target = _get_fs_and_path(spark, folder)
    if not fs.exists(target):
        return []
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(target)
    )
    # Fetch as a single string: one Py4J call per entry takes minutes on large directories.
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def require_safe_to_overwrite(
    spark: SparkSession,
    folder: str,
    allowed_prefixes: tuple[str, ...] = OUTPUT_FILE_PREFIXES,
) -> None:
    """Raise if a directory contains anything other than a single Spark output.

    This prevents data loss from an incorrect output path.
    """
    for name in list_names(spark, folder):
        if not name.removeprefix(".").startswith(allowed_prefixes):
            raise UnsafeOverwriteError(
                f"{folder} is not replaced, because it holds {name}"
            )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal completion."""
    fs, target = _get_fs_and_path(spark, path)
    fs.create(target).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, target = _get_fs_and_path(spark, destination)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_hadoop_path(spark, source), target):
        raise OSError(f"cannot move {source} to {destination}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared work directory and delete it on exit."""
    folder = unique_work_dir(spark, "scratch")
    fs, target = _get_fs_and_path(spark, folder)
    if fs.exists(target) or not fs.mkdirs(target):
        raise OSError(f"cannot make the new folder {folder}")
    try:
        yield folder
    finally:
        fs.delete(target, True)
