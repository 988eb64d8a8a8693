"""Helpers for listing, renaming and small-file I/O on any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def filter_existing_names(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the ``names`` that exist in ``folder``, without listing its contents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [name for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file without running a Spark job. Fail if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty line of a UTF-8 file, if any, without reading the rest of the file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark.sparkContext._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return next(filter(None, iter(reader.readLine, None)), None)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target_path.toString())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source_path} to {target_path}.")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
