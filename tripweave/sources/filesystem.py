"""Hadoop FileSystem helpers for the sinks. They work on any file system that Spark can read."""

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    """Look up a class by its fully qualified name, which takes one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # A long-running stream creates thousands of entries, so fetch them from the JVM as a single string.
    entries = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(entries).mkString("\0")
    )
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def get_folder_depth(spark: SparkSession, location: str) -> int:
    """Return the path depth of a folder, or of the parent folder if `location` is a file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).depth() - (0 if fs.isDirectory(path) else 1)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if `target` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
