"""Hadoop FileSystem helpers for operations that Spark's readers and writers lack, on any storage Spark supports."""

from urllib.parse import unquote

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as required by the catalog."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the names in a folder, or a file's own name, excluding hidden entries such as `_SUCCESS`.

    Return an empty list if `path` does not exist.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (entry.rpartition("/")[2] for entry in listing.split("\0") if entry)
    return [name for name in names if not name.startswith(("_", "."))]


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file that records a job's progress."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    # Bypass checksums: an interrupted write could leave a stale .crc file, making this file unreadable.
    stream = _get_raw_filesystem(spark, fs).create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text written by `write_marker`, or an empty string if the marker does not exist."""
    try:
        return read_text(spark, path)
    except FileNotFoundError:
        return ""


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = _get_raw_filesystem(spark, fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_filesystem(spark: SparkSession, fs):
    is_checksum_fs = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if is_checksum_fs else fs
