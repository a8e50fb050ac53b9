"""Small-file utilities for any file system Spark is configured for: local, HDFS or object store."""

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Maps each file name to a fingerprint of its size and modification time.
Manifest = dict[str, str]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def build_manifest(spark: SparkSession, path: str) -> Manifest:
    """List the data files at or under ``path``, keyed by relative path, without opening them."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    fingerprints_df = files_df.selectExpr(
        "path", "length || '@' || unix_millis(modificationTime)"
    )
    return {
        file.removeprefix(root): fingerprint
        for file, fingerprint in sorted(fingerprints_df.collect())
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file via a temporary file and rename, so partial writes are not visible.

    Raises ``OSError`` if the write fails or the file already exists.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        committed = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    except Py4JJavaError as error:
        raise OSError(
            f"Cannot write {path}: {error.java_exception.getMessage()}"
        ) from error
    if not committed:
        raise FileExistsError(f"Cannot write {path}: another writer got there first")
