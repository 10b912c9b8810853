"""Path utilities backed by the same Hadoop file systems that Spark reads from."""

import os
import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(folder: str, *segments: str) -> str:
    """Append path segments to `folder`, which may be a URI."""
    return "/".join([folder.rstrip("/"), *segments])


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so that it resolves identically on every node."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a percent-encoded Arrow URI for use in tasks, mapping Hadoop's `s3a` scheme to `s3`."""
    scheme, authority, uri_path = re.match(
        r"([^:]+):(?://([^/]*))?(.*)", qualify(spark, path)
    ).groups("")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"


def require_source_outside(spark: SparkSession, source: str, output_dir: str) -> None:
    """Raise ValueError if overwriting `output_dir` would also delete `source`."""
    if join(qualify(spark, source), "").startswith(
        join(qualify(spark, output_dir), "")
    ):
        raise ValueError(
            f"{output_dir} is replaced by this job, so it must not contain {source}."
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker file with a small piece of job state, such as the ID of the run that populated a folder."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file if it does not exist, and return whether its content now equals `text`.

    Only one concurrent writer succeeds on mounted file systems and on stores whose rename does not overwrite.
    """
    temp_path = join(path.rpartition("/")[0], f"_{uuid.uuid4().hex}.draft")
    (file_system, source), (_, target) = get_hadoop_fs_and_path(
        spark, temp_path
    ), get_hadoop_fs_and_path(spark, path)
    write_marker(spark, temp_path, text)
    try:
        if file_system.getUri().getScheme() == "file":
            # Use a hard link because a local rename would overwrite an existing target.
            os.link(source.toUri().getPath(), target.toUri().getPath())
        elif file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"{temp_path} could not be renamed to {path}")
    except OSError:
        if not file_system.exists(target):
            raise
    finally:
        file_system.delete(source, False)
    return read_marker(spark, path) == text


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the content of a marker file, or None if it does not exist."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
