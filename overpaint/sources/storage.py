"""Read and write small control files (reports, markers, checkpoints) on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves the same way on every node."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def glob_locations(spark: SparkSession, pattern: str) -> list[str]:
    """Return the locations that match a glob pattern, sorted by name."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def read_bytes(spark: SparkSession, location: str, limit: int) -> bytes:
    """Read up to ``limit`` bytes from the start of a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, location: str, content: bytes) -> None:
    """Like :func:`write_bytes`, but write a temporary sibling file and rename it, so an interrupted write is safe."""
    parent_dir, _, file_name = location.rpartition("/")
    temp_location = f"{parent_dir or '.'}/.{file_name}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_location, content)
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, temp_location
    ), resolve_hadoop_path(spark, location)
    # Some file systems reject a plain rename onto an existing file.
    if not file_system.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(source, target, options)


def create_if_absent(spark: SparkSession, location: str) -> bool:
    """Create an empty file if none exists, and return whether it was created."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.createNewFile(path)


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, location, (json.dumps(document, indent=2) + "\n").encode())


def read_json(spark: SparkSession, location: str) -> Any | None:
    """Read a JSON file. Return None if it is missing or malformed, for example after a partial write."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    try:
        return json.loads(
            read_bytes(spark, location, file_system.getFileStatus(path).getLen())
        )
    except json.JSONDecodeError:
        return None
