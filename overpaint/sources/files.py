"""Read and write one file per row on the executors. Spark has no built-in writer for this.

The root can be a shared mount or any file system supported by ``pyarrow.fs``: HDFS, S3, GCS or Azure.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial
from itertools import accumulate
from typing import TypeVar
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from overpaint.operators.batches import map_batches
from overpaint.runtime import ship_package
from overpaint.sources import storage

# Characters that a file system or Hadoop treats specially, and leading characters that would hide a file from Spark.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|[%:\\\x00-\x1f]")
_MAX_NAME_BYTES = 240
# Checksum sidecar files that Hadoop writes on the local file system.
_CHECKSUM_FILE_PATTERN = r"(\A|/)\.[^/]+\.crc\z"
_LISTING_SCHEMA = "path string, size_bytes bigint, modified_ns bigint"

_Used = TypeVar("_Used")


def encode_storage_path(path: str) -> str:
    """Encode a relative path for storage under a root directory. Safe paths are returned unchanged.

    Unsafe paths are percent-encoded to prevent path traversal, hidden files and name collisions.
    """
    parts = (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in path.split("/")
    )
    return "/".join(_truncate_name(part) or "%-" for part in parts)


def _get_fallback_path(path: str) -> str:
    """Return the hashed path used when ``path`` is an existing directory or one of its parents is a file."""
    return f"%+{hashlib.sha256(path.encode()).hexdigest()}"


def _truncate_name(name: str) -> str:
    encoded = name.encode()
    return (
        name
        if len(encoded) <= _MAX_NAME_BYTES
        else f"{name[:32]}%-{hashlib.sha256(encoded).hexdigest()}"
    )


def _get_root_uri(spark: SparkSession, root: str) -> str:
    return re.sub(r"\As3a:", "s3:", storage.get_qualified_uri(spark, root))


def relative_path(spark: SparkSession, uri: str, root: str) -> Column:
    """Convert a column of file URIs, as returned by Spark's file sources, to paths relative to ``root``."""
    root_prefix = (
        unquote(urlsplit(storage.get_qualified_uri(spark, root)).path).rstrip("/") + "/"
    )
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    absolute_path_expr = rf"url_decode(replace(regexp_replace({uri}, r'\A\w+:(//[^/]*)?', ''), '+', '%2B'))"
    return F.expr(f"substr({absolute_path_expr}, {len(root_prefix) + 1})")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively on the executors, returning their relative ``path``, ``size_bytes`` and ``modified_ns``.

    Spark's built-in listing skips empty files and anything under a name that starts with a dot or an underscore.
    """
    ship_package(spark)
    uri = _get_root_uri(spark, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def make_directory_expander(
        recursive: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Return a function that replaces each directory row (null ``size_bytes``) with the directory's entries."""

        def expand_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store, base_path = _open_root(uri)
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(arrow_schema)
                for directory in (
                    batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
                ):
                    file_infos = store.get_file_info(
                        fs.FileSelector(f"{base_path}/{directory}", recursive=recursive)
                    )
                    rows = (
                        (info.path[len(base_path) + 1 :], info.size, info.mtime_ns)
                        for info in file_infos
                    )
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(batch.schema.names, row)) for row in rows],
                        arrow_schema,
                    )

        return expand_directories

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' as path", "bigint(null) as size_bytes", "0L as modified_ns"
    )
    entries_df = root_df.mapInArrow(
        make_directory_expander(False), _LISTING_SCHEMA
    ).repartition(spark.sparkContext.defaultParallelism, "path")
    files_df = entries_df.mapInArrow(
        make_directory_expander(True), _LISTING_SCHEMA
    ).where("size_bytes is not null")
    return files_df.where(~F.col("path").rlike(_CHECKSUM_FILE_PATTERN))


def read_listed_files(files_df: DataFrame, root: str) -> DataFrame:
    """Repartition the output of :func:`list_files` across the cluster and add each file's ``content``."""
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return _with_contents(
        repartitioned_df, make_file_reader(files_df.sparkSession, root)
    )


def read_folder_as_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as a delivery record. A modified file is a new delivery of the same path."""
    return read_listed_files(list_files(spark, root), root).selectExpr(
        "xxhash64(path, modified_ns, size_bytes) as delivery_id",
        "path",
        "timestamp_micros(modified_ns div 1000) as delivered_at",
        "string(content) as content",
    )


@lru_cache(maxsize=32)
def _open_root(uri: str) -> tuple[fs.FileSystem, str]:
    store, base_path = fs.FileSystem.from_uri(uri)
    return store, base_path.rstrip("/")


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``root``, overwriting existing files.

    Writes are lazy: they run when the result, which has ``size_bytes`` in place of ``content``, is evaluated. Paths
    must be unique so that task retries are idempotent.
    """
    uri = _get_root_uri(files_df.sparkSession, root)

    def write_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        store, base_path = _open_root(uri)
        ensure_dir, sizes = cache(store.create_dir), []

        def open_for_write(target: str) -> pa.NativeFile:
            ensure_dir(posixpath.dirname(target))
            return store.open_output_stream(target, compression=None)

        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _call_with_path_fallback(
                store, base_path, path, open_for_write
            ) as file:
                sizes.append(file.write(content.as_buffer()))
        return {"size_bytes": pa.array(sizes)}

    return map_batches(files_df, write_batch, "size_bytes bigint", drops=["content"])


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` that :func:`write_files` wrote for each row's ``path``, without listing any directories.

    The ``size_bytes`` column determines how many files a task holds in memory at once.
    """
    uri = _get_root_uri(files_df.sparkSession, root)

    def read_file(path: str) -> bytes:
        store, base_path = _open_root(uri)
        return _call_with_path_fallback(
            store, base_path, path, partial(_read_bytes, store)
        )

    return _with_contents(files_df, read_file)


def make_file_reader(spark: SparkSession, root: str) -> Callable[[str], bytes]:
    """Return a function that tasks can call to read a file by its unencoded path relative to ``root``."""
    uri = _get_root_uri(spark, root)

    def read_file(path: str) -> bytes:
        store, base_path = _open_root(uri)
        return _read_bytes(store, f"{base_path}/{path}")

    return read_file


def make_file_writer(spark: SparkSession, root: str) -> Callable[[str, bytes], None]:
    """Return a function that tasks can call to atomically write a file to the existing directory ``root``."""
    uri = _get_root_uri(spark, root)

    def write_file(name: str, content: bytes) -> None:
        store, base_path = _open_root(uri)
        temp_path = f"{base_path}/.{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        store.move(temp_path, f"{base_path}/{name}")

    return write_file


def is_supported_by_pyarrow(spark: SparkSession, root: str) -> bool:
    """Return whether ``pyarrow.fs`` supports the file system of ``root``. Spark's readers support more file systems."""
    try:
        _open_root(_get_root_uri(spark, root))
    except (pa.ArrowException, OSError):
        return False
    return True


def _with_contents(files_df: DataFrame, read_file: Callable[[str], bytes]) -> DataFrame:
    def read_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "content": pa.array(map(read_file, batch["path"].to_pylist()), pa.binary())
        }

    return map_batches(
        files_df, read_batch, "content binary", values_per_row="size_bytes"
    )


def _read_bytes(store: fs.FileSystem, target: str) -> bytes:
    with store.open_input_stream(target, compression=None) as file:
        return file.readall()


def _call_with_path_fallback(
    store: fs.FileSystem, base_path: str, path: str, func: Callable[[str], _Used]
) -> _Used:
    """Call ``func`` on the encoded path, or the fallback path on a file/directory conflict. Other errors propagate."""
    prefixes = list(
        accumulate([base_path, *encode_storage_path(path).split("/")], posixpath.join)
    )
    try:
        return func(prefixes[-1])
    except OSError:
        *parent_types, target_type = (
            info.type for info in store.get_file_info(prefixes[1:])
        )
        if (
            target_type != fs.FileType.Directory
            and fs.FileType.File not in parent_types
        ):
            raise
        return func(f"{base_path}/{_get_fallback_path(path)}")
