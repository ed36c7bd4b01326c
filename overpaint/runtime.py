"""Session utilities shared by all jobs: scratch storage, size estimates and shipping this package to executors."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from overpaint.sources import storage

# Catalyst estimates size from compressed files. Images and vectors are larger in memory by this factor.
_PAYLOAD_EXPANSION = 16
# Inputs smaller than this per core have too few row groups to keep every core busy.
_SPREAD_BYTES_PER_CORE = 8 << 20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_temporary_locations: ContextVar[list[str]] = ContextVar("temporary_locations")


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused location in the shared folder that ``spark.checkpoint.dir`` names."""
    location = _generate_unique_location(spark, purpose)
    _temporary_locations.get([]).append(location)
    return location


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames that read them must not be used afterwards."""
    locations: list[str] = []
    token = _temporary_locations.set(locations)
    try:
        yield
    finally:
        _temporary_locations.reset(token)
        for file_system, path in (
            storage.resolve_hadoop_path(spark, location) for location in locations
        ):
            file_system.delete(path, True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared scratch storage and delete it on exit."""
    location = _generate_unique_location(spark, purpose)
    file_system, path = storage.resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    try:
        yield location
    finally:
        file_system.delete(path, True)


def _generate_unique_location(spark: SparkSession, purpose: str) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/overpaint/{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="overpaint-"))
    return sc.getCheckpointDir()


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, to truncate its lineage and survive executor loss."""
    location = scratch_location(frame.sparkSession, "step")
    frame.write.parquet(location, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def materialize_with_metrics(
    frame: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """:func:`materialize` a DataFrame of scalar columns and collect its exact ``total_bytes`` and other metrics.

    Metrics are observed in the write stage, where Spark counts each task once even if it is retried.
    """
    size_exprs = (
        f"nvl(octet_length({name}), 0) + 8" if dtype in ("string", "binary") else "8"
        for name, dtype in frame.dtypes
    )
    aggregates = [
        f"coalesce(sum({' + '.join(size_exprs)}), 0) as total_bytes",
        *metric_exprs,
    ]
    observation = Observation()
    return (
        materialize(frame.observe(observation, *map(F.expr, aggregates))),
        observation.get,
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    if frame.storageLevel.useMemory or frame.storageLevel.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. Runs no Spark job and assumes filters drop no rows."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_payload(dtype: str) -> bool:
    """Return whether a data type contains binary data or collections, whose size the optimizer underestimates."""
    return any(type_name in dtype for type_name in ("binary", "array<", "map<"))


def has_payload(frame: DataFrame) -> bool:
    """Return whether any column's data type satisfies :func:`is_payload`."""
    return any(is_payload(dtype) for _, dtype in frame.dtypes)


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    size_bytes = estimated_bytes(frame) * (
        _PAYLOAD_EXPANSION if has_payload(frame) else 1
    )
    return size_bytes <= broadcast_threshold(frame.sparkSession)


def spread(frame: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    Rows are hash-partitioned by their unique ``keys``, or round-robin if none are given. The optimizer has no useful
    size estimate after a join, so ``like`` can supply a DataFrame of similar size to estimate from.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        frame.isStreaming
        or estimated_bytes(frame if like is None else like)
        > num_cores * _SPREAD_BYTES_PER_CORE
    ):
        return frame
    # Hash the keys, or Spark would reuse a preceding shuffle on the same keys and then coalesce its small partitions.
    return (
        frame.repartition(num_cores, F.xxhash64(*keys))
        if keys
        else frame.repartition(num_cores)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the application's Python workers, without installing it there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package loaded from an archive was submitted with --py-files and is already on the workers.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module_path in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            location = _generate_unique_location(spark, "package") + ".zip"
            storage.write_bytes(spark, location, buffer.getvalue())
            sc.addPyFile(storage.get_qualified_uri(spark, location))
        _shipped_app_ids.add(sc.applicationId)
