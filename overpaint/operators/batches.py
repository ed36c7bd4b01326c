"""Helpers for running vectorized code on a DataFrame, either to add columns or to sum across partitions."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from overpaint.functions.arrow import to_arrow
from overpaint.runtime import ship_package

# Number of values processed per call. This bounds task memory regardless of image size.
_MAX_VALUES_PER_SLICE = 2 << 20
# Limits on the number of vectors, and on the total number of values, summed by a single process.
_MAX_FAN_IN, _MAX_GATHERED_VALUES = 32, 32 << 20
_MAX_SUM_LENGTH = 128 << 20

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, np.ndarray | pa.Array]]


def map_batches(
    df: DataFrame,
    func: BatchTransform,
    new_columns: str | StructType,
    *,
    drops: Sequence[str] = (),
    values_per_row: int | str = 0,
) -> DataFrame:
    """Add ``new_columns`` by applying ``func`` to each Arrow batch, and drop the input columns listed in ``drops``.

    Catalyst cannot prune columns through this step, so select the required columns first. Set ``values_per_row``, a
    constant or a column name, to the number of values ``func`` produces per row if that can exceed the input size.
    """
    spark = df.sparkSession
    ship_package(spark)
    added_schema = (
        StructType.fromDDL(new_columns) if isinstance(new_columns, str) else new_columns
    )
    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in df.schema
        if field.name not in drops
    ]
    schema = StructType([*passthrough_fields, *added_schema])
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, values_per_row):
            results = func(batch)
            columns = [batch[field.name] for field in passthrough_fields]
            columns += [
                to_arrow(results[name]).cast(arrow_schema.field(name).type)
                for name in added_schema.names
            ]
            yield pa.record_batch(columns, names=schema.names)

    return df.mapInArrow(transform_partition, schema)


def rows_per_slice(values_per_row: int) -> int:
    """Return the number of rows to process per slice, given the number of values per row."""
    return _MAX_VALUES_PER_SLICE // values_per_row


def slice_batches(
    batches: Iterator[pa.RecordBatch], values_per_row: int | str = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of similar cost, each small enough to hold as floating-point arrays."""
    for batch in filter(len, batches):
        output_sizes = (
            batch[values_per_row].to_numpy()
            if isinstance(values_per_row, str)
            else values_per_row
        )
        costs = np.maximum(
            output_sizes, np.full(len(batch), batch.nbytes // len(batch) + 1)
        )
        total_cost = int(costs.sum())
        slice_ids = (np.cumsum(costs) - costs) // math.ceil(
            total_cost / math.ceil(total_cost / _MAX_VALUES_PER_SLICE)
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def vectors_per_sum(length: int) -> int:
    """Return the fan-in: the number of vectors of the given length that one process should sum."""
    return max(2, min(_MAX_FAN_IN, _MAX_GATHERED_VALUES // length))


def sum_partitions(
    df: DataFrame,
    num_partitions: int,
    length: int,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    dtype: type[np.floating] = np.float64,
) -> np.ndarray:
    """Sum the vectors of ``length`` values that ``func`` returns for each of the ``num_partitions`` partitions of ``df``.

    Uses a tree reduction in a fixed order, so no process holds more than a few vectors and the sum is deterministic.
    """
    if length > _MAX_SUM_LENGTH:
        raise ValueError(
            f"A sum of {length} numbers is too large to gather in one process"
        )
    ship_package(df.sparkSession)
    schema = "part int, total binary"
    fan_in = vectors_per_sum(length)

    def to_record_batch(partition_id: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "total": [total.astype(dtype).tobytes()],
            }
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        vectors = (
            np.frombuffer(total.as_buffer(), dtype)
            for total in partials.sort_by("part")["total"]
        )
        return sum(vectors, np.zeros(length, dtype))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(TaskContext.get().partitionId(), func(batches))

    def combine(partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                to_record_batch(
                    partials["part"][0].as_py() // fan_in, sum_partials(partials)
                )
            ]
        )

    partials_df = df.mapInArrow(aggregate_partition, schema)
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials_df = (
            partials_df.selectExpr("*", f"part div {fan_in} as branch")
            .groupBy("branch")
            .applyInArrow(combine, schema)
        )
    return sum_partials(partials_df.toArrow())
