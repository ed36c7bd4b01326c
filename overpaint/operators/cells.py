"""An inverted file (IVF) index in Parquet: chunks are clustered into cells so a search joins only candidate cells.

Every chunk in a cell lies within some angle of its centroid, called the cell's radius. This gives an upper bound on any
chunk's cosine similarity to a query, using only the query's similarity to the centroid.
"""

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.arrow import to_arrow, to_numpy
from overpaint.functions.vectors import Directions
from overpaint.operators.batches import map_batches, slice_batches, sum_partitions
from overpaint.runtime import materialize, materialize_with_metrics
from overpaint.schemas import EMBEDDING_SIZE
from overpaint.sources import storage

_CLUSTERING_PASSES = 3
_MIN_CHUNKS_PER_TASK = 5000
# Safety margin, well above any floating-point rounding error in a bound.
_BOUND_MARGIN = 1e-5
_CATALOG_FILE = "cells.parquet"


@dataclass(frozen=True)
class Cells:
    """Index metadata: each cell's centroid, radius and block range, and the location of the chunk table."""

    centroids: Directions
    radii: np.ndarray
    first_blocks: np.ndarray
    block_counts: np.ndarray
    table: str

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Cells | None":
        """Load the index written by :func:`store_cells`, or return ``None`` if no write has completed at ``location``."""
        if not storage.exists(spark, f"{location}/{_CATALOG_FILE}"):
            return None
        catalog = parquet.read_table(
            pa.BufferReader(
                storage.read_bytes(spark, f"{location}/{_CATALOG_FILE}", 2**31 - 9)
            )
        )
        centroids = Directions(
            to_numpy(catalog["centroid"]), to_numpy(catalog["length"])
        )
        cell_arrays = (
            to_numpy(catalog[name]) for name in ("radius", "first_block", "blocks")
        )
        return cls(
            centroids,
            *cell_arrays,
            f"{location}/{catalog.schema.metadata[b'table'].decode()}",
        )

    def chunks(self, spark: SparkSession) -> DataFrame:
        """Read the stored chunks with their binary-encoded embeddings, ``cell`` and ``block``."""
        return spark.read.parquet(self.table)

    def visits(self, probe_mask: np.ndarray) -> pa.RecordBatch:
        """Expand a query-by-cell mask into one record per query ``row`` and ``block``, listing the ``cells`` to probe."""
        rows, cells = np.nonzero(probe_mask)
        counts = self.block_counts[cells]
        rows = rows.repeat(counts)
        cells = cells.repeat(counts)
        blocks = (
            self.first_blocks[cells]
            + np.arange(len(cells))
            - (np.cumsum(counts) - counts).repeat(counts)
        )
        starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(blocks, prepend=-1))
        cell_lists = pa.ListArray.from_arrays(
            np.append(starts, len(cells)).astype(np.int32), cells.astype(np.int32)
        )
        return pa.record_batch(
            {"row": rows[starts], "block": blocks[starts], "cells": cell_lists}
        )

    def bounds(
        self, similarities: np.ndarray, max_residual_cosine: float
    ) -> np.ndarray:
        """Return an upper bound on cosine similarity per query and cell, given the query-centroid ``similarities``.

        Assumes that the query and chunk components orthogonal to the centroid have a cosine of at most
        ``max_residual_cosine``. This always holds at 1. Lower values prune more cells, and miss a match only when
        those components are unusually well aligned.
        """
        orthogonal = max_residual_cosine * np.sqrt(1 - np.minimum(similarities**2, 1))
        angles = np.minimum(np.arctan2(orthogonal, similarities), self.radii)
        return (
            similarities * np.cos(angles) + orthogonal * np.sin(angles) + _BOUND_MARGIN
        )


def store_cells(
    chunks_df: DataFrame, location: str, block_size: int, num_cells: int | None = None
) -> Cells:
    """Cluster all chunks into ``num_cells`` cells (by default 4 times the square root of the chunk count) and store them.

    A block is the unit that a task searches at once. Small cells share a block of up to ``block_size`` chunks, and
    larger cells are hash-partitioned across several blocks. Empty cells are dropped.
    """
    spark = chunks_df.sparkSession

    def pack_embeddings(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"embedding": embeddings_to_binary(batch["embedding"])}

    packed_df = map_batches(
        chunks_df, pack_embeddings, "embedding binary", drops=["embedding"]
    )
    packed_df, metrics = materialize_with_metrics(packed_df, "count(*) as chunks")
    centroids = _fit_centroids(
        packed_df,
        metrics["chunks"],
        num_cells or math.ceil(4 * math.sqrt(metrics["chunks"])),
    )

    def assign_cells(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        similarities = Directions.from_arrow(batch["embedding"]).cosines(centroids)
        return {
            "cell": similarities.argmax(axis=1),
            "closeness": similarities.max(axis=1),
        }

    assigned_df = materialize(
        map_batches(
            packed_df,
            assign_cells,
            "cell int, closeness double",
            values_per_row=len(centroids),
        )
    )
    cell_stats_df = assigned_df.groupBy("cell").agg(
        F.expr("count(*) as size"), F.expr("min(closeness) as closeness")
    )
    cell_stats = cell_stats_df.toArrow().sort_by("cell")
    blocks = _assign_block_ranges(to_numpy(cell_stats["size"]), block_size)
    cell_blocks_df = spark.createDataFrame(
        pa.table(
            {"cell": cell_stats["cell"], "number": np.arange(len(cell_stats)), **blocks}
        )
    )
    indexed_df = assigned_df.join(F.broadcast(cell_blocks_df), "cell").selectExpr(
        "int(number) as cell",
        "first_block + pmod(xxhash64(chunk_id), blocks) as block",
        *chunks_df.columns,
    )
    # Each attempt writes to its own table, which is committed only once the catalog references it.
    table_name = f"chunks-{uuid.uuid4().hex}"
    indexed_df.repartition("block").sortWithinPartitions("block", "cell").write.parquet(
        f"{location}/{table_name}"
    )

    active_centroids = centroids[to_numpy(cell_stats["cell"])]
    radii = np.arccos(to_numpy(cell_stats["closeness"]).clip(-1, 1))
    columns = {
        "centroid": to_arrow(active_centroids.values.astype(np.float64)),
        "length": active_centroids.lengths,
        "radius": radii,
        **blocks,
    }
    catalog_buffer = io.BytesIO()
    parquet.write_table(
        pa.table(columns, metadata={"table": table_name}), catalog_buffer
    )
    storage.write_bytes_atomic(
        spark, f"{location}/{_CATALOG_FILE}", catalog_buffer.getvalue()
    )
    return Cells(
        active_centroids,
        radii,
        blocks["first_block"],
        blocks["blocks"],
        f"{location}/{table_name}",
    )


def embeddings_to_binary(embeddings: pa.Array) -> pa.Array:
    """Encode float arrays as binary values, which Spark copies in bulk rather than element by element."""
    return to_arrow(to_numpy(embeddings).view(np.uint8))


def _assign_block_ranges(
    cell_sizes: np.ndarray, block_size: int
) -> dict[str, np.ndarray]:
    """Pack cells into blocks in order, returning each cell's ``first_block`` and number of ``blocks``."""
    block_counts = -(-cell_sizes // block_size)
    first_blocks = np.empty_like(cell_sizes)
    num_blocks = free_rows = 0
    for cell, size in enumerate(cell_sizes):
        if size <= free_rows:
            first_blocks[cell], free_rows = num_blocks - 1, free_rows - size
        else:
            first_blocks[cell], num_blocks, free_rows = (
                num_blocks,
                num_blocks + block_counts[cell],
                block_size - size,
            )
    return {"first_block": first_blocks, "blocks": block_counts}


def _fit_centroids(chunks_df: DataFrame, num_chunks: int, num_cells: int) -> Directions:
    """Fit spherical k-means on all chunks, sampling the initial centroids by a hash of the chunk ID."""
    seeds_df = (
        chunks_df.orderBy(F.xxhash64("chunk_id"), "chunk_id")
        .limit(num_cells)
        .select("chunk_id", "embedding")
    )
    centroids = Directions.from_arrow(
        seeds_df.toArrow().sort_by("chunk_id")["embedding"]
    )
    num_tasks = min(
        math.ceil(num_chunks / _MIN_CHUNKS_PER_TASK),
        chunks_df.sparkSession.sparkContext.defaultParallelism,
    )
    for _ in range(_CLUSTERING_PASSES if num_chunks else 0):
        embeddings_df = chunks_df.select("embedding").coalesce(num_tasks)
        sums = sum_partitions(
            embeddings_df,
            num_tasks,
            centroids.values.size,
            partial(_sum_by_cluster, centroids),
        )
        sums = sums.reshape(-1, EMBEDDING_SIZE)
        # Keep the previous centroid if its cluster is empty or its vectors sum to zero.
        centroids = Directions.of(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids.values)
        )
    return centroids


def _sum_by_cluster(
    centroids: Directions, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    sums = np.zeros(centroids.values.shape)
    for batch in slice_batches(batches, len(centroids)):
        vectors = Directions.from_arrow(batch["embedding"])
        # Quantize the normalized vectors to integers so that the sum does not depend on row order.
        quantized = np.rint(vectors.values / vectors.lengths[:, None] * 2**16)
        np.add.at(sums, vectors.cosines(centroids).argmax(axis=1), quantized)
    return sums.ravel()
