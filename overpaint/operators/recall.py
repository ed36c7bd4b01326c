"""Calibrate the pruning factor for approximate search by measuring recall on the index itself."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.arrow import to_numpy
from overpaint.functions.vectors import (
    Directions,
    find_top_k_matches,
    top_k_per_query,
    hit_rank,
)
from overpaint.operators.batches import slice_batches
from overpaint.operators.cells import Cells
from overpaint.runtime import ship_package

_NUM_PROBES = 1000
# Real queries may not resemble the indexed chunks, so enforce a minimum factor even for a well-clustered index.
_PRUNING_FACTORS = np.arange(35, 101) / 100
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class RecallTarget:
    """Target recall@k: the fraction (``share``) of the queries' top ``count`` chunks that a search should find."""

    count: int
    share: float

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError(
                f"A recall lies above 0 and at most at 1, not at {self.share}"
            )


def calibrate_pruning_factor(
    spark: SparkSession, cells: Cells, target: RecallTarget
) -> float:
    """Return the smallest pruning factor that meets the recall target for probe queries sampled from the chunks.

    Unlike a real query, a probe biases its own cell's centroid towards itself, so only neighbours in other cells
    are counted. If there are too few for a reliable estimate, the factor is 1 and the search is exact.
    """
    chunks_df = cells.chunks(spark)
    shuffled_df = chunks_df.select("chunk_id", "embedding").orderBy(
        F.xxhash64(F.lit("probe"), "chunk_id"), "chunk_id"
    )
    sample = shuffled_df.limit(_NUM_PROBES).toArrow()
    probes = Directions.from_arrow(sample["embedding"])
    # Fetch one extra neighbour, because each probe also matches itself.
    neighbours = _find_exact_neighbours(chunks_df, probes, target.count + 1)
    probe_indices, neighbour_cells, scores = (
        to_numpy(neighbours[name]) for name in ("query", "cell", "score")
    )
    thresholds = np.full(len(probes), np.inf)
    np.minimum.at(thresholds, probe_indices, scores)

    similarities = probes.cosines(cells.centroids)
    in_other_cell = neighbour_cells != similarities.argmax(axis=1)[probe_indices]
    expected_misses = in_other_cell.sum() * (1 - target.share)
    miss_limit = expected_misses - _STANDARD_ERRORS * math.sqrt(
        expected_misses * target.share
    )

    def meets_target(factor: float) -> bool:
        # A search's score threshold never exceeds the exact one, so this count is an upper bound on its misses.
        return (
            in_other_cell
            & (
                cells.bounds(similarities, factor)[probe_indices, neighbour_cells]
                < thresholds[probe_indices]
            )
        ).sum() < miss_limit

    return float(
        _PRUNING_FACTORS[bisect_left(_PRUNING_FACTORS[:-1], True, key=meets_target)]
    )


def _find_exact_neighbours(
    chunks_df: DataFrame, probes: Directions, k: int
) -> pa.Table:
    """Return the ``cell`` and ``score`` of each probe's top ``k`` chunks, using a single full scan."""
    ship_package(chunks_df.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for batch in slice_batches(batches, len(probes)):
            batch = batch.sort_by("chunk_id")
            vectors = Directions.from_arrow(batch["embedding"])
            indices, scores = find_top_k_matches(probes, vectors, k)
            hits = {
                "query": np.arange(len(probes)).repeat(indices.shape[1]),
                "chunk_id": batch["chunk_id"].take(indices.ravel()),
                "cell": batch["cell"].take(indices.ravel()),
                "score": scores.ravel(),
            }
            top_hits = [
                top_k_per_query(pa.concat_tables([*top_hits, pa.table(hits)]), k)
            ]
        for table in top_hits:
            yield from table.to_batches()

    schema = "query bigint, chunk_id string, cell int, score double"
    candidates_df = chunks_df.select("chunk_id", "embedding", "cell").mapInArrow(
        search_partition, schema
    )
    return (
        candidates_df.withColumn("place", hit_rank("query"))
        .filter(f"place <= {k}")
        .drop("chunk_id")
        .toArrow()
    )
