"""Sample a training mix with a target share per source, and distribute it over shards as a global shuffle would.

Each source's documents are concatenated in random order, once per epoch, up to the source's target, and that stream is
split into equal-sized blocks. The sources' block quotas are divided down a binary tree over the shards: at each node,
the left half's share is a multivariate hypergeometric sample (Sanders, 1998). This meets all quotas exactly and lets a
task compute its own shards' shares from the seed alone. Each shard takes a contiguous range from a permutation of every
source's blocks, and shuffles their documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from overpaint.functions.draws import uniform
from overpaint.llm.texts import pack_rows, unpack_rows
from overpaint.operators.ranking import first_per_group
from overpaint.runtime import materialize, ship_package, shuffle_partitions

# Bounded because source sizes are collected to the driver and every task holds all quotas.
MAX_SOURCES = 200_000
# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_BLOCKS = 10**9 - 1 - MAX_SOURCES
_BUCKETS_PER_PARTITION = 8
_PENDING_COLUMNS = (
    "source_number",
    "epoch",
    "bucket",
    "draw",
    "unit",
    "size",
    "target",
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class SourceAllocation:
    """A source's document count, total size and target size in the mix."""

    name: str | None
    documents: int
    size: int
    target: float


@dataclass(frozen=True)
class MixResult:
    """The ordered source allocations and the mixed rows."""

    sources: list[SourceAllocation]
    rows: DataFrame

    def targets(self) -> DataFrame:
        """Return ``source, source_size, target`` with a broadcast hint, as there are at most :data:`MAX_SOURCES` rows."""
        return _broadcast_sources(self.rows.sparkSession, self.sources).select(
            "source", "source_size", "target"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    shards: int | None = None,
    blocks_per_shard: int = 512,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 42,
) -> MixResult:
    """Mix whole documents, returning one row per sampled occurrence with ``epoch``, ``shard`` and ``position``.

    ``budget`` times the total ``size`` is allocated across sources by :func:`compute_capped_targets`. ``weights`` is
    either a mapping by source name, where missing sources get weight 0, or a list that is cycled over the sources
    sorted by code point, null last. Each source's sampled size is within half a document of its target, and usually
    much closer, because shorter documents replace a long one that would overshoot. The sample depends only on the seed;
    ``shards``, which defaults to the session's shuffle partition count, affects only placement.

    ``position`` is a document's zero-based index in its shard's shuffled order. It is computed across many tasks, so a
    shard can be of any size; callers must sort by it when writing the rows.

    Null is a valid source, and documents with a null or non-positive size are never sampled. Rows with the same source
    and key, including nulls, are one document and share a position. The three added columns replace existing columns of
    the same name. Documents are never split or truncated, and an empty input produces no sources and no rows.
    """
    spark = documents.sparkSession
    shards = shards or shuffle_partitions(spark)
    doc_key = F.struct(
        F.col(source).cast("string").alias("source"), F.col(key).alias("key")
    )
    packed = pack_rows(
        documents, unit=doc_key, size=F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = materialize(packed.groupBy("unit").agg(F.sum("size").alias("size")))
    sources = _allocate_sources(doc_sizes, weights, budget, max_epochs)

    num_blocks = min(shards * blocks_per_shard, _MAX_BLOCKS)
    block_size = max(
        1, math.ceil(sum(allocation.target for allocation in sources) / num_blocks)
    )
    quotas = np.array(
        [math.ceil(allocation.target / block_size) for allocation in sources], np.int64
    )
    sampled = _build_source_streams(doc_sizes, sources, seed).withColumn(
        "block", F.floor(F.col("middle") / block_size)
    )
    sharded = sampled.join(
        assign_blocks_to_shards(spark, quotas, shards, seed), ["source_number", "block"]
    )
    shuffled = _shuffle_within_shards(
        materialize(sharded.select("unit", "epoch", "shard")), shards, seed
    )
    return MixResult(
        sources,
        unpack_rows(packed.join(shuffled, "unit"), "epoch", "shard", "position"),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each target at ``max_epochs`` times its size and redistributing the excess."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative")
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    weighted = (index for index, weight in enumerate(weights) if weight)
    uncapped = sorted(
        weighted, key=lambda index: sizes[index] / weights[index], reverse=True
    )
    while (
        uncapped
        and total * weights[uncapped[-1]]
        > max_epochs * sizes[uncapped[-1]] * remaining_weight
    ):
        capped = uncapped.pop()
        targets[capped] = float(max_epochs * sizes[capped])
        total = total - targets[capped]
        remaining_weight = remaining_weight - weights[capped]
    for index in uncapped:
        targets[index] = min(
            total * weights[index] / remaining_weight, float(max_epochs * sizes[index])
        )
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Return one row of ``source_number, block, shard`` per block. Shard sizes differ by at most one block."""
    ship_package(spark)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strides, shifts = _permutation_params(quotas, seed)
        for batch in filter(len, batches):
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, source_ids, starts, counts in _iter_shard_block_ranges(
                quotas, shards, shard_range, seed
            ):
                block_sources = np.repeat(source_ids, counts)
                positions = np.arange(counts.sum()) + np.repeat(
                    starts - (np.cumsum(counts) - counts), counts
                )
                block_ids = (
                    positions * strides[block_sources] + shifts[block_sources]
                ) % quotas[block_sources]
                shard_ids = np.full(len(block_ids), shard, np.int32)
                yield pa.record_batch(
                    {
                        "source_number": block_sources,
                        "block": block_ids,
                        "shard": shard_ids,
                    }
                )

    return spark.range(shards).mapInArrow(
        assign_blocks, "source_number bigint, block bigint, shard int"
    )


def _iter_shard_block_ranges(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple]:
    """Yield the block ranges of each non-empty shard in ``shard_range`` as ``(shard, source_ids, starts, counts)``."""
    total_blocks = int(quotas.sum())

    def split(
        low: int,
        high: int,
        source_ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple]:
        if high <= shard_range.start or low >= shard_range.stop or not counts.any():
            return
        source_ids, starts, counts = (
            values[counts > 0] for values in (source_ids, starts, counts)
        )
        if high - low == 1:
            yield low, source_ids, starts, counts
            return
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        yield from split(low, middle, source_ids, starts, left_counts)
        yield from split(
            middle, high, source_ids, starts + left_counts, counts - left_counts
        )

    return split(0, shards, np.arange(len(quotas)), np.zeros_like(quotas), quotas)


def _permutation_params(quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a stride and a shift per source. Each stride is coprime with its quota, so it visits every block once."""
    rng = np.random.default_rng(seed)
    sizes = np.maximum(quotas, 1)
    strides = rng.integers(sizes)
    shifts = rng.integers(sizes)
    while (not_coprime := np.gcd(strides, sizes) > 1).any():
        strides[not_coprime] = rng.integers(sizes[not_coprime])
    return strides, shifts


def _allocate_sources(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> list[SourceAllocation]:
    source_stats = (
        doc_sizes.groupBy("unit.source")
        .agg(F.count("*"), F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them before weighting them"
        )
    source_stats.sort(key=lambda row: (row[0] is None, row[0]))
    sizes = [size for _, _, size in source_stats]
    if isinstance(weights, Mapping):
        source_weights = [weights.get(name, 0) for name, _, _ in source_stats]
    else:
        source_weights = [weight for _, weight in zip(source_stats, cycle(weights))]
    targets = compute_capped_targets(
        sizes, source_weights, budget * sum(sizes), max_epochs
    )
    return [
        SourceAllocation(*row, target) for row, target in zip(source_stats, targets)
    ]


def _broadcast_sources(
    spark: SparkSession, sources: Sequence[SourceAllocation]
) -> DataFrame:
    columns = {
        "source": pa.array([source.name for source in sources], pa.string()),
        "source_number": pa.array(range(len(sources)), pa.int64()),
        "documents": pa.array([source.documents for source in sources], pa.int64()),
        "source_size": pa.array([source.size for source in sources], pa.int64()),
        "target": pa.array([source.target for source in sources], pa.float64()),
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _build_source_streams(
    doc_sizes: DataFrame, sources: Sequence[SourceAllocation], seed: int
) -> DataFrame:
    """Sample documents per source and epoch. ``middle`` is the offset of a document's midpoint in its source's stream.

    A stream stops at the first document that does not fit. Shorter documents then fill the gap, and the one that ends
    closest to the target is added last. Length bias therefore affects less than two documents' worth of each source.

    Each stream is bucketed in proportion to its source's document count, so a source can be of any size.
    """
    spark = doc_sizes.sparkSession
    buckets_per_doc = (
        _BUCKETS_PER_PARTITION
        * shuffle_partitions(spark)
        / max(sum(source.documents for source in sources), 1)
    )
    eligible = doc_sizes.filter("size > 0").join(
        _broadcast_sources(spark, sources),
        F.expr("unit.source <=> source and target > 0"),
    )
    candidates = (
        eligible.selectExpr(
            "*", "explode(sequence(0, int(ceil(target / source_size)) - 1)) as epoch"
        )
        .withColumn("draw", uniform(seed, "stream order", "unit", "epoch"))
        .withColumn(
            "bucket", F.expr(f"int(draw * ceil(documents * {buckets_per_doc!r}D))")
        )
        .selectExpr(*_PENDING_COLUMNS, "0L as filled")
    )
    first_pass, overflow = _fill_streams(candidates)
    second_pass, remaining = _fill_streams(overflow)
    final_candidates = remaining.withColumnRenamed("filled", "start").filter(
        "start + size / 2 < target"
    )
    final_docs = first_per_group(
        final_candidates,
        ["source_number"],
        [F.expr("abs(start + size - target)"), "draw", "unit"],
    )
    sampled = first_pass.unionByName(second_pass).unionByName(final_docs)
    return sampled.selectExpr(
        "source_number", "unit", "epoch", "start + size / 2 as middle"
    )


def _fill_streams(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append documents to each stream from its ``filled`` offset while they fit, skipping any larger than the gap.

    Returns the appended documents with their ``start`` offset, and the remaining ones with ``filled`` updated.
    """
    flagged = pending.withColumn("too_long", F.expr("filled + size > target"))
    with_offsets = _with_start_offsets(
        flagged, "source_number", ["too_long", "epoch", "bucket"]
    )
    positioned = materialize(
        with_offsets.selectExpr(*_PENDING_COLUMNS, "filled + start as start")
    )
    fits = F.expr("start + size <= target")
    remaining = positioned.filter(~fits)
    # Safe to broadcast: one row per source, so at most MAX_SOURCES rows.
    end_offsets = F.broadcast(
        remaining.groupBy("source_number").agg(F.min("start").alias("filled"))
    )
    return positioned.filter(fits), remaining.drop("start").join(
        end_offsets, "source_number"
    )


def _shuffle_within_shards(df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each ``unit, epoch, shard`` row a ``position`` in a random ordering of its shard."""
    num_buckets = math.ceil(
        _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession) / shards
    )
    with_sort_key = df.withColumn("draw", uniform(seed, "shard order", "unit", "epoch"))
    bucketed = with_sort_key.selectExpr(
        "*", f"int(draw * {num_buckets}) as bucket", "1 as size"
    )
    return _with_start_offsets(bucketed, "shard", ["bucket"]).selectExpr(
        "unit", "epoch", "shard", "start as position"
    )


def _with_start_offsets(
    df: DataFrame, group_col: str, bucket_cols: Sequence[str]
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per ``group_col``, ordered by ``bucket_cols``, draw and unit.

    Each bucket is summed in its own window partition, then offset by the total size of the preceding buckets.
    """

    def prefix_sum(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("size")

    bucket_key = [group_col, *bucket_cols]
    bucket_totals = df.groupBy(*bucket_key).agg(F.sum("size").alias("size"))
    with_offsets = df.join(
        bucket_totals.select(
            *bucket_key, prefix_sum([group_col], bucket_cols).alias("before")
        ),
        bucket_key,
    )
    return with_offsets.withColumn(
        "start", F.col("before") + prefix_sum(bucket_key, ["draw", "unit"])
    )
