"""Key-ordered sharding into near-equal sizes, using range partitioning on sampled splitters.

Keys are sampled with probability proportional to record size, and the sample's quantiles become the boundaries of many
small ranges. Range statistics are then computed over all records. A range that is too large for a task, or straddles
an ideal shard boundary, is resampled and split again. Each shard consists of consecutive ranges.

Only the splitters and one row of totals per range are collected to the driver. The rest uses built-in Spark functions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overpaint.functions.draws import uniform
from overpaint.llm.texts import array_literal, pack_rows, unpack_rows
from overpaint.runtime import materialize_with_metrics, shuffle_partitions

_MIN_RANGES, _RANGES_PER_SHARD = 1024, 4
# A range is too large for a task once it exceeds this multiple of the target size.
_MAX_RANGE_FACTOR = 6
_PARTS_PER_SUBDIVISION = 16
_SAMPLES_PER_RANGE = 16
# Records with the same key are ordered by a 63-bit identity hash. These sentinels sort before and after every hash.
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1
_RANGE_TOTALS = (
    "coalesce(sum(size), 0) as size",
    "coalesce(sum(records), 0) as records",
    "count(*) > 1 as divisible",
    "min(xxhash64(point.key)) <=> max(xxhash64(point.key)) as one_key",
)


@dataclass(frozen=True)
class _RangeStats:
    size: int = 0
    records: int = 0
    divisible: bool = False
    one_key: bool = False


def text_size_bytes(text: Column | str) -> Column:
    """Return a text's size in a shard: its UTF-8 bytes plus one separator. Null text counts as the separator only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key: Column,
    identity: Column,
    size: Column,
    scatter: bool = False,
    tolerance: float = 0.005,
    key_tolerance: float = 0.04,
    max_range_size: int = 1 << 30,
    seed: int = 42,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the record's zero-based position within its shard.

    Shards and slots are ordered by ``key``, an integer or a string, nulls first. Each shard's total ``size`` is within
    ``tolerance`` of an even split, plus or minus one record. A key whose records fill at most ``key_tolerance`` of a
    shard and fit in one range is treated as a single record; a larger key may be split by ``identity``. Records with
    the same key and identity are all kept and go to the same shard. A size that is null or below 1 counts as 1. Some
    shards stay empty if there are fewer records than shards, and all do if the input is empty.

    With ``scatter``, slots are shuffled within each range so that duplicate records are not read consecutively.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    point = F.struct(
        key.alias("key"), F.shiftright(F.xxhash64(identity), 1).alias("tie")
    )
    packed_df = pack_rows(df, point=point, size=F.greatest(size.cast("long"), F.lit(1)))
    aggregated_df = packed_df.groupBy("point").agg(
        F.sum("size").alias("size"), F.count("*").alias("records")
    )
    points_df, metrics = materialize_with_metrics(aggregated_df, *_RANGE_TOTALS)
    total_size = metrics["size"]

    splitters: list[dict] = []
    ranges = [
        _RangeStats(
            total_size, metrics["records"], metrics["divisible"], metrics["one_key"]
        )
    ]
    num_ranges = max(
        _MIN_RANGES,
        _RANGES_PER_SHARD * shards,
        math.ceil(2 * total_size / max_range_size),
    )
    size_limit = min(
        max_range_size,
        total_size * max(_MAX_RANGE_FACTOR / num_ranges, key_tolerance / shards),
    )
    split_counts = {0: num_ranges} if metrics["divisible"] else {}
    while split_counts:
        splitters = _refine_splitters(points_df, splitters, ranges, split_counts, seed)
        ranges = _compute_range_stats(points_df, splitters)
        split_counts = dict(
            _find_oversized_ranges(
                ranges, total_size / shards, (tolerance, key_tolerance), size_limit
            )
        )

    num_tasks = shuffle_partitions(df.sparkSession)
    assignments = array_literal(
        list(_assign_ranges(ranges, shards, num_tasks)),
        "array<struct<shard int, before bigint, task int>>",
    )
    assigned_df = packed_df.withColumn(
        "range", _range_index(packed_df, splitters)
    ).withColumn("place", F.get(assignments, "range"))
    partitioned_df = (
        assigned_df.select("*", "place.*")
        .repartitionById(num_tasks, "task")
        .withColumn("order", F.col("point"))
    )
    if scatter:
        occurrence = F.row_number().over(
            Window.partitionBy("task", "range", "point").orderBy("size")
        )
        partitioned_df = partitioned_df.withColumn(
            "order", F.xxhash64(F.lit(seed), "point", occurrence)
        )
    rank_in_range = F.row_number().over(
        Window.partitionBy("task", "range").orderBy("order")
    )
    return unpack_rows(
        partitioned_df.withColumn("slot", F.col("before") + rank_in_range - 1),
        "shard",
        "slot",
    )


def _range_index(df: DataFrame, splitters: list[dict]) -> Column:
    """Find each row's range index, the number of splitters at or before its point, by binary search."""
    bounds = array_literal(
        splitters, f"array<{df.schema['point'].dataType.simpleString()}>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("point"), index + step
        ).otherwise(index)

    steps = array_literal(
        [2**power for power in reversed(range(len(splitters).bit_length()))],
        "array<int>",
    )
    return F.aggregate(steps, F.lit(0), advance)


def _compute_range_stats(
    points_df: DataFrame, splitters: list[dict]
) -> list[_RangeStats]:
    stats_df = points_df.groupBy(_range_index(points_df, splitters).alias("range")).agg(
        *map(F.expr, _RANGE_TOTALS)
    )
    stats_by_range = {
        range_id: _RangeStats(*metrics) for range_id, *metrics in stats_df.collect()
    }
    return [
        stats_by_range.get(range_id, _RangeStats())
        for range_id in range(len(splitters) + 1)
    ]


def _find_oversized_ranges(
    ranges: Sequence[_RangeStats],
    shard_size: float,
    tolerances: tuple[float, float],
    size_limit: float,
) -> Iterator[tuple[int, int]]:
    """Yield the index and part count of each range to split. The second tolerance applies to single-key ranges."""
    for range_id, (stats, end) in enumerate(
        zip(ranges, accumulate(stats.size for stats in ranges))
    ):
        slack = tolerances[stats.one_key] * shard_size / 2
        next_boundary = math.ceil((end - stats.size + slack) / shard_size) * shard_size
        if stats.divisible and (stats.size > size_limit or next_boundary < end - slack):
            yield range_id, max(
                _PARTS_PER_SUBDIVISION, math.ceil(4 * stats.size / size_limit)
            )


def _refine_splitters(
    points_df: DataFrame,
    splitters: list[dict],
    ranges: Sequence[_RangeStats],
    split_counts: dict[int, int],
    seed: int,
) -> list[dict]:
    """Return the splitters, extended with the quantiles of a size-weighted sample of each range being split."""
    part_sizes = [
        stats.size / split_counts[range_id] if range_id in split_counts else None
        for range_id, stats in enumerate(ranges)
    ]
    indexed_df = points_df.withColumn("range", _range_index(points_df, splitters))
    sample_df = (
        indexed_df.withColumn(
            "part_size", F.get(array_literal(part_sizes, "array<double>"), "range")
        )
        .withColumn("draw", uniform(seed, f"splitters {len(splitters)}", "point"))
        .filter(f"draw * part_size / {_SAMPLES_PER_RANGE} < size")
        # Weight each sampled point by its size divided by its sampling probability.
        .selectExpr(
            "range",
            "point",
            f"greatest(size / part_size, 1 / {_SAMPLES_PER_RANGE}) as parts",
        )
        .selectExpr(
            "*", "sum(parts) over (partition by range order by point) as reached"
        )
    )
    quantiles_df = sample_df.selectExpr(
        "range",
        "reached",
        "point.*",
        "floor(reached) - floor(reached - parts) as passed",
    )

    quantile_counts: dict[int, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))
    for range_id, _, key, tie, count in sorted(
        quantiles_df.filter("passed > 0").collect(), key=lambda row: row[:2]
    ):
        quantile_counts[range_id][
            (
                (key, tie, tie + 1)
                if ranges[range_id].one_key
                else (key, _BEFORE_ALL, _AFTER_ALL)
            )
        ] += count
    merged = []
    for range_id in range(len(ranges)):
        for (key, lower, upper), count in quantile_counts[range_id].items():
            # A key or point that spans several quantiles gets its own range, so every split makes progress.
            merged += [
                {"key": key, "tie": tie}
                for tie in ((lower, upper) if count > 1 else (lower,))
            ]
        merged += splitters[range_id : range_id + 1]
    return merged


def _assign_ranges(
    ranges: Sequence[_RangeStats], shards: int, num_tasks: int
) -> Iterator[dict]:
    """Yield each range's shard and task, chosen by its midpoint, and its record offset within that shard."""
    total_size = sum(stats.size for stats in ranges)
    cumulative_size = 0
    shard_offsets: dict[int, int] = defaultdict(int)
    for stats in ranges:
        midpoint = (cumulative_size + stats.size / 2) / max(total_size, 1)
        shard, task = (
            min(int(midpoint * count), count - 1) for count in (shards, num_tasks)
        )
        yield {"shard": shard, "before": shard_offsets[shard], "task": task}
        shard_offsets[shard] += stats.records
        cumulative_size += stats.size
