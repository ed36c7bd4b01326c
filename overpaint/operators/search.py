"""Nearest-neighbor search over chunks by cosine similarity.

A small index is broadcast, so the queries are never shuffled. A larger one is clustered into cells and stored once.
Each query first probes the blocks of its nearest cells to establish a score threshold, then those of all other cells
whose upper bound meets that threshold. Only cells probed by at least one query are shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from overpaint.functions.arrow import to_numpy, to_nullable_arrow
from overpaint.functions.vectors import (
    Directions,
    find_top_k_matches,
    top_k_per_query,
    hit_rank,
    is_valid_embedding,
    take_top_k,
)
from overpaint.operators.batches import map_batches, rows_per_slice, slice_batches
from overpaint.operators.cells import Cells, embeddings_to_binary, store_cells
from overpaint.operators.joins import lookup_join
from overpaint.operators.recall import RecallTarget, calibrate_pruning_factor
from overpaint.runtime import cached, materialize, scratch_location, shuffle_partitions
from overpaint.schemas import EMBEDDING_SIZE

# A task prunes its buffered hits to the top k per query each time the buffer grows by this many bytes.
_PENDING_HIT_BYTES = 32 << 20
# Below this many queries, replicating a block is not worth the cost, even if cores are idle.
_MIN_QUERIES_PER_SHARD = 1024


@dataclass(frozen=True)
class SearchLimits:
    """The broadcast threshold and, for larger indexes, the maximum chunks per block and an optional cell count.

    A block probed by more than ``block_queries`` queries is searched by multiple tasks.
    """

    broadcast_bytes: int = 64 << 20
    block_rows: int = 16_384
    cells: int | None = None
    block_queries: int = 16_384


class _ChunkBlock:
    """Chunks held in a task's memory, sorted by ID."""

    def __init__(self, chunks: pa.Table) -> None:
        self.chunks = chunks.sort_by("chunk_id").combine_chunks()

    @cached_property
    def vectors(self) -> Directions:
        return Directions.from_arrow(self.chunks["embedding"])

    def best(self, queries: Directions, k: int) -> tuple[pa.Table, int]:
        """Return each query's top ``k`` chunks with their ``score``, in query order, and the hit count per query."""
        indices, scores = find_top_k_matches(queries, self.vectors, k)
        hits = self.chunks.drop_columns("embedding").take(indices.ravel())
        return hits.append_column("score", pa.array(scores.ravel())), indices.shape[1]

    def ahead_of(
        self, queries: Directions, own_scores: np.ndarray, own_ids: np.ndarray
    ) -> np.ndarray:
        """Count the chunks in this block that outrank each query's own chunk."""
        scores = queries.cosines(self.vectors)
        thresholds = own_scores[:, None]
        id_cutoffs = np.searchsorted(to_numpy(self.chunks["chunk_id"]), own_ids)[
            :, None
        ]
        return np.where(
            np.arange(len(self.chunks)) < id_cutoffs,
            scores >= thresholds,
            scores > thresholds,
        ).sum(axis=1)


# Pairs of (query row indices, chunks of a cell that those queries probe) within one block.
_QueryBlockPairs = Iterator[tuple[np.ndarray, _ChunkBlock]]
_BlockSearchFn = Callable[[pa.Table, _QueryBlockPairs], pa.Table | None]


class VectorIndex(ABC):
    """A reusable search index over chunks, created by :func:`prepare_index`."""

    def __init__(self, fields: Sequence[str]) -> None:
        self._hit_names = ["chunk_id", "score", *fields]
        fields_ddl = "".join(f", {name} string" for name in fields)
        self._hits = f"hits array<struct<chunk_id string, score double{fields_ddl}>>"

    def nearest(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Replace each query's ``embedding`` with ``hits``: its top ``k`` chunks by descending score, then by ID.

        A query with an invalid embedding gets no hits. Each query's results are independent of the other queries.
        """
        valid_or_null = F.when(is_valid_embedding("embedding"), F.col("embedding"))
        return self._nearest(queries_df.withColumn("embedding", valid_or_null), k)

    @abstractmethod
    def own_ranks(self, queries_df: DataFrame) -> DataFrame:
        """For each (own_id, own_embedding, embedding) query, return its own chunk's 1-based rank as ``own_rank``."""

    @abstractmethod
    def _nearest(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Implement :meth:`nearest` for embeddings that are either valid or null."""


def prepare_index(
    records_df: DataFrame,
    fields: Sequence[str] = (),
    limits: SearchLimits = SearchLimits(),
    location: str | None = None,
    target: RecallTarget | None = None,
) -> VectorIndex:
    """Build a broadcast or cell index, depending on size. Records need a unique ``chunk_id`` and a valid ``embedding``.

    Hits include the text columns in ``fields``. A large index is stored at ``location``, or in scratch space by
    default. An existing index at ``location`` is reused as is. Searches are exact unless a recall ``target`` is given.
    """
    spark = records_df.sparkSession
    chunks_df = records_df.select("chunk_id", "embedding", *fields)

    def open_cell_index(cells: Cells) -> CellIndex:
        pruning_factor = (
            calibrate_pruning_factor(spark, cells, target) if target else 1.0
        )
        return CellIndex(spark, fields, cells, pruning_factor, limits.block_queries)

    if location and (cells := Cells.load(spark, location)):
        return open_cell_index(cells)
    text_bytes = f"octet_length(concat_ws('', {', '.join(['chunk_id', *fields])}))"
    with cached(chunks_df):
        size, total_text_bytes, max_text_bytes = chunks_df.selectExpr(
            "count(*)", f"sum({text_bytes})", f"max({text_bytes})"
        ).first()
        if (
            size
            and total_text_bytes + size * 4 * EMBEDDING_SIZE > limits.broadcast_bytes
        ):
            location = location or scratch_location(spark, "cells")
            return open_cell_index(
                store_cells(chunks_df, location, limits.block_rows, limits.cells)
            )
        return _BroadcastIndex(
            fields,
            spark.sparkContext.broadcast(_ChunkBlock(chunks_df.toArrow())),
            size,
            max_text_bytes or 0,
        )


def approximate_nearest(
    queries_df: DataFrame,
    records_df: DataFrame,
    k: int,
    recall: float = 0.95,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Like :meth:`VectorIndex.nearest`, but also prune cells that are unlikely to contain a hit. Scores stay exact.

    Pruning is calibrated on the index alone, using its chunks as queries, to meet the target ``recall``.
    See :func:`calibrate_pruning_factor`.
    """
    index = prepare_index(
        records_df,
        limits=replace(limits, broadcast_bytes=-1),
        target=RecallTarget(k, recall),
    )
    return index.nearest(queries_df, k)


class _BroadcastIndex(VectorIndex):
    """An index small enough to broadcast in full to every task."""

    def __init__(
        self,
        fields: Sequence[str],
        broadcast_block: Broadcast,
        size: int,
        max_text_bytes: int,
    ) -> None:
        super().__init__(fields)
        self._shared = broadcast_block
        self._size = size
        self._longest_text = max_text_bytes

    def own_ranks(self, queries_df: DataFrame) -> DataFrame:
        broadcast_block = self._shared

        def rank_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            return {
                "own_rank": broadcast_block.value.ahead_of(*_score_own_chunks(batch))
                + 1
            }

        embedding_cols = ["embedding", "own_embedding"]
        return map_batches(
            queries_df,
            rank_batch,
            "own_rank int",
            drops=embedding_cols,
            values_per_row=self._size,
        )

    def _nearest(self, queries_df: DataFrame, k: int) -> DataFrame:
        broadcast_block = self._shared
        hit_cols = self._hit_names

        def search_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            hits, hits_per_query = broadcast_block.value.best(
                Directions.from_arrow(batch["embedding"].drop_null()), k
            )
            return {
                "hits": _build_hit_lists(
                    hits,
                    hit_cols,
                    to_numpy(batch["embedding"].is_valid()) * hits_per_query,
                )
            }

        # Each query produces one score per chunk, plus the text of its hits.
        values_per_row = self._size + k * self._longest_text // 8
        return map_batches(
            queries_df,
            search_batch,
            self._hits,
            drops=["embedding"],
            values_per_row=values_per_row,
        )


class CellIndex(VectorIndex):
    """A stored index clustered into cells. The ``comparisons`` accumulator counts the query-chunk pairs scored."""

    def __init__(
        self,
        spark: SparkSession,
        fields: Sequence[str],
        cells: Cells,
        pruning_factor: float,
        block_queries: int,
    ) -> None:
        super().__init__(fields)
        self._reach = pruning_factor
        self.comparisons = spark.sparkContext.accumulator(0)
        self._cells = spark.sparkContext.broadcast(cells)
        self._chunks = cells.chunks(spark)
        self._fields = fields
        self._block_queries = block_queries

    def own_ranks(self, queries_df: DataFrame) -> DataFrame:
        def prepare_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
            return {
                "embedding": embeddings_to_binary(batch["embedding"]),
                "_bar": _score_own_chunks(batch)[1],
            }

        def count_higher_ranked(
            queries: pa.Table, query_cell_pairs: _QueryBlockPairs
        ) -> pa.Table:
            own_scores = to_numpy(queries["_bar"])
            own_ids = to_numpy(queries["own_id"])
            vectors = Directions.from_arrow(queries["embedding"])
            counts = np.zeros(len(queries), np.int64)
            for rows, cell in query_cell_pairs:
                counts[rows] += cell.ahead_of(
                    vectors[rows], own_scores[rows], own_ids[rows]
                )
            return pa.table({"_query": queries["_query"], "ahead": counts})

        serialized_df = map_batches(
            queries_df,
            prepare_batch,
            "embedding binary, _bar double",
            drops=["embedding", "own_embedding"],
        )
        keyed_df = materialize(
            serialized_df.withColumn("_query", F.monotonically_increasing_id())
        )
        probes_df = self._visits(
            keyed_df.select("_query", "own_id", "embedding", "_bar")
        )
        counts_df = self._searched(
            probes_df, (), count_higher_ranked, "_query bigint, ahead bigint"
        )
        ranks_df = counts_df.groupBy("_query").agg(
            F.expr("int(sum(ahead) + 1) as own_rank")
        )
        return (
            keyed_df.join(ranks_df, "_query", "left")
            .drop("_query", "embedding", "_bar")
            .fillna({"own_rank": 1})
        )

    def _nearest(self, queries_df: DataFrame, k: int) -> DataFrame:
        def serialize_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            valid_mask = to_numpy(batch["embedding"].is_valid())
            embeddings = batch["embedding"].drop_null()
            return {
                "embedding": (
                    to_nullable_arrow(embeddings_to_binary(embeddings), valid_mask)
                    if valid_mask.any()
                    else pa.nulls(len(batch))
                )
            }

        # Deduplicate queries by embedding hash so that repeated queries are searched only once.
        serialized_df = map_batches(
            queries_df, serialize_batch, "embedding binary", drops=["embedding"]
        )
        keyed_df = materialize(
            serialized_df.selectExpr("*", "sha2(embedding, 256) as _query")
        )
        distinct_df = (
            keyed_df.where("_query is not null")
            .select("_query", "embedding")
            .distinct()
        )

        # Cells are never empty, so probing the k nearest always yields a threshold, which prunes most other cells.
        initial_probes_df = self._visits(
            distinct_df.withColumn("_bar", F.lit(-np.inf)), k, at_home=True
        )
        initial_hits_df = materialize(
            _top_k_hits(self._candidates(initial_probes_df, k), k)
        )
        thresholds_df = initial_hits_df.where(f"place = {k}").selectExpr(
            "_query", "score as _bar"
        )
        remaining_hits_df = self._candidates(
            self._visits(distinct_df.join(thresholds_df, "_query"), k), k
        )

        sorted_hits = F.sort_array(
            F.collect_list(F.struct("place", F.struct(*self._hit_names).alias("hit")))
        )
        top_hits_df = _top_k_hits(
            initial_hits_df.drop("place").unionByName(remaining_hits_df), k
        )
        hit_lists_df = materialize(
            top_hits_df.groupBy("_query").agg(sorted_hits["hit"].alias("hits"))
        )
        results_df = lookup_join(keyed_df.drop("embedding"), hit_lists_df, ["_query"])
        return results_df.drop("_query").withColumn(
            "hits", F.expr("coalesce(hits, array())")
        )

    def _candidates(self, probes_df: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` chunks for each probe, excluding any below its score threshold."""
        hit_cols = self._hit_names

        def search_block(
            queries: pa.Table, query_cell_pairs: _QueryBlockPairs
        ) -> pa.Table | None:
            top_scores = to_numpy(queries["_bar"])[:, None].repeat(k, axis=1)
            vectors = Directions.from_arrow(queries["embedding"])
            hit_buffer = []
            pending_bytes = 0
            for query_rows, cell in query_cell_pairs:
                if not len(
                    rows := vectors.contenders(
                        query_rows, cell.vectors, top_scores[query_rows, 0]
                    )
                ):
                    continue
                hits, hits_per_query = cell.best(vectors[rows], k)
                scores = to_numpy(hits["score"]).reshape(-1, hits_per_query)
                top_scores[rows] = np.sort(np.hstack([top_scores[rows], scores]))[
                    :, -k:
                ]
                meets_threshold = (scores >= top_scores[rows, :1]).ravel()
                hit_buffer.append(
                    hits.append_column("query", [rows.repeat(hits_per_query)]).filter(
                        meets_threshold
                    )
                )
                if (
                    pending_bytes := pending_bytes + hit_buffer[-1].nbytes
                ) > _PENDING_HIT_BYTES:
                    hit_buffer = [top_k_per_query(pa.concat_tables(hit_buffer), k)]
                    pending_bytes = 0
            if not hit_buffer:
                return None
            top_hits = top_k_per_query(pa.concat_tables(hit_buffer), k)
            return top_hits.select(hit_cols).add_column(
                0, "_query", queries["_query"].take(top_hits["query"])
            )

        fields_ddl = "".join(f", {name} string" for name in self._fields)
        return self._searched(
            probes_df,
            self._fields,
            search_block,
            f"_query string, chunk_id string, score double{fields_ddl}",
        )

    def _visits(
        self, queries_df: DataFrame, num_nearest: int = 0, at_home: bool = False
    ) -> DataFrame:
        """Return one probe row per query and ``block``, listing the ``cells`` that may meet the threshold ``_bar``.

        If ``at_home``, probe the query's ``num_nearest`` nearest cells; otherwise select from the remaining cells.
        """
        broadcast_cells = self._cells
        pruning_factor = self._reach

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = broadcast_cells.value
            for batch in slice_batches(batches, int(cells.block_counts.sum())):
                similarities = Directions.from_arrow(batch["embedding"]).cosines(
                    cells.centroids
                )
                is_nearest = np.zeros(similarities.shape, bool)
                np.put_along_axis(
                    is_nearest,
                    take_top_k(similarities.copy(), num_nearest)[0],
                    True,
                    axis=1,
                )
                thresholds = to_numpy(batch["_bar"])[:, None]
                probes = cells.visits(
                    is_nearest
                    if at_home
                    else ~is_nearest
                    & (cells.bounds(similarities, pruning_factor) >= thresholds)
                )
                for part in slice_batches(iter([probes]), batch.nbytes // len(batch)):
                    queries = batch.take(part["row"])
                    yield queries.append_column("block", part["block"]).append_column(
                        "cells", part["cells"]
                    )

        return materialize(
            queries_df.mapInArrow(
                route_queries,
                f"{queries_df.schema.toDDL()}, block bigint, cells array<int>",
            )
        )

    def _searched(
        self,
        probes_df: DataFrame,
        fields: Sequence[str],
        search_fn: _BlockSearchFn,
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each block's probes, sharding hot blocks across tasks to mitigate skew."""
        comparisons = self.comparisons
        keys = ("block", "share")

        def iter_query_cell_pairs(
            queries: pa.Table, chunks: pa.Table
        ) -> _QueryBlockPairs:
            cell_lists = queries["cells"].combine_chunks()
            query_rows = to_numpy(cell_lists.value_parent_indices())
            chunk_rows_by_cell = _group_indices_by_value(to_numpy(chunks["cell"]))
            chunks = chunks.drop_columns([*keys, "cell"]).combine_chunks()
            for cell_id, indices in _group_indices_by_value(
                to_numpy(cell_lists.flatten())
            ).items():
                cell = _ChunkBlock(chunks.take(chunk_rows_by_cell[cell_id]))
                comparisons.add(len(indices) * len(cell.chunks))
                step = max(1, rows_per_slice(max(len(cell.chunks), EMBEDDING_SIZE)))
                yield from (
                    (query_rows[indices[start : start + step]], cell)
                    for start in range(0, len(indices), step)
                )

        def search_group(queries: pa.Table, chunks: pa.Table) -> pa.Table:
            # Both sides are distributed by hash, so a group may have no queries or no chunks.
            result = (
                search_fn(queries, iter_query_cell_pairs(queries, chunks))
                if len(queries) and len(chunks)
                else None
            )
            return (
                arrow_schema.empty_table()
                if result is None
                else result.cast(arrow_schema)
            )

        spark = probes_df.sparkSession
        use_large_types = (
            spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
            == "true"
        )
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema), prefers_large_types=use_large_types
        )
        probes_per_core = probes_df.count() // spark.sparkContext.defaultParallelism
        shard_size = min(
            self._block_queries, max(probes_per_core, _MIN_QUERIES_PER_SHARD)
        )
        shard_counts_df = F.broadcast(
            probes_df.groupBy("block").agg(
                F.expr(f"ceil(count(*) / {shard_size}) as shares")
            )
        )
        salted_df = probes_df.join(shard_counts_df, "block").withColumn(
            "share", F.expr("pmod(xxhash64(_query), shares)")
        )
        probed_cells_df = F.broadcast(
            probes_df.selectExpr("explode(cells) as cell").distinct()
        )
        chunks_df = self._chunks.select(
            "cell", "block", "chunk_id", "embedding", *fields
        ).join(probed_cells_df, "cell", "semi")
        replicated_df = chunks_df.join(shard_counts_df, "block").withColumn(
            "share", F.expr("explode(sequence(0L, shares - 1))")
        )
        # These partitions are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
        left_df, right_df = (
            df.drop("shares").repartition(shuffle_partitions(spark), *keys)
            for df in (salted_df, replicated_df)
        )
        return (
            left_df.groupBy(*keys)
            .cogroup(right_df.groupBy(*keys))
            .applyInArrow(search_group, schema)
        )


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    return hits_df.withColumn("place", hit_rank("_query")).where(f"place <= {k}")


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return dict(zip(values[order[starts]].tolist(), np.split(order, starts[1:])))


def _score_own_chunks(
    batch: pa.RecordBatch,
) -> tuple[Directions, np.ndarray, np.ndarray]:
    queries = Directions.from_arrow(batch["embedding"])
    return (
        queries,
        queries.paired_cosines(Directions.from_arrow(batch["own_embedding"])),
        to_numpy(batch["own_id"]),
    )


def _build_hit_lists(
    hits: pa.Table, hit_cols: Sequence[str], lengths: np.ndarray
) -> pa.ListArray:
    values = pa.StructArray.from_arrays(
        [hits[name].combine_chunks() for name in hit_cols], hit_cols
    )
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
