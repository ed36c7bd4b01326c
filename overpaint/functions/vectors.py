"""Embedding validation and deterministic cosine similarity, independent of partitioning and batching."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from overpaint.functions.arrow import to_numpy
from overpaint.schemas import EMBEDDING_SIZE

_GRID_BITS = 26
# Coarse enough for a vector to tie with its scalar multiples, but much finer than the input precision.
_COSINE_DECIMALS = 13
# Upper bound on the absolute error of an approximate cosine similarity.
_APPROX_COSINE_ERROR = (EMBEDDING_SIZE + 4) * 2.0**-24
_SHORTLIST_QUERIES = 32
# Number of vectors cast to float64 at a time, to avoid converting an entire index at once.
_VECTORS_PER_BATCH = 1024


def is_valid_embedding(vector: str) -> Column:
    """Check that an array has exactly ``EMBEDDING_SIZE`` values, all finite and not all zero."""
    # array_contains returns null if there is no match and the array has a null, so one check rejects NaN and null.
    return F.expr(
        f"""(size({vector}) = {EMBEDDING_SIZE} and not array_contains({vector}, float('nan'))
             and greatest(array_max({vector}), -array_min({vector})) not in (0, float('inf'))) is true"""
    )


@dataclass(frozen=True)
class Directions:
    """Quantized vectors, scaled by a power of two and rounded to integers, with L2 norms up to 2**26.

    Their dot products are integers below 2**53, so floating-point summation is exact in any order. Equal vectors
    therefore get identical cosine similarities across batches and machines, and ties can be broken by id.
    Quantization changes a similarity by about 1e-8, which is below the precision of the stored floats.

    Quantized float32 inputs are exactly representable in float32 and are stored that way. Exact scoring uses float64.
    """

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Directions":
        """Quantize a matrix with one vector per row."""
        values = np.empty(
            vectors.shape, np.float32 if vectors.dtype == np.float32 else np.float64
        )
        norms = np.empty(len(vectors))
        for rows, batch in _iter_vector_batches(vectors):
            _, exponents = np.frexp(np.sqrt(np.vecdot(batch, batch)))
            quantized = np.rint(batch * np.ldexp(1.0, _GRID_BITS - exponents)[:, None])
            values[rows], norms[rows] = quantized, np.maximum(
                np.sqrt(np.vecdot(quantized, quantized)), 1
            )
        return cls(values, norms)

    @classmethod
    def from_arrow(cls, embeddings: pa.Array | pa.ChunkedArray) -> "Directions":
        """Quantize an Arrow column of float32 vectors, stored as lists or packed bytes."""
        return cls.of(
            to_numpy(embeddings).view(np.float32)
            if len(embeddings)
            else np.empty((0, EMBEDDING_SIZE))
        )

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, rows: np.ndarray | slice) -> "Directions":
        return Directions(self.values[rows], self.lengths[rows])

    def cosines(self, others: "Directions") -> np.ndarray:
        """Return the pairwise cosine similarity matrix against ``others``. Zero vectors always score 0."""
        left = self.values.astype(np.float64, copy=False)
        scores = np.empty((len(self), len(others)))
        for columns, batch in _iter_vector_batches(others.values):
            np.divide(
                left @ batch.T,
                self.lengths[:, None] * others.lengths[columns],
                out=scores[:, columns],
            )
        return scores.round(_COSINE_DECIMALS, out=scores)

    def rough_cosines(self, others: "Directions") -> np.ndarray:
        """Approximate :meth:`cosines` in float32, which is several times faster."""
        return self._unit @ others._unit.T

    def contenders(
        self, rows: np.ndarray, others: "Directions", thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the ``rows`` whose best similarity to ``others`` may meet their threshold, given the error bound."""
        return rows[
            (self._unit[rows] @ others._unit.T).max(axis=1)
            >= thresholds - 2 * _APPROX_COSINE_ERROR
        ]

    @cached_property
    def _unit(self) -> np.ndarray:
        return np.divide(
            self.values,
            self.lengths[:, None],
            out=np.empty(self.values.shape, np.float32),
        )

    def paired_cosines(self, others: "Directions") -> np.ndarray:
        """Return row-wise cosine similarities, equivalent to the diagonal of :meth:`cosines`."""
        dot_products = np.vecdot(self.values, others.values, dtype=np.float64)
        return (dot_products / (self.lengths * others.lengths)).round(_COSINE_DECIMALS)


def _iter_vector_batches(vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        rows = slice(start, start + _VECTORS_PER_BATCH)
        yield rows, vectors[rows].astype(np.float64, copy=False)


def find_top_k_matches(
    queries: Directions, candidates: Directions, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact cosine similarities of the top ``k`` candidates for each query.

    Only candidates whose approximate score could reach the top ``k`` are rescored. Ties go to the lowest index.
    """
    approx_scores = queries.rough_cosines(candidates)
    shape = (len(queries), min(k, len(candidates)))
    top_indices = np.empty(shape, np.intp)
    top_scores = np.empty(shape)
    for start in range(0, len(queries), _SHORTLIST_QUERIES):
        rows = slice(start, start + _SHORTLIST_QUERIES)
        kth_scores = take_top_k(approx_scores[rows].copy(), k)[1][:, -1:]
        rescore_mask = approx_scores[rows] >= (
            kth_scores - 2 * _APPROX_COSINE_ERROR
        ).astype(np.float32)
        shortlist = np.flatnonzero(rescore_mask.any(axis=0))
        exact_scores = np.where(
            rescore_mask[:, shortlist],
            queries[rows].cosines(candidates[shortlist]),
            -np.inf,
        )
        shortlist_indices, top_scores[rows] = take_top_k(exact_scores, k)
        top_indices[rows] = shortlist[shortlist_indices]
    return top_indices, top_scores


def top_k_per_query(hits: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows by ``score`` for each ``query`` index, breaking ties by lowest ``chunk_id``."""
    ranked = hits.sort_by(
        [("query", "ascending"), ("score", "descending"), ("chunk_id", "ascending")]
    )
    query_ids = to_numpy(ranked["query"])
    return ranked.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def hit_rank(query_col: str) -> Column:
    """Return each hit's 1-based rank within its query, ordered as in :func:`top_k_per_query`."""
    return F.row_number().over(
        Window.partitionBy(query_col).orderBy(
            F.desc("score"), F.asc_nulls_last("chunk_id")
        )
    )


def take_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` column indices and scores, breaking ties by lowest index. Mutates ``scores``."""
    rows = np.arange(len(scores))
    shape = (len(scores), min(k, scores.shape[1]))
    top_indices = np.empty(shape, np.intp)
    top_scores = np.empty(shape)
    for rank in range(shape[1]):
        top_indices[:, rank] = scores.argmax(axis=1)
        top_scores[:, rank] = scores[rows, top_indices[:, rank]]
        scores[rows, top_indices[:, rank]] = -np.inf
    return top_indices, top_scores
