"""Tests for per-task memory usage during vector search."""

import tracemalloc

import numpy as np

from overpaint.functions.vectors import Directions, find_top_k_matches


def test_top_k_search_is_exact_with_bounded_peak_memory():
    vectors = np.random.default_rng(0).normal(size=(20_000, 384)).astype(np.float32)
    queries = Directions.of(vectors[:8])
    tracemalloc.start()
    try:
        indices, similarities = find_top_k_matches(queries, Directions.of(vectors), 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * vectors.nbytes

    float64_vectors = Directions.of(vectors.astype(np.float64))
    expected = float64_vectors[:8].cosines(float64_vectors)
    assert (indices == np.argsort(-expected, kind="stable")[:, :5]).all()
    assert (similarities == np.take_along_axis(expected, indices, axis=1)).all()
    assert (
        queries.paired_cosines(Directions.of(vectors[8:16]))
        == expected[:, 8:16].diagonal()
    ).all()
