"""Tests that crops covering the same span of an axis reuse their resampling weights."""

import numpy as np

from overpaint.functions import resampling


def test_weights_are_computed_once_per_distinct_span(monkeypatch):
    images = np.random.default_rng(0).integers(0, 256, (60, 3, 9, 12), np.uint8)
    boxes = np.tile([[0, 1, 8, 10], [1, 1, 8, 10], [0, 0, 9, 12]], (20, 1))
    expected = [
        resampling.resize_to_square(
            image[None, :, top : top + height, left : left + width], 6
        )[0]
        for image, (top, left, height, width) in zip(images, boxes)
    ]
    original_triangle = resampling._triangle
    span_counts = []
    monkeypatch.setattr(
        resampling,
        "_triangle",
        lambda distance: span_counts.append(len(distance))
        or original_triangle(distance),
    )
    np.testing.assert_allclose(resampling.crop_and_resize(images, boxes, 6), expected)
    assert span_counts == [3, 2]
