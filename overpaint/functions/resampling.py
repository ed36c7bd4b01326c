"""Resize and blur image batches. Each operation is separable and runs as one matrix multiplication per axis."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Maximum values cast to float at a time, to avoid converting a full-resolution scan all at once.
_MAX_VALUES_PER_STRIP = 4 << 20
# Cache thumbnail weights, which cost more to compute than to apply. Full-resolution weights would waste memory.
_MAX_CACHED_WEIGHTS = 4096

ResamplingKernel = Callable[[np.ndarray], np.ndarray]


def _triangle(distance: np.ndarray) -> np.ndarray:
    return np.maximum(0, 1 - np.abs(distance))


def _lanczos3(distance: np.ndarray) -> np.ndarray:
    weights = np.zeros_like(distance)
    in_support = np.abs(distance) < 3
    weights[in_support] = np.sinc(distance[in_support]) * np.sinc(
        distance[in_support] / 3
    )
    return weights


def _resampling_weights(
    window: ResamplingKernel,
    centers: np.ndarray,
    old: int | np.ndarray,
    new: int,
    output_indices: np.ndarray,
) -> np.ndarray:
    """Return each output's weights over the pixels at ``centers`` when resizing ``[0, old)`` to ``new`` pixels."""
    scale = old / new
    weights = window(
        (centers - (output_indices[:, None] + 0.5) * scale) / np.maximum(scale, 1)
    )
    weights = weights * ((centers > 0) & (centers < old))
    return weights / weights.sum(axis=-1, keepdims=True)


def _axis_weights(
    window: ResamplingKernel, old: int, new: int, kept: int
) -> np.ndarray:
    """Return the weights for resizing a full axis and center-cropping it to ``kept`` pixels."""
    compute = (
        _cached_axis_weights
        if old * kept <= _MAX_CACHED_WEIGHTS
        else _compute_axis_weights
    )
    return compute(window, old, new, kept)


def _compute_axis_weights(
    window: ResamplingKernel, old: int, new: int, kept: int
) -> np.ndarray:
    return _resampling_weights(
        window, np.arange(old) + 0.5, old, new, (new - kept) // 2 + np.arange(kept)
    )


_cached_axis_weights = lru_cache(maxsize=2048)(_compute_axis_weights)


def _resample_horizontal(images: np.ndarray, weights: np.ndarray) -> np.ndarray:
    height = images.shape[2]
    strip_height = max(1, _MAX_VALUES_PER_STRIP * height // images.size)
    if strip_height >= height:
        return images.astype(np.float64, order="C") @ weights.mT
    strips = (
        images[:, :, top : top + strip_height].astype(np.float64, order="C")
        for top in range(0, height, strip_height)
    )
    return np.concatenate([strip @ weights.mT for strip in strips], axis=2)


def to_bytes(values: np.ndarray) -> np.ndarray:
    """Round and clip values to ``uint8``."""
    rounded = np.rint(values)
    return rounded.clip(0, 255, out=rounded).astype(np.uint8)


def resize_to_square(images: np.ndarray, side: int) -> np.ndarray:
    """Resize images to a square with antialiased bilinear interpolation, returning unrounded floats."""
    if images.shape[2:] == (side, side):
        return images.astype(np.float64, order="C")
    y_weights, x_weights = (
        _axis_weights(_triangle, old, side, side) for old in images.shape[2:]
    )
    return y_weights @ _resample_horizontal(images, x_weights)


def crop_and_resize(images: np.ndarray, boxes: np.ndarray, side: int) -> np.ndarray:
    """Crop each image to its ``(top, left, height, width)`` box and resize it as in :func:`resize_to_square`."""
    top, left, height, width = boxes.T
    y_weights = _span_weights(top, height, images.shape[2], side)
    x_weights = _span_weights(left, width, images.shape[3], side)
    return y_weights @ _resample_horizontal(images, x_weights)


def _span_weights(
    starts: np.ndarray, lengths: np.ndarray, old: int, new: int
) -> np.ndarray:
    """Return resize weights for one axis span per image. Spans often repeat in small images, so deduplicate first."""
    _, unique_indices, inverse_indices = np.unique(
        starts.astype(np.int64) * (old + 1) + lengths,
        return_index=True,
        return_inverse=True,
    )
    starts = starts[unique_indices, None, None, None]
    lengths = lengths[unique_indices, None, None, None]
    return _resampling_weights(
        _triangle, np.arange(old) + 0.5 - starts, lengths, new, np.arange(new)
    )[inverse_indices]


def center_crop(images: np.ndarray, side: int) -> np.ndarray:
    """Resize the shorter edge to ``side`` with a Lanczos filter and return the central square as ``uint8``."""
    short_side = min(images.shape[2:])
    y_weights, x_weights = (
        _axis_weights(_lanczos3, old, old * side // short_side, side)
        for old in images.shape[2:]
    )
    return to_bytes(y_weights @ to_bytes(_resample_horizontal(images, x_weights)))


def nearest(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize images with nearest-neighbour interpolation."""
    sizes = zip(images.shape[-2:], (height, width))
    rows, columns = ((2 * np.arange(new) + 1) * old // (2 * new) for old, new in sizes)
    return images[..., rows[:, None], columns]


def gaussian_blur(images: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian blur to square images, using symmetric padding at the edges."""
    weights = _blur_weights(images.shape[-1], sigma)
    return weights @ images @ weights.T


@lru_cache(maxsize=8)
def _blur_weights(side: int, sigma: float) -> np.ndarray:
    radius = round(4 * sigma)
    if radius == 0:
        return np.eye(side)
    offsets = np.arange(-radius, radius + 1)
    kernel = np.exp(-0.5 * (offsets / sigma) ** 2)
    output_indices = np.arange(side)[:, None]
    wrapped_indices = (output_indices + offsets) % (2 * side)
    weights = np.zeros((side, side))
    np.add.at(
        weights,
        (output_indices, np.minimum(wrapped_indices, 2 * side - 1 - wrapped_indices)),
        kernel / kernel.sum(),
    )
    return weights
