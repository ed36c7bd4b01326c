"""Pixel operations on image batches. Parameters passed as arrays hold one value per image."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from overpaint.functions import resampling
from overpaint.functions.arrow import map_planes
from overpaint.settings import BlendSettings

# ImageNet RGB channel statistics, used to normalize model inputs.
CHANNEL_MEAN = np.array([0.485, 0.456, 0.406])[:, None, None]
CHANNEL_STD = np.array([0.229, 0.224, 0.225])[:, None, None]
# Channel weights for RGB-to-grayscale conversion.
_LUMA = np.array([0.299, 0.587, 0.114], np.float32)[:, None, None]
# Piecewise-linear colormap: breakpoints and their intensities for the red, green and blue channels.
_HEATMAP_COLORMAP = (
    ((0.35, 0.66, 0.89, 1.0), (0.0, 1.0, 1.0, 0.5)),
    ((0.125, 0.375, 0.64, 0.91), (0.0, 1.0, 1.0, 0.0)),
    ((0.0, 0.11, 0.34, 0.65), (0.5, 1.0, 1.0, 0.0)),
)
_HEATMAP_OPACITY = 0.4
_GRAIN_STREAM, _UNEVENNESS_STREAM = range(2)
MASK_WHITE_THRESHOLD = 128


def interleave(planes: np.ndarray) -> np.ndarray:
    """Transpose planes to the channels-last (NHWC) layout used to store image bytes."""
    return planes.transpose(0, 2, 3, 1)


def normalize(planes: np.ndarray) -> np.ndarray:
    """Convert pixel values in [0, 255] to tensors normalized by the channel mean and standard deviation."""
    tensors = planes * (1 / (255 * CHANNEL_STD))
    tensors -= CHANNEL_MEAN / CHANNEL_STD
    return tensors


def denormalize(tensors: np.ndarray) -> np.ndarray:
    """Convert normalized tensors back to uint8 pixel values."""
    return resampling.to_bytes((tensors * CHANNEL_STD + CHANNEL_MEAN) * 255)


def to_model_inputs(images: pa.StructArray, side: int) -> np.ndarray:
    """Resize valid images to a square, ignoring aspect ratio, and normalize them for the model."""
    return normalize(
        map_planes(images, lambda planes, _: resampling.resize_to_square(planes, side))
    )


def to_mask_targets(masks: pa.StructArray, side: int) -> np.ndarray:
    """Resize valid masks to a square and binarize them so that white pixels are true."""
    return map_planes(
        masks,
        lambda planes, _: resampling.nearest(planes[:, 0], side, side)
        >= MASK_WHITE_THRESHOLD,
    )


def _iter_seeded_rngs(seeds: np.ndarray, stream: int) -> Iterator[np.random.Generator]:
    """Yield the same RNG, reseeded with each well-mixed seed. This is much cheaper than creating one per image."""
    bit_generator = np.random.PCG64(stream)
    rng = np.random.Generator(bit_generator)
    state = bit_generator.state
    for seed in seeds.tolist():
        state["state"]["state"] = seed << 64 | seed
        bit_generator.state = state
        yield rng


def add_gaussian_noise(
    planes: np.ndarray, seeds: np.ndarray, sigma: float
) -> np.ndarray:
    """Add Gaussian noise with standard deviation ``sigma * 255``, then clip and truncate to uint8."""
    noise = np.empty(planes.shape, np.float32)
    for image_noise, rng in zip(noise, _iter_seeded_rngs(seeds, _GRAIN_STREAM)):
        rng.standard_normal(dtype=np.float32, out=image_noise)
    return (planes + noise * np.float32(sigma * 255)).clip(0, 255).astype(np.uint8)


def overpaint(
    top: np.ndarray,
    hidden: np.ndarray,
    alpha: np.ndarray,
    seeds: np.ndarray,
    settings: BlendSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Alpha-blend square ``top`` images over ``hidden``. Return the composites and hidden-layer visibility masks."""
    side = top.shape[-1]
    opacity = alpha[:, None, None, None]
    if settings.unevenness:
        rngs = _iter_seeded_rngs(seeds, _UNEVENNESS_STREAM)
        opacity_noise = np.stack([rng.random((1, side, side)) for rng in rngs]) * 2 - 1
        opacity = opacity + settings.unevenness * resampling.gaussian_blur(
            opacity_noise, settings.smoothing_sigma
        )
    opacity = opacity.clip(settings.min_opacity, settings.max_opacity)
    composites = (hidden + opacity * (top.astype(np.int16) - hidden)).astype(np.uint8)
    if settings.grain:
        composites = add_gaussian_noise(composites, seeds, settings.grain)
    is_visible = np.broadcast_to(
        opacity < settings.opaque_from, (len(top), 1, side, side)
    )
    return composites, is_visible * np.uint8(255)


def min_max_scale(maps: np.ndarray) -> np.ndarray:
    """Scale each map to [0, 1]. A constant map becomes all zeros."""
    shifted = maps - maps.min(axis=(1, 2), keepdims=True)
    value_range = shifted.max(axis=(1, 2), keepdims=True)
    return shifted / np.where(value_range > 0, value_range, 1)


def overlay_heatmap(planes: np.ndarray, heatmaps: np.ndarray) -> np.ndarray:
    """Overlay each image with a heatmap of the same size, colored from blue at 0 to red at 1."""
    colors = np.stack(
        [
            np.interp(heatmaps, breakpoints, levels)
            for breakpoints, levels in _HEATMAP_COLORMAP
        ],
        axis=1,
    )
    return resampling.to_bytes(
        (1 - _HEATMAP_OPACITY) * planes + _HEATMAP_OPACITY * 255 * colors
    )


def flip_horizontal(planes: np.ndarray, should_flip: np.ndarray) -> np.ndarray:
    """Horizontally flip the images for which ``should_flip`` is true."""
    return np.where(should_flip[:, None, None, None], planes[..., ::-1], planes)


def jitter_colors(
    planes: np.ndarray, factors: dict[str, np.ndarray], op_orders: np.ndarray
) -> np.ndarray:
    """Adjust brightness, contrast, saturation and hue, identified by their initials in ``factors`` and ``op_orders``."""
    images = planes.astype(np.float32, order="C")
    for step_ops in op_orders.astype("U4").view("U1").reshape(-1, 4).T:
        for op in np.unique(step_ops):
            mask = step_ops == op
            images[mask] = _adjust_color(
                images[mask], op, factors[op][mask, None, None, None].astype(np.float32)
            )
    return resampling.to_bytes(images)


def _adjust_color(images: np.ndarray, op: str, factor: np.ndarray) -> np.ndarray:
    if op == "h":
        return _adjust_hue(images, factor)
    baseline = 0 if op == "b" else (images * _LUMA).sum(axis=1, keepdims=True)
    if op == "c":
        baseline = baseline.mean(axis=(2, 3), keepdims=True)
    return (baseline + factor * (images - baseline)).clip(0, 255)


def _adjust_hue(images: np.ndarray, hue_shift: np.ndarray) -> np.ndarray:
    r, g, b = np.split(images, 3, axis=1)
    max_rgb = images.max(axis=1, keepdims=True)
    chroma = max_rgb - images.min(axis=1, keepdims=True)
    hue_numerator = np.select(
        [max_rgb == r, max_rgb == g], [g - b, b - r + 2 * chroma], r - g + 4 * chroma
    )
    hue_sector = (
        hue_numerator / np.where(chroma > 0, chroma, 1)
        + 6 * hue_shift
        + np.float32([5, 3, 1])[:, None, None]
    )
    hue_sector -= 6 * np.floor(hue_sector / 6)
    return max_rgb - chroma * np.minimum(hue_sector, 4 - hue_sector).clip(0, 1)


def rotate_and_shift(
    planes: np.ndarray, degrees: np.ndarray, shift_x: np.ndarray, shift_y: np.ndarray
) -> np.ndarray:
    """Rotate images about their center and translate them, using nearest-neighbor sampling and black fill."""
    num_images, channels, height, width = planes.shape
    angle = np.radians(degrees)[:, None, None]
    x = np.arange(width) + 0.5 - width / 2 - shift_x[:, None, None]
    y = np.arange(height)[:, None] + 0.5 - height / 2 - shift_y[:, None, None]
    columns = np.floor(x * np.cos(angle) + y * np.sin(angle) + width / 2).astype(
        np.intp
    )
    rows = np.floor(y * np.cos(angle) - x * np.sin(angle) + height / 2).astype(np.intp)
    in_bounds = (columns >= 0) & (columns < width) & (rows >= 0) & (rows < height)
    source_indices = (
        np.arange(num_images)[:, None, None] * height + rows
    ) * width + columns
    transformed = (
        planes.swapaxes(0, 1)
        .reshape(channels, -1)
        .take(source_indices, axis=1, mode="clip")
        * in_bounds
    )
    return np.ascontiguousarray(transformed.swapaxes(0, 1))


def erase_boxes(tensors: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Zero out one box per image. Each row of ``boxes`` is (top, left, height, width), and a box may be empty."""
    erased = tensors.copy()
    nonempty_indices = np.flatnonzero(boxes[:, 2:].all(axis=1))
    for image_index, (top, left, height, width) in zip(
        nonempty_indices, boxes[nonempty_indices].tolist()
    ):
        erased[image_index, :, top : top + height, left : left + width] = 0
    return erased
