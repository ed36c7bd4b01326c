"""Naive per-image reference implementations of the image and model math, sharing no code with the library."""

import colorsys
import math
import struct
import zlib
from functools import cache

import numpy as np

MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


def to_rgb_array(picture):
    """Convert an image struct to a (height, width, 3) array, or return None if it is unreadable."""
    if picture is None or None in picture.values():
        return None
    shape = picture["height"], picture["width"], picture["channels"]
    if (
        min(shape) < 1
        or shape[2] not in (1, 3, 4)
        or len(picture["data"]) != math.prod(shape)
    ):
        return None
    pixels = np.frombuffer(picture["data"], np.uint8).reshape(shape).astype(float)
    return pixels.repeat(3, axis=2) if shape[2] == 1 else pixels[..., :3]


def unpack_pixels(pixels, height, width):
    return np.frombuffer(pixels, np.uint8).reshape(height, width, -1).astype(float)


@cache
def _resize_matrix(old, new, lanczos):
    scale = old / new
    t = np.array(
        [
            [(j + 0.5 - (i + 0.5) * scale) / max(scale, 1) for j in range(old)]
            for i in range(new)
        ]
    )
    weights = (
        np.where(abs(t) < 3, np.sinc(t) * np.sinc(t / 3), 0)
        if lanczos
        else np.clip(1 - abs(t), 0, None)
    )
    return weights / weights.sum(axis=1, keepdims=True)


def stretch(picture, size=16):
    resized_x = np.einsum(
        "xw,hwc->hxc", _resize_matrix(picture.shape[1], size, False), picture
    )
    return np.einsum(
        "yh,hxc->yxc", _resize_matrix(picture.shape[0], size, False), resized_x
    )


def center_crop(picture, size=16):
    height, width = (
        length * size // min(picture.shape[:2]) for length in picture.shape[:2]
    )
    resized_x = (
        np.einsum("xw,hwc->hxc", _resize_matrix(picture.shape[1], width, True), picture)
        .round()
        .clip(0, 255)
    )
    resized = (
        np.einsum(
            "yh,hxc->yxc", _resize_matrix(picture.shape[0], height, True), resized_x
        )
        .round()
        .clip(0, 255)
    )
    top = (height - size) // 2
    left = (width - size) // 2
    return resized[top : top + size, left : left + size]


def tensor(picture):
    return ((picture / 255 - MEAN) / STD).transpose(2, 0, 1)


def mask_target(mask, size=16):
    height, width = mask.shape[:2]
    coords = [
        (int((i + 0.5) * height / size), int((j + 0.5) * width / size))
        for i in range(size)
        for j in range(size)
    ]
    return [float(mask[row, column, 0] >= 128) for row, column in coords]


def cropped(picture, draws):
    top, left = draws["crop_top"], draws["crop_left"]
    return stretch(
        picture[top : top + draws["crop_height"], left : left + draws["crop_width"]]
    )


def flipped(picture, draws):
    return picture[:, ::-1] if draws["flipped"] else picture


def recolored(picture, draws):
    for op in draws["color_order"]:
        gray = (picture @ [0.299, 0.587, 0.114])[..., None]
        if op == "h":
            hsv_pixels = [
                colorsys.rgb_to_hsv(*pixel) for pixel in picture.reshape(-1, 3).tolist()
            ]
            hue_shifted = [
                colorsys.hsv_to_rgb((hue + draws["hue"]) % 1, *rest)
                for hue, *rest in hsv_pixels
            ]
            picture = np.reshape(hue_shifted, picture.shape)
        else:
            name, baseline = {
                "b": ("brightness", 0),
                "c": ("contrast", gray.mean()),
                "s": ("saturation", gray),
            }[op]
            picture = np.clip(
                draws[name] * picture + (1 - draws[name]) * baseline, 0, 255
            )
    return picture


def turned(picture, draws):
    height, width = picture.shape[:2]
    cos = math.cos(math.radians(draws["angle"]))
    sin = math.sin(math.radians(draws["angle"]))
    result = np.zeros_like(picture)
    for y, x in np.ndindex(height, width):
        u = x + 0.5 - width / 2 - draws["shift_x"]
        v = y + 0.5 - height / 2 - draws["shift_y"]
        column = math.floor(u * cos + v * sin + width / 2)
        row = math.floor(v * cos - u * sin + height / 2)
        if 0 <= column < width and 0 <= row < height:
            result[y, x] = picture[row, column]
    return result


def apply_random_erasing(picture, draws):
    normalized = tensor(picture)
    if draws["erase_top"] is not None:
        top = draws["erase_top"]
        left = draws["erase_left"]
        normalized[
            :, top : top + draws["erase_height"], left : left + draws["erase_width"]
        ] = 0
    return normalized


def heatmap_to_rgb(heatmap):
    red = np.interp(heatmap, [0.35, 0.66, 0.89, 1], [0, 1, 1, 0.5])
    green = np.interp(heatmap, [0.125, 0.375, 0.64, 0.91], [0, 1, 1, 0])
    blue = np.interp(heatmap, [0, 0.11, 0.34, 0.65], [0.5, 1, 1, 0])
    return np.stack([red, green, blue], axis=-1)


def sigmoid(logits):
    return 0.5 * (1 + np.tanh(np.asarray(logits, float) / 2))


def auc(scores, targets):
    """Return the fraction of (positive, negative) pairs in which the positive scores higher. Ties count as half."""
    scores, targets = np.asarray(scores), np.asarray(targets, bool)
    negatives = np.sort(scores[~targets])
    concordant_counts = (
        sum(
            np.searchsorted(negatives, scores[targets], side)
            for side in ("left", "right")
        )
        / 2
    )
    return concordant_counts.mean() / len(negatives)


class ReferenceModel:
    """Reference forward pass, built directly from the rows of a weights table."""

    def __init__(self, units):
        self.layers = {}
        for name in {unit["layer"] for unit in units}:
            layer = sorted(
                (unit for unit in units if unit["layer"] == name),
                key=lambda unit: unit["unit"],
            )
            self.layers[name] = tuple(
                np.array([unit[field] for unit in layer])
                for field in ("weights", "bias")
            )

    def logits(self, picture):
        weights, bias = self.layers["encoder"]
        encoded = np.maximum(weights @ tensor(stretch(picture)).ravel() + bias, 0)
        return {
            name: weights @ encoded + bias
            for name, (weights, bias) in self.layers.items()
            if name != "encoder"
        }


def _encode_png_scanlines(pixels, bit_depth):
    """Pack samples at ``bit_depth`` into scanlines, cycling through all five PNG filter types."""
    height, width, channels = pixels.shape
    bits = (pixels.astype(int)[..., None] >> np.arange(bit_depth)[::-1]) & 1
    pixels = np.packbits(bits.reshape(height, -1), axis=1).reshape(
        height, -1, max(1, channels * bit_depth // 8)
    )
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbors = np.stack([left, up, upper_left])
    paeth = np.choose(
        abs(neighbors - (left + up - upper_left)).argmin(axis=0), neighbors
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    filter_types = [(row + width) % 5 for row in range(height)]
    return [
        bytes([filter_type, *((pixels[y] - predictors[filter_type][y]) % 256).ravel()])
        for y, filter_type in enumerate(filter_types)
    ]


def encode_png(pixels, color_type, palette=None, bit_depth=8, interlaced=False):
    """Encode a (height, width, channels) array as a PNG with two IDAT chunks."""
    height, width, _ = pixels.shape
    passes = [pixels[::8, ::8]] if interlaced else [pixels]
    for step in (8, 4, 2) if interlaced else ():
        passes += [
            pixels[::step, step // 2 :: step],
            pixels[step // 2 :: step, :: step // 2],
        ]
    compressed = zlib.compress(
        b"".join(
            line
            for subimage in passes
            if subimage.size
            for line in _encode_png_scanlines(subimage, bit_depth)
        )
    )
    chunks = [
        b"IHDR"
        + struct.pack(
            ">IIBBBBB", width, height, bit_depth, color_type, 0, 0, interlaced
        )
    ]
    chunks += [] if palette is None else [b"PLTE" + palette.tobytes(), b"tRNS\x00"]
    chunks += [b"IDAT" + compressed[:5], b"IDAT" + compressed[5:], b"IEND"]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)
