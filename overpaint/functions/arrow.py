"""Conversions between Arrow columns and NumPy arrays inside a task.

Array routines take pictures as *planes*: an array of shape (pictures, 3, height, width).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Takes the planes of equally sized pictures and their row numbers in the batch; returns one result per picture.
PlaneTransform = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column without nulls as an array. Equally long lists or byte strings become the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return _binary_values_buffer(column).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """An array as a column. With several axes, each row is flattened: to bytes if uint8, otherwise to a list."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    flat = np.ascontiguousarray(values).reshape(-1)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.prod(
        values.shape[1:], dtype=np.int32
    )
    if values.dtype == np.uint8:
        return pa.Array.from_buffers(
            pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
        )
    return pa.ListArray.from_arrays(offsets, flat)


def to_nullable_arrow(values: np.ndarray | pa.Array, present: np.ndarray) -> pa.Array:
    """A column that holds ``values`` in the rows where ``present`` is true, and null in the others."""
    return to_arrow(values).take(pa.array(np.cumsum(present) - 1, mask=~present))


def map_planes(pictures: pa.StructArray, routine: PlaneTransform) -> np.ndarray:
    """Apply a routine whose results have one shape to readable pictures of any sizes, keeping their order."""
    results = None
    for rows, planes in _stack_by_shape(pictures):
        part = routine(planes, rows)
        if len(rows) == len(pictures):
            return part
        if results is None:
            results = np.empty((len(pictures), *part.shape[1:]), part.dtype)
        results[rows] = part
    return results


def map_planes_ragged(
    pictures: pa.StructArray,
    routine: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray | pa.Array]],
) -> dict[str, pa.Array]:
    """Like :func:`map_planes`, for a routine that returns named results whose size follows each picture's own."""
    order, parts = zip(
        *((rows, routine(planes, rows)) for rows, planes in _stack_by_shape(pictures))
    )
    places = np.argsort(np.concatenate(order))
    return {
        name: pa.concat_arrays([to_arrow(part[name]) for part in parts]).take(places)
        for name in parts[0]
    }


def _stack_by_shape(
    pictures: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each set of equally shaped pictures as RGB planes: grey is repeated and a fourth channel dropped."""
    shapes = np.stack(
        [to_numpy(pictures.field(name)) for name in ("height", "width", "channels")]
    )
    order = np.lexsort(shapes)
    values = _binary_values_buffer(pictures.field("data").take(order))
    start = 0
    for rows in np.split(
        order, np.flatnonzero(np.diff(shapes[:, order]).any(axis=0)) + 1
    ):
        height, width, channels = shapes[:, rows[0]].tolist()
        end = start + len(rows) * height * width * channels
        planes = (
            values[start:end].reshape(-1, height, width, channels).transpose(0, 3, 1, 2)
        )
        yield rows, np.broadcast_to(planes[:, :3], (len(rows), 3, height, width))
        start = end


def _binary_values_buffer(column: pa.Array) -> np.ndarray:
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(column.type) else np.int32
    )
    return np.frombuffer(data, np.uint8)[
        bounds[column.offset] : bounds[column.offset + len(column)]
    ]
