"""Read and write image files, stored in directories or in a binary column.

JPEG files are decoded by Spark's image data source, and PNG files by this library.
"""

import io
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from overpaint.functions.arrow import map_planes_ragged, to_numpy, to_nullable_arrow
from overpaint.functions.jpeg import encode_jpegs
from overpaint.functions.pictures import (
    declared_png_value_count,
    is_jpeg,
    is_valid_image,
)
from overpaint.functions.png import PNG_SIGNATURE, decode_png, encode_png
from overpaint.operators.batches import map_batches
from overpaint.operators.joins import lookup_join
from overpaint.runtime import (
    estimated_bytes,
    materialize,
    materialize_with_metrics,
    scratch_location,
    session_defaults,
    spread,
)
from overpaint.schemas import PICTURE
from overpaint.sources.files import (
    list_files,
    read_listed_files,
    relative_path,
    write_files,
)

JPEG_QUALITY = 95
# Spark's image reader reruns codegen for every file, which takes several times longer than reading a small file.
NO_CODEGEN_CONF = {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}
IMAGE_COLUMN_SCHEMA = StructType().add("image", PICTURE)

_FILE_BYTES_PER_TASK = 16 << 20
# Spark's image data source keeps every file status on the driver, so a large directory tree is read in batches.
_FILES_PER_PORTION = 100_000
# A directory with more entries is read as a whole, since passing each path would cost more than listing it.
_MAX_EXPLICIT_PATHS = 10_000
# List files on the driver: a distributed listing job would only send every file status back to it.
_DIRECT_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
}
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
# The files passed to Spark's image data source, as a glob and as a regex, and the hidden paths that it skips.
_JPEG_GLOB = "*.[jJ][pP]{[gG],[eE][gG]}"
_JPEG_NAME = r"(?i)\.jpe?g\z"
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_/"
# Matches any JPEG marker except stuffed bytes, restart markers and padding.
_JPEG_MARKER = re.compile(rb"\xff[^\x00\x01\xd0-\xd7\xff]")
# Maximum size in bytes of a single Spark column value.
_MAX_VALUE_BYTES = 2**31 - 2**10

# Takes images as (height, width, 3) arrays of RGB bytes and returns named columns with one value per image.
ImageBatchFn = Callable[[Sequence[np.ndarray]], Mapping[str, np.ndarray | pa.Array]]


def write_image_files(
    pictures: DataFrame, root: str, quality: int = JPEG_QUALITY
) -> DataFrame:
    """Write each readable ``picture`` to its ``path``: as a grayscale PNG if ``is_mask``, otherwise as an RGB JPEG.

    The write is lazy: it runs when the returned DataFrame, which includes each file's ``size_bytes``, is evaluated.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        is_mask = to_numpy(batch["is_mask"])

        def encode_stack(
            planes: np.ndarray, row_indices: np.ndarray
        ) -> dict[str, pa.Array]:
            mask_flags = is_mask[row_indices]
            jpegs = iter(
                () if mask_flags.all() else encode_jpegs(planes[~mask_flags], quality)
            )
            contents = [
                encode_png(plane[0]) if use_png else next(jpegs)
                for plane, use_png in zip(planes, mask_flags)
            ]
            return {"content": pa.array(contents)}

        return map_planes_ragged(batch["picture"], encode_stack)

    return write_files(
        map_batches(
            pictures, encode_batch, "content binary", drops=["picture", "is_mask"]
        ),
        root,
    )


def as_images(pictures: Sequence[np.ndarray]) -> dict[str, pa.Array]:
    """Return the images unchanged as an ``image`` column. Images over Spark's 2 GB value limit become null."""
    fields = [
        (*image.shape, np.ravel(image).data) if image.size <= _MAX_VALUE_BYTES else None
        for image in pictures
    ]
    return {"image": pa.array(fields, to_arrow_type(PICTURE))}


def with_file_metadata(files_df: DataFrame, min_decoded_size: int = 0) -> DataFrame:
    """Add a ``missing`` flag for null ``content``, and ``decoded_size``, which limits how many images a task holds."""
    decoded_size = F.greatest(
        declared_png_value_count("content"), F.lit(min_decoded_size)
    )
    return files_df.withColumns(
        {"missing": F.isnull("content"), "decoded_size": decoded_size}
    )


def map_image_files(
    files_df: DataFrame,
    key: str,
    routine: ImageBatchFn,
    adds: StructType,
    values_per_picture: int = 0,
) -> DataFrame:
    """Decode ``content`` for each distinct ``key`` and return a ``missing`` flag plus the columns from ``routine``.

    Those columns are null for a truncated or non-image file, without affecting other rows. The format is detected from
    the bytes alone. Spark only decodes files, so each distinct JPEG is first staged in the shared scratch directory.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        contents = batch["content"].dictionary_encode()
        results = _apply_to_readable_images(
            routine, adds.names, list(map(decode_file, contents.dictionary.to_pylist()))
        )
        return {name: values.take(contents.indices) for name, values in results.items()}

    spark = files_df.sparkSession
    jpeg_df = files_df.where(is_jpeg("content"))
    non_jpeg_df = spread(
        files_df.where(~is_jpeg("content"))
        .select(key, "content")
        .dropDuplicates([key]),
        key,
    )
    sized_df = with_file_metadata(non_jpeg_df, values_per_picture)
    decoded_df = map_batches(
        sized_df,
        decode_batch,
        adds,
        drops=["content", "decoded_size"],
        values_per_row="decoded_size",
    )
    if jpeg_df.isEmpty():
        return decoded_df

    staging_dir = scratch_location(spark, "jpegs")
    hashed_df = jpeg_df.selectExpr(
        key, "sha2(content, 256) || '.jpg' as _name", "content"
    )
    distinct_df = hashed_df.selectExpr("_name as path", "content").dropDuplicates(
        ["path"]
    )
    validated_df = map_batches(distinct_df, _check_jpegs, "whole boolean")
    requests_df = hashed_df.selectExpr(key, "_name", "false as missing").dropDuplicates(
        [key]
    )
    if write_files(validated_df.where("whole"), staging_dir).count():
        with session_defaults(spark, NO_CODEGEN_CONF):
            results_df = materialize(
                _map_jpegs(spark, staging_dir, routine, adds, values_per_picture)
            )
        requests_df = lookup_join(
            materialize(requests_df),
            results_df.withColumnRenamed("path", "_name"),
            ["_name"],
        )
    return decoded_df.unionByName(requests_df.drop("_name"), allowMissingColumns=True)


def scan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root``, including hidden ones, as relative ``path`` and RGB ``image`` (null if unreadable)."""
    in_place = (
        F.col("path").rlike(_JPEG_NAME)
        & ~F.col("path").rlike(_HIDDEN_PATH_PATTERN)
        & (F.col("size_bytes") > 0)
    )
    listing_df, metrics = materialize_with_metrics(
        list_files(spark, root).withColumn("in_place", in_place), "count(*) as files"
    )
    other_files_df = read_listed_files(
        listing_df.where("not in_place").drop("in_place"), root
    )
    decoded_df = map_image_files(
        other_files_df, "path", as_images, IMAGE_COLUMN_SCHEMA
    ).drop("missing")

    def read_jpegs(locations: list[str]) -> DataFrame:
        return _map_jpegs(
            spark, root, as_images, IMAGE_COLUMN_SCHEMA, only=locations
        ).where(~F.col("path").rlike(_HIDDEN_PATH_PATTERN))

    *earlier_batches, last_batch = _batch_subtrees(
        _iter_subtrees(
            listing_df.where("in_place").select("path"), root, metrics["files"]
        )
    )
    staging_dir = scratch_location(spark, "portions")
    for locations in earlier_batches:
        read_jpegs(locations).write.parquet(staging_dir, mode="append")
    jpeg_df = read_jpegs(last_batch)
    if earlier_batches:
        jpeg_df = jpeg_df.unionByName(
            spark.read.schema(jpeg_df.schema).parquet(staging_dir)
        )
    return jpeg_df.unionByName(decoded_df)


def _iter_subtrees(
    paths_df: DataFrame, location: str, file_count: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(location, file_count)`` for disjoint subtrees that together cover every path in ``paths_df``."""
    if file_count > _FILES_PER_PORTION:
        entries = (
            paths_df.groupBy(F.substring_index("path", "/", 1))
            .count()
            .take(_MAX_EXPLICIT_PATHS + 1)
        )
        if 0 < len(entries) <= _MAX_EXPLICIT_PATHS:
            for name, child_file_count in sorted(entries):
                child_location = (
                    location.rstrip("/") + "/" + _GLOB_CHARACTER.sub(r"\\\g<0>", name)
                )
                if child_file_count <= _FILES_PER_PORTION:
                    yield child_location, child_file_count
                else:
                    child_df = paths_df.where(F.col("path").startswith(f"{name}/"))
                    yield from _iter_subtrees(
                        child_df.selectExpr(f"substr(path, {len(name) + 2}) as path"),
                        child_location,
                        child_file_count,
                    )
            return
    yield location, file_count


def _batch_subtrees(subtrees: Iterator[tuple[str, int]]) -> Iterator[list[str]]:
    batch, batch_file_count = [], 0
    for location, file_count in subtrees:
        if batch and batch_file_count + file_count > _FILES_PER_PORTION:
            yield batch
            batch, batch_file_count = [], 0
        batch.append(location)
        batch_file_count += file_count
    yield batch


def _map_jpegs(
    spark: SparkSession,
    root: str,
    routine: ImageBatchFn,
    adds: StructType,
    values_per_picture: int = 0,
    only: list[str] | None = None,
) -> DataFrame:
    with session_defaults(spark, _DIRECT_LISTING_CONF):
        raw_df = spark.read.load(
            only or root,
            format="image",
            recursiveFileLookup=True,
            pathGlobFilter=_JPEG_GLOB,
        )
    # Spark assigns only a few dozen files to a partition however small they are, so coalesce based on total bytes.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(raw_df) // _FILE_BYTES_PER_TASK,
    )
    images_df = raw_df.coalesce(num_partitions).select(
        relative_path(spark, "image.origin", root).alias("path"),
        F.expr(
            "struct(image.height, image.width, image.nChannels as channels, image.data) as bgr"
        ),
    )

    def to_rgb(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
        pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
        return np.broadcast_to(pixels[..., :3][..., ::-1], (height, width, 3))

    def process_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return _apply_to_readable_images(
            routine,
            adds.names,
            [image and to_rgb(**image) for image in batch["bgr"].to_pylist()],
        )

    validated_df = images_df.withColumn(
        "bgr", F.when(is_valid_image("bgr"), F.col("bgr"))
    )
    return map_batches(
        validated_df,
        process_batch,
        adds,
        drops=["bgr"],
        values_per_row=values_per_picture,
    )


def _apply_to_readable_images(
    routine: ImageBatchFn, names: Sequence[str], pictures: list[np.ndarray | None]
) -> dict[str, pa.Array]:
    is_readable = np.array([image is not None for image in pictures], bool)
    if not is_readable.any():
        return dict.fromkeys(names, pa.nulls(len(pictures)))
    results = routine([image for image in pictures if image is not None])
    return {name: to_nullable_arrow(results[name], is_readable) for name in names}


def _check_jpegs(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        "whole": np.array(
            [_is_complete_jpeg(content) for content in batch["content"].to_pylist()]
        )
    }


def _is_complete_jpeg(content: bytes) -> bool:
    """Check that the segments reach the end-of-image marker. Spark's decoder would pad a truncated image with gray."""
    offset = 2
    while marker := _JPEG_MARKER.search(content, offset):
        if marker[0] == b"\xff\xd9":
            return True
        offset = marker.end() + int.from_bytes(content[marker.end() : marker.end() + 2])
    return False


def decode_file(content: bytes) -> np.ndarray | None:
    """Decode a PNG, or another format if Pillow is installed, to an RGB array. Return None if it is unreadable."""
    if content.startswith(PNG_SIGNATURE):
        return decode_png(content)
    try:
        from PIL import Image
    except ImportError:
        return None
    try:
        return np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))
    except Exception:
        # Pillow's decoders raise many exception types, and one corrupt file must not fail the others.
        return None
