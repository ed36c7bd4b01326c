"""Tests for image file I/O, using Spark's independent decoder to read back files written by the library."""

import json

import numpy as np
import pytest
from overpaint.operators.scoring import build_upload_reports
from overpaint.queries import datasets
from overpaint.sources import picture_files
from overpaint.sources.picture_files import scan_image_files, write_image_files
from overpaint.sources.tables import read_table
from tests.brute_force import encode_png, to_rgb_array
from tests.support import make_df, collect_by_key


def test_jpeg_round_trip_preserves_smooth_sparse_and_noisy_images(spark, tmp_path):
    rows, columns = np.indices((37, 53))
    highest_dct_basis = 128 + 100 * np.cos((rows + 0.5) * 7 * np.pi / 8) * np.cos(
        (columns + 0.5) * 7 * np.pi / 8
    )
    cases = {
        "smooth.jpg": (np.stack([rows * 6, columns * 4, rows + columns], axis=2), 1.5),
        "long runs of zeros.jpg": (highest_dct_basis[..., None].repeat(3, axis=2), 1.5),
        "one pixel.jpg": (np.array([[[255, 0, 40]]]), 1.5),
        "noise.jpg": (np.random.default_rng(0).integers(0, 2, (24, 24, 3)) * 255, 5),
    }
    image_records = [
        {
            "path": path,
            "image": dict(
                zip(("height", "width", "channels"), pixels.shape),
                data=pixels.astype(np.uint8).tobytes(),
            ),
        }
        for path, (pixels, _) in cases.items()
    ]
    files_df = make_df(spark, "artwork_images", image_records).selectExpr(
        "path", "image as picture", "false as is_mask"
    )
    write_image_files(files_df, str(tmp_path)).collect()

    decoded = collect_by_key(scan_image_files(spark, str(tmp_path)), "path")
    for path, (pixels, max_mean_error) in cases.items():
        assert (tmp_path / path).read_bytes().startswith(b"\xff\xd8\xff")
        assert (
            abs(to_rgb_array(decoded[path]["image"]) - pixels).mean() < max_mean_error
        )


def encode_jpeg_with_jvm(spark, pixels, progressive):
    """Encode pixels as JPEG with the JVM's encoder, which is independent of the library's."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(
        java.io.ByteArrayInputStream(
            encode_png(pixels, 2 if pixels.shape[2] == 3 else 0)
        )
    )
    buffer = java.io.ByteArrayOutputStream()
    writer = spark._jvm.org.sparkproject.guava.collect.Iterators.get(
        imageio.ImageIO.getImageWritersBySuffix("jpg"), 0
    )
    options = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    options.setProgressiveMode(int(progressive))
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)

    # The concrete writer class is not accessible via reflection, so invoke methods through its public base class.
    def invoke_writer(method_name, *args):
        java_args = spark.sparkContext._gateway.new_array(java.lang.Object, len(args))
        for i, arg in enumerate(args):
            java_args[i] = arg
        methods = java.lang.Class.forName("javax.imageio.ImageWriter").getMethods()
        overloads = (method for method in methods if method.getName() == method_name)
        next(
            method for method in overloads if method.getParameterCount() == len(args)
        ).invoke(writer, java_args)

    invoke_writer("setOutput", stream)
    invoke_writer("write", None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


def test_batched_scan_of_large_directory_reads_each_file_once(
    spark, tmp_path, monkeypatch
):
    jpeg = encode_jpeg_with_jvm(spark, np.full((8, 8, 3), 90, np.uint8), False)
    paths = [
        "loose[1].jpg",
        "A/a.jpg",
        "A/_b.jpg",
        "A/{x,y} %41/c.jpg",
        "A/{x,y} %41/d.jpg",
        "A/É/e.jpg",
        "A*/f.jpg",
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(jpeg)
    original_load = type(spark.read).load
    file_counts = []

    def load_and_count_files(*args, **kwargs):
        file_counts.append(len((df := original_load(*args, **kwargs)).inputFiles()))
        return df

    monkeypatch.setattr(type(spark.read), "load", load_and_count_files)
    monkeypatch.setattr(picture_files, "_FILES_PER_PORTION", 3, raising=False)
    rows = scan_image_files(spark, str(tmp_path)).filter("image is not null").collect()
    assert sorted(row.path for row in rows) == sorted(paths)
    assert max(file_counts) <= 3 and sum(file_counts) == len(paths)


def test_export_query_lists_files_by_split_and_kind(spark, data_dir):
    listing_df = datasets.jpeg_dataset_export(spark, data_dir)
    assert listing_df.filter(
        "not startswith(path, split || '/' || kind || '/') or size_bytes = 0"
    ).isEmpty()
    assert listing_df.count() == 2 * listing_df.select("id").distinct().count() > 0
