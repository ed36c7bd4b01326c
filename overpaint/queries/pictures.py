"""Image processing for artworks and uploads: decoding, resizing, normalization, noise and heatmap overlays."""

from pyspark.sql import DataFrame, SparkSession

from overpaint.operators import pictures
from overpaint.sources.tables import THUMBNAIL_SIZE, read_table


def decode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each uploaded file to RGB pixels, flagging missing or unreadable files."""
    return pictures.decoded(read_table(spark, data_dir, "uploads"))


def resize_center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image preserving its aspect ratio and center-crop it to a square, as in synthesis."""
    return pictures.center_crops(
        read_table(spark, data_dir, "artwork_images"), THUMBNAIL_SIZE
    )


def resize_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretch each image to the model's square input size without cropping, as in scoring."""
    return pictures.stretched(
        read_table(spark, data_dir, "artwork_images"), THUMBNAIL_SIZE
    )


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a normalized tensor, then denormalize it back to pixels."""
    return pictures.normalized(read_table(spark, data_dir, "artwork_images"))


def aging_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add noise to each image to simulate an aged surface."""
    return pictures.aged(read_table(spark, data_dir, "artwork_images"))


def overlay_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the predicted heatmap on each composite in which the model detected a hidden layer."""
    scored_examples = read_table(spark, data_dir, "scored_examples")
    pairs = read_table(spark, data_dir, "training_pairs")
    return pictures.heatmap_overlays(scored_examples, pairs, THUMBNAIL_SIZE)
