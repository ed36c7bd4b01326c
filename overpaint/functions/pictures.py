"""Column expressions for image structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_image(*image_cols: str) -> Column:
    """Check that every given image has positive dimensions, 1, 3 or 4 channels, and a matching byte length."""
    checks = (
        f"{col}.height > 0 and {col}.width > 0 and {col}.channels in (1, 3, 4)"
        f" and length({col}.data) = double({col}.height) * {col}.width * {col}.channels"
        for col in image_cols
    )
    return F.expr(f"({' and '.join(checks)}) is true")


def square_image_struct(pixels_col: str, side: int, channels: int = 3) -> Column:
    """Build an image struct from the pixel bytes of a square image."""
    return F.expr(
        f"named_struct('height', {side}, 'width', {side}, 'channels', {channels}, 'data', {pixels_col})"
    )


def declared_png_value_count(content_col: str) -> Column:
    """Return the RGB value count from a PNG header, as the compressed size does not reveal it; 0 for other files."""
    width, height = (
        f"double(conv(hex(substr({content_col}, {start}, 4)), 16, 10))"
        for start in (17, 21)
    )
    is_png = (
        f"length({content_col}) >= 24 and substr({content_col}, 2, 3) = binary('PNG')"
    )
    return F.expr(f"if({is_png}, bigint(least(3 * {width} * {height}, {2**31})), 0L)")


def is_jpeg(content_col: str) -> Column:
    """Check whether the file content starts with the JPEG magic bytes."""
    return F.expr(f"substr({content_col}, 1, 3) <=> X'FFD8FF'")


def opacity_bucket(alpha_col: str) -> Column:
    """Convert a four-decimal opacity to a percentage, rounded down to a multiple of 5. Exact at bucket boundaries."""
    return F.expr(f"int(bigint(rint({alpha_col} * 10000)) div 500 * 5)")
