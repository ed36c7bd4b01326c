"""Helpers for building tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from overpaint.sources.tables import STANDARD_TABLES, get_table_location
from tests.brute_force import to_rgb_array


def to_arrow_table(table_name, rows):
    """Convert dict rows to an Arrow table with a standard table's schema. Missing columns become null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(STANDARD_TABLES[table_name])
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), STANDARD_TABLES[table_name]
    )


def write_table(data_dir, table_name, rows):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows), get_table_location(data_dir, table_name)
    )
    return get_table_location(data_dir, table_name)


def read_rows(data_dir, table_name):
    return pq.read_table(get_table_location(data_dir, table_name)).to_pylist()


def load_valid_images(data_dir):
    """Load the valid artwork images as RGB arrays, keyed by path."""
    decoded = {
        row["path"]: to_rgb_array(row["image"])
        for row in read_rows(data_dir, "artwork_images")
    }
    return {path: image for path, image in decoded.items() if image is not None}


def load_valid_pairs(data_dir, splits=("train",), pictures=("composite",)):
    """Load the pairs in ``splits`` that have a valid image in every ``pictures`` column, keyed by id."""
    split_pairs = (
        pair
        for pair in read_rows(data_dir, "training_pairs")
        if pair["split"] in splits
    )
    return {
        pair["id"]: pair
        for pair in split_pairs
        if all(to_rgb_array(pair[name]) is not None for name in pictures)
    }


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = collect_rows(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in STANDARD_TABLES:
            if Path(get_table_location(data_dir, table_name)).exists():
                connection.read_parquet(
                    get_table_location(data_dir, table_name)
                ).create_view(table_name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df, sql, data_dir):
    assert_same_rows(collect_rows(df), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that rows and column order match, ignoring row order and comparing floats with a tolerance."""

    def sort_key(row):
        return repr(
            [value for value in row.values() if not isinstance(value, float | list)]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _approx_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _approx_equal(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
