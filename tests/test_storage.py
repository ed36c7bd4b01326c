"""Tests for keyed tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from overpaint.runtime import (
    cached,
    materialize,
    run_concurrently,
    scratch_location,
    temporary_scratch,
)
from overpaint.sources import storage
from overpaint.sources.keyed_table import KeyedTable


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("key string, value int")


def entries(spark, values):
    return spark.sql(
        f"select string(key) as key, value from values {values} as entries(key, value)"
    )


def collect_contents(df):
    rows = df.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_upsert_keeps_latest_value_across_compactions(spark, schema, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    assert not table.exists() and collect_contents(table.read()) == {}
    for step in range(6):
        table.upsert(entries(spark, f"(null, {-step}), ('{step}', {step})"))
        assert collect_contents(table.read()) == {None: -step} | {
            str(i): i for i in range(step + 1)
        }
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 2


def test_precedence_overrides_write_order(spark, schema, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], [F.desc("value")])
    table.upsert(entries(spark, "('a', 5), ('a', 7), ('b', 1), ('c', 0)"))
    table.upsert(entries(spark, "('a', 6), ('b', 2)"))
    assert collect_contents(table.read()) == {"a": 7, "b": 2, "c": 0}
    assert collect_contents(
        table.read_matching(entries(spark, "('b', 0), ('z', 0)"))
    ) == {"b": 2}


def test_interrupted_upsert_is_ignored_and_overwritten(spark, schema, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(entries(spark, "('a', 1)"))
    # Simulate a killed writer: partial output with no success marker.
    (tmp_path / "0000000001-changes").mkdir()
    (tmp_path / "0000000001-changes" / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_contents(table.read()) == {"a": 1}
    table.upsert(entries(spark, "('b', 2)"))
    assert collect_contents(table.read()) == {"a": 1, "b": 2}


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(5).selectExpr("id", "now() as at"))
    assert sorted(materialized_df.collect()) == sorted(
        materialized_df.select("*").collect()
    )


def test_temporary_scratch_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        inner_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (outer_df, *inner_dfs)
    ] == [True, False, False]


def test_cached_unpersists_unless_already_cached_by_caller(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.storageLevel.useDisk
    assert not outer_df.storageLevel.useDisk


def test_scratch_location_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert scratch_location(
        make_fake_session({"spark.checkpoint.dir": "hdfs://lake/tmp"}), "a"
    ).startswith("hdfs://lake/tmp/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(make_fake_session({}), "a")
