"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix sources and shard.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Its output is written as Parquet and read back as the next stage's ``docs``. Every
stage except the last preserves the input columns. Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.llm import decontamination, queries, sharding, simhash
from overpaint.llm.texts import pack_rows, unpack_rows, word_count
from overpaint.runtime import scratch_location, spread, temporary_scratch
from overpaint.sources.tables import write_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Each row is scored only on its full text; null counts as empty."""
    ranker, threshold, _ = queries.fit_quality_filter(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    # Recompute the scores, because joining with the stored ones would shuffle the text column.
    return docs.filter(ranker.merit("text") >= threshold.merit)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(spread(docs))


def drop_test_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark n-gram. Null, empty and duplicate uncontaminated texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix. Documents with no words are dropped.

    Null is treated as a separate source, and rows sharing an id are sampled together. The next stage sets the order.
    """
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_rows(
        queries.build_standard_mix(packed_df, word_count("row.text")).rows
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, keeping all rows. Hashing the id spreads sources evenly."""
    key = F.xxhash64("doc_id")
    size = sharding.text_size_bytes("text")
    return sharding.assign_shards(
        docs,
        queries.NUM_SHARDS,
        key=key,
        identity=F.col("text"),
        size=size,
        scatter=True,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_test_data),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the session's shared checkpoint directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = scratch_location(spark, name)
        with temporary_scratch(spark):
            write_parquet(stage(spark, docs, sf_dir), stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where the shards go, one folder each")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    write_parquet(
        run(spark, args.tables).sortWithinPartitions("shard", "slot"),
        args.output,
        "shard",
    )


if __name__ == "__main__":
    main()
