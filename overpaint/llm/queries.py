"""Queries that run the corpus operators with production settings on a directory of the standard text tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Each query returns
one compact row per input record, with digests in place of long values, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.llm import (
    chat,
    decontamination,
    extraction,
    licenses,
    mixing,
    multiset_hash,
    pii,
    pii_examples,
    quality,
    sharding,
    simhash,
)
from overpaint.llm.texts import word_count
from overpaint.runtime import materialize, spread
from overpaint.sources.tables import get_table_location

NUM_SHARDS = 8
# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus size, with at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(get_table_location(data_dir, table_name))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and its length in code points."""
    pages = spread(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    articles = extraction.extract_main_text(pages)
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format canonical turns, parse them back, and hash each conversation's turns and the text its loss mask selects."""
    formatted_df = chat.format_conversations(turns)
    parsed_df = formatted_df.withColumn("turns", chat.parse_turns("text")).select(
        "conv_id",
        F.struct(F.col("part").isNull(), "part").alias("order"),
        F.size("turns").alias("n_turns"),
        F.expr(
            "array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
        ).alias("said"),
        chat.extract_loss_text("text", "loss_spans").alias("trained"),
        F.length("text").alias("n_chars"),
    )

    def hash_parts(column: str) -> Column:
        return F.sha2(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("order", column)))[column], ""
            ),
            256,
        )

    # SHA-256 digests are not mergeable, so this is the only step that shuffles all parts of a conversation to one task.
    return parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_parts("said").alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        hash_parts("trained").alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )


def summarize_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of those matches, and all regex and model spans."""
    model = pii.fit_pii_model(pii_examples.build_synthetic_dataset(spark))
    pii_df = pii.detect_pii(_read_document_texts(spark, data_dir), model)

    def format_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matches", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.withColumn(
        "matches", F.filter("spans", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *map(count_matches, pii.PATTERN_KINDS),
        F.sha2(format_spans("matches"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint ``doc_id, text, edited_text, next_text`` rows and estimate how similar ``text`` is to the other two."""
    original_fp, edited_fp, next_fp = map(
        multiset_hash.fingerprint, ("text", "edited_text", "next_text")
    )
    fingerprints = versions.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        original_fp.alias("own"),
        edited_fp.alias("edited"),
        next_fp.alias("following"),
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        multiset_hash.estimate_similarity("own", "edited").alias("near_edited"),
        multiset_hash.estimate_similarity("own", "following").alias("near_next"),
    )


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match license notices and return each document's comma-separated licenses and highest containment score."""
    matches = licenses.find_notices(_read_document_texts(spark, data_dir))
    return licenses.resolve_document_licenses(
        read_corpus_table(spark, data_dir, "documents"), matches
    ).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def compute_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, colocating identical texts where they fit."""
    text = F.coalesce("text", F.lit(""))
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size_bytes("text").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        materialize(doc_stats),
        NUM_SHARDS,
        key=F.col("text_hash"),
        identity=F.col("doc_id"),
        size=F.col("size"),
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def build_standard_mix(documents: DataFrame, size: Column) -> mixing.MixResult:
    """Mix documents using the standard source weights and budget."""
    return mixing.mix_sources(
        documents,
        SOURCE_WEIGHTS,
        size,
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
        shards=NUM_SHARDS,
    )


def summarize_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the standard mix per document: word count, source size and target, sampled words and shard placement."""
    documents = spread(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    )
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = build_standard_mix(doc_sizes, F.col("size"))
    samples = mix.rows.select(*doc_sizes.columns, "shard", "position").unionByName(
        doc_sizes, allowMissingColumns=True
    )
    doc_stats = samples.groupBy(*doc_sizes.columns).agg(
        F.expr("size * count(shard) as taken"),
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
        F.min("position").alias("earliest_position"),
    )
    summary = doc_stats.join(
        mix.targets().withColumnRenamed("source", "name"), F.expr("source <=> name")
    )
    placement_cols = ("first_shard", "last_shard", "earliest_position")
    return summary.select(
        "doc_id", "size", "source_size", "target", "taken", *placement_cols
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest ID in its connected component.

    Two documents are linked if their SimHashes are within a Hamming distance of 2.
    """
    groups = simhash.find_near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def fit_quality_filter(
    documents: DataFrame, labels: DataFrame
) -> tuple[quality.Ranker, quality.QualityThreshold, DataFrame]:
    """Fit a ranker and threshold without the held-out labels; return both and the materialized ``doc_id, merit`` rows."""
    texts = documents.select("doc_id", "text")
    eligible_labels = labels.filter(~_is_held_out() & F.col("quality").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    train_labels = materialize(
        eligible_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    ranker = quality.fit_ranker(texts, quality.build_preference_pairs(train_labels))
    raw_scores = materialize(
        spread(texts).select("doc_id", ranker.merit("text").alias("merit"))
    )
    return (
        ranker,
        quality.find_quality_threshold(
            raw_scores.join(train_labels, "doc_id", "left"), F.col("quality")
        ),
        raw_scores,
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and predicted label, holding out a third of labels for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "labels")
    )
    _, threshold, raw_scores = fit_quality_filter(documents, labels)
    scored_df = raw_scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        threshold.score(F.col("merit")).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_overlap(
        _read_document_texts(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.items)) as n_items",
        "sha2(array_join(overlap.items, ','), 256) as items_sha256",
        "overlap.n_hit > 0 as contaminated",
        "array_join(transform(overlap.passages, each -> concat(each.start, ':', each.end)), ',') as passages",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
