"""Persistent context index: one embedded text chunk per style, genre and artist, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.language import TextEncoder, hashed_words
from overpaint.functions.vectors import is_valid_embedding
from overpaint.operators import chunks
from overpaint.operators.prompts import HITS_PER_REQUEST, explode_hits
from overpaint.operators.search import VectorIndex, prepare_index
from overpaint.plans.gold import read_vocabularies, read_works
from overpaint.plans.reports import log, publish_report
from overpaint.runtime import cached, run_concurrently
from overpaint.schemas import CHUNK_WRITES, INDEX_RECORDS
from overpaint.sources.keyed_table import KeyedTable

_TRIAL_QUERY = "painter of harbour views"
_TRIAL_HITS = 3


def index_table(spark: SparkSession, index_location: str) -> KeyedTable:
    """Return the index records table. Late-arriving writes never replace newer ones; only a rebuild deletes records."""
    return KeyedTable(
        spark,
        f"{index_location}/records",
        INDEX_RECORDS,
        ["chunk_id"],
        chunks.write_precedence(),
    )


def rejected_writes(spark: SparkSession, index_location: str) -> KeyedTable:
    """Return the quarantine table of writes rejected for an invalid embedding."""
    key_cols = ["write_id", "chunk_id"]
    return KeyedTable(
        spark,
        f"{index_location}/rejected",
        CHUNK_WRITES,
        key_cols,
        chunks.write_precedence(),
    )


def upsert_chunks(
    writes_df: DataFrame, index_location: str, keep_unmatched: bool = True
) -> int:
    """Upsert writes into an index, creating it if needed, and return the number of accepted writes."""
    spark = writes_df.sparkSession
    with cached(
        writes_df.withColumn("usable", is_valid_embedding("embedding"))
    ) as flagged_df:
        validity_df = flagged_df.select("write_id", "chunk_id", "usable").distinct()
        num_accepted, num_rejected = validity_df.selectExpr(
            "count_if(usable)", "count_if(not usable)"
        ).first()
        records_df = chunks.to_index_records(flagged_df.filter("usable"))
        upserts = [
            lambda: index_table(spark, index_location).upsert(
                records_df, keep_unmatched
            )
        ]
        if num_rejected:
            upserts.append(
                lambda: rejected_writes(spark, index_location).upsert(
                    flagged_df.filter("not usable")
                )
            )
        run_concurrently(spark, *upserts)
    publish_report(
        spark,
        index_location,
        "index upsert",
        {"accepted_writes": num_accepted, "rejected_writes": num_rejected},
    )
    return num_accepted


def build_context_index(
    spark: SparkSession,
    release_location: str,
    index_location: str,
    vocabulary_location: str | None = None,
    encoder: TextEncoder = hashed_words,
    keep_unmatched: bool = False,
) -> VectorIndex:
    """Build, embed and upsert a chunk per vocabulary entry in a release, run a smoke test query and return the index.

    A CSV release includes its vocabularies; a Parquet works table requires ``vocabulary_location``. Existing records
    that are not in the release are deleted unless ``keep_unmatched`` is set.
    """
    vocab_df = read_vocabularies(spark, vocabulary_location or release_location)
    chunks_df = chunks.build_chunks(read_works(spark, release_location), vocab_df)
    writes_df = chunks.with_embeddings(chunks_df, "text", encoder).selectExpr(
        "0L as write_id",
        "chunk_id",
        "now() as written_at",
        "text",
        "struct(kind, artist, style, genre) as metadata",
        "embedding",
    )
    upsert_chunks(writes_df, index_location, keep_unmatched)
    index = open_index(spark, index_location)
    smoke_test_df = spark.range(1, numPartitions=1).select(
        F.lit(_TRIAL_QUERY).alias("query_text")
    )
    for hit in search_texts(index, smoke_test_df, encoder, _TRIAL_HITS).collect():
        log.info(
            "Hit %d for %r is %s, scoring %.3f",
            hit.hit_rank,
            _TRIAL_QUERY,
            hit.chunk_id,
            hit.score,
        )
    return index


def open_index(spark: SparkSession, index_location: str) -> VectorIndex:
    """Open a stored index for search, with text included in the hits. A large index is clustered once per version."""
    table = index_table(spark, index_location)
    if not table.exists():
        raise FileNotFoundError(
            f"There is no context index at {index_location}; build one first"
        )
    return prepare_index(
        table.read(), ["text"], location=f"{index_location}/cells/{table.version()}"
    )


def search_texts(
    index: VectorIndex,
    texts_df: DataFrame,
    encoder: TextEncoder = hashed_words,
    k: int = HITS_PER_REQUEST,
) -> DataFrame:
    """Return one row per hit for each distinct ``query_text``. The encoder must match the one that built the index."""
    queries_df = chunks.with_embeddings(
        texts_df.select("query_text").distinct(), "query_text", encoder
    )
    results_df = index.nearest(queries_df, k)
    return explode_hits(results_df, "query_text", ["text"])


def with_own_ranks(
    records_df: DataFrame, index: VectorIndex, encoder: TextEncoder = hashed_words
) -> DataFrame:
    """Add ``own_rank``, each artist record's rank in a search for the artist's name alone, to evaluate the encoder."""
    artists_df = records_df.filter("kind = 'artist'").selectExpr(
        "chunk_id as own_id",
        "embedding as own_embedding",
        "coalesce(artist, '') as name",
    )
    ranks_df = index.own_ranks(
        chunks.with_embeddings(artists_df, "name", encoder, keep_text=False)
    )
    return records_df.join(
        ranks_df.withColumnRenamed("own_id", "chunk_id"), "chunk_id", "left"
    )
