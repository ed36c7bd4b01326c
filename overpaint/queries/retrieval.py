"""Context indexing, vector search, and retrieval-augmented prompt and narrative generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.operators import chunks, prompts
from overpaint.operators.search import VectorIndex, approximate_nearest, prepare_index
from overpaint.plans import context_index, predictions
from overpaint.runtime import scratch_location, spread
from overpaint.schemas import CLASS_TASKS
from overpaint.sources.tables import read_table, get_table_location, get_table_locations

_HIT_FIELDS = ("text", "artist", "style", "genre")


def _read_index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunks.get_latest_records(read_table(spark, data_dir, "chunk_writes"))


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    requests = read_table(spark, data_dir, "context_requests").select(
        "request_id", *columns, "embedding"
    )
    return spread(requests.dropDuplicates(["request_id"]), "request_id")


def _retrieve_hits(
    spark: SparkSession, data_dir: str, hit_fields: Sequence[str], *request_cols: str
) -> DataFrame:
    index = prepare_index(_read_index_records(spark, data_dir), hit_fields)
    return index.nearest(
        _read_requests(spark, data_dir, *request_cols), prompts.HITS_PER_REQUEST
    )


def _build_index(
    spark: SparkSession, data_dir: str, index_location: str
) -> VectorIndex:
    works_location = get_table_location(data_dir, "released_works")
    label_maps_location = get_table_location(data_dir, "label_maps")
    return context_index.build_context_index(
        spark, works_location, index_location, label_maps_location
    )


def context_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short text chunk describing each style, genre and artist in the label maps."""
    return chunks.build_chunks(
        read_table(spark, data_dir, "released_works"),
        read_table(spark, data_dir, "label_maps"),
    )


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the full text of each document with the context index's encoder."""
    documents = spread(read_table(spark, data_dir, "documents"), "doc_id")
    embeddings = chunks.with_embeddings(documents, "text", keep_text=False)
    return embeddings.selectExpr(
        "doc_id", "coalesce(array_size(embedding), 0) as dims", "embedding"
    )


def context_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release's context index and report each artist chunk's rank in a search for that artist's name."""
    index_location = scratch_location(spark, "index")
    index = _build_index(spark, data_dir, index_location)
    ranked_chunks = context_index.with_own_ranks(
        context_index.index_table(spark, index_location).read(), index
    )
    return ranked_chunks.selectExpr(
        "chunk_id", "kind", "artist", "style", "genre", "text", "embedding", "own_rank"
    )


def upsert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged chunk writes into an index table and return its contents."""
    index_location = scratch_location(spark, "index")
    context_index.upsert_chunks(
        read_table(spark, data_dir, "chunk_writes"), index_location
    )
    return context_index.index_table(spark, index_location).read().drop("written_at")


def stale_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks that are out of sync with the label maps, which can happen because upserts never delete."""
    return chunks.find_stale_chunks(
        _read_index_records(spark, data_dir), read_table(spark, data_dir, "label_maps")
    )


def retrieval_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search query text for each context request."""
    requests = read_table(spark, data_dir, "context_requests")
    return requests.select(
        "request_id", prompts.query_text().alias("query_text")
    ).distinct()


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top five chunks per request using exact nearest-neighbor search."""
    return prompts.explode_hits(
        _retrieve_hits(spark, data_dir, _HIT_FIELDS), "request_id", _HIT_FIELDS
    )


def approx_retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve five chunks per request using approximate nearest-neighbor search over a subset of the index."""
    requests = _read_requests(spark, data_dir)
    records = _read_index_records(spark, data_dir)
    search_results = approximate_nearest(requests, records, prompts.HITS_PER_REQUEST)
    return prompts.explode_hits(search_results, "request_id")


def search_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release's context index and search it with each distinct query text from the context requests."""
    index = _build_index(spark, data_dir, scratch_location(spark, "index"))
    return context_index.search_texts(index, retrieval_queries(spark, data_dir))


def context_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's nearest chunks as a single block of text."""
    search_results = _retrieve_hits(spark, data_dir, ["text"])
    return search_results.select(
        "request_id",
        F.expr("size(hits) as hits"),
        prompts.context_block().alias("context"),
    )


def grounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the narrative generation prompt for each request."""
    search_results = _retrieve_hits(
        spark, data_dir, ["text"], *CLASS_TASKS, "has_hidden", "confidence"
    )
    return search_results.select(
        "request_id", prompts.prompt("has_hidden", "confidence").alias("prompt")
    )


def grounded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the context index, then run inference, retrieval and narrative generation for each upload."""
    scratch_dir = scratch_location(spark, "grounded")
    _build_index(spark, data_dir, f"{scratch_dir}/index")
    input_locations = get_table_locations(
        data_dir, "uploads", "model_weights", "label_maps"
    )
    return predictions.explain_uploads(
        spark, *input_locations, f"{scratch_dir}/index", f"{scratch_dir}/responses"
    ).drop("heatmap")
