"""Context index records: chunk text generation, embedding, and validation against vocabularies."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.functions.arrow import to_arrow
from overpaint.functions.language import TextEncoder, hashed_words
from overpaint.functions.text import fill_template
from overpaint.functions.vectors import is_valid_embedding
from overpaint.operators.batches import map_batches
from overpaint.operators.labels import display_name
from overpaint.operators.ranking import first_per_group
from overpaint.operators.releases import artist_profiles
from overpaint.schemas import EMBEDDING_SIZE, INDEX_RECORDS

# Text template for each kind of chunk.
CHUNK_TEMPLATES = {
    "style": (
        "{name} is an art movement represented by {works} paintings in the collection. "
        "Works in the {name} style share distinctive visual characteristics and historical significance."
    ),
    "genre": (
        "{name} is a genre of painting that encompasses works focused on specific subject matter "
        "and artistic traditions."
    ),
    "artist": (
        "{name} is a painter with {works} works in the collection. Their work spans the following styles: {styles}. "
        "Their paintings cover genres including {genres}."
    ),
}


def _vocabulary_entries(vocabularies: DataFrame) -> DataFrame:
    return vocabularies.select(
        F.expr("task || '-' || idx as chunk_id"),
        "task",
        "label",
        display_name().alias("name"),
    )


def build_chunks(works: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Build one descriptive text chunk, with metadata, for each vocabulary entry in a release."""
    artists = artist_profiles(works, vocabularies).selectExpr(
        "'artist' as task", "artist as label", "works", "styles", "genres"
    )
    style_counts = works.fillna("", ["style"]).groupBy("style").count()
    styles = style_counts.selectExpr(
        "'style' as task", "style as label", "count as works"
    )
    profiles = artists.unionByName(styles, allowMissingColumns=True)
    enriched_entries = _vocabulary_entries(vocabularies).join(
        profiles, ["task", "label"], "left"
    )
    template_args = {
        "name": "name",
        "works": F.expr("coalesce(works, 0)"),
        "styles": "styles",
        "genres": "genres",
    }
    text_exprs = (
        F.when(F.expr(f"task = '{kind}'"), fill_template(template, **template_args))
        for kind, template in CHUNK_TEMPLATES.items()
    )
    return enriched_entries.withColumn("text", F.coalesce(*text_exprs)).selectExpr(
        "chunk_id",
        "task as kind",
        "if(task = 'artist', name, null) as artist",
        "if(task = 'style', name, styles) as style",
        "if(task = 'genre', name, genres) as genre",
        "text",
    )


def with_embeddings(
    df: DataFrame,
    text_column: str,
    encoder: TextEncoder = hashed_words,
    *,
    keep_text: bool = True,
    failures: str | None = None,
) -> DataFrame:
    """Add an ``embedding`` of each full text, or null for null text. Duplicate texts are encoded once per batch.

    If ``failures`` names a column, encoder errors are recorded there per row and the other texts are still encoded.
    """

    def encode(texts: list[str]) -> pa.Array:
        vectors = (
            np.asarray(encoder(texts), np.float32)
            if texts
            else np.empty((0, EMBEDDING_SIZE), np.float32)
        )
        if vectors.shape != (len(texts), EMBEDDING_SIZE):
            raise ValueError(
                f"The encoder gave an array of shape {vectors.shape} for {len(texts)} texts"
            )
        return to_arrow(vectors)

    def encode_isolating_errors(texts: list[str]) -> tuple[pa.Array, list[str | None]]:
        try:
            return encode(texts), [None] * len(texts)
        except Exception as error:
            if len(texts) == 1:
                return pa.nulls(1, pa.list_(pa.float32())), [
                    str(error) or type(error).__name__
                ]
            left = encode_isolating_errors(texts[: len(texts) // 2])
            right = encode_isolating_errors(texts[len(texts) // 2 :])
            return pa.concat_arrays([left[0], right[0]]), left[1] + right[1]

    def embed_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        dict_encoded = batch[text_column].dictionary_encode()
        texts = dict_encoded.dictionary.to_pylist()
        indices = dict_encoded.indices
        if not failures:
            return {"embedding": encode(texts).take(indices)}
        vectors, errors = encode_isolating_errors(texts)
        return {
            "embedding": vectors.take(indices),
            failures: pa.array(errors, pa.string()).take(indices),
        }

    added_schema = "embedding array<float>" + (
        f", {failures} string" if failures else ""
    )
    return map_batches(
        df,
        embed_batch,
        added_schema,
        drops=[] if keep_text else [text_column],
        values_per_row=EMBEDDING_SIZE,
    )


def write_precedence() -> list[Column]:
    """Return the sort order for writes to a chunk: latest first, with ties broken by the highest write id."""
    return [F.desc("written_at"), F.desc("write_id")]


def to_index_records(writes: DataFrame) -> DataFrame:
    """Convert writes to index records by flattening the metadata struct into columns."""
    return writes.selectExpr("*", "metadata.*").selectExpr(*INDEX_RECORDS.names)


def get_latest_records(writes: DataFrame) -> DataFrame:
    """Return the latest index record for each chunk in a write log, ignoring writes without a valid embedding."""
    return first_per_group(
        to_index_records(writes.filter(is_valid_embedding("embedding"))),
        ["chunk_id"],
        write_precedence(),
    )


def find_stale_chunks(records: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Find records with no vocabulary entry, entries with no record, and records whose name differs from the entry's."""
    expected = _vocabulary_entries(vocabularies).selectExpr(
        "chunk_id", "name as expected_name", "true as listed"
    )
    name_expr = "case kind when 'artist' then artist when 'style' then style when 'genre' then genre end"
    indexed = records.selectExpr(
        "chunk_id", f"{name_expr} as indexed_name", "true as stored"
    )
    issue = """case when listed is null then 'orphan' when stored is null then 'missing'
                    when (indexed_name = expected_name) is not true then 'renamed' end"""
    return (
        expected.join(indexed, "chunk_id", "full")
        .selectExpr("chunk_id", f"{issue} as issue", "expected_name", "indexed_name")
        .filter("issue is not null")
    )
