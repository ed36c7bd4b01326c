"""Schemas of all tables that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT = FloatType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_BYTES = BinaryType()
_INSTANT = TimestampType()
_VECTOR = ArrayType(FloatType())

SPLITS = ("train", "val", "test")
CLASS_TASKS = ("style", "artist", "genre")
TASKS = (*CLASS_TASKS, "hidden", "heatmap")
# Label column for each classification task in the silver and gold tables.
LABEL_COLUMNS = {"style": "style", "artist": "artist", "genre": "primary_genre"}
UNMAPPED_INDEX = -1
UNKNOWN_LABEL = "unknown"
EMBEDDING_SIZE = 384


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Pixel data is one byte per value, in row-major order with interleaved channels.
PICTURE = _build_schema(height=_INT, width=_INT, channels=_INT, data=_BYTES)
PICTURE_STORE = _build_schema(path=_TEXT, image=PICTURE)

DELIVERIES = _build_schema(
    delivery_id=_LONG, path=_TEXT, delivered_at=_INSTANT, content=_TEXT
)
DELIVERY_LEDGER = _build_schema(
    delivery_id=_LONG, path=_TEXT, delivered_at=_INSTANT, size_bytes=_LONG
)
CATALOG = _build_schema(
    filename=_TEXT,
    artist=_TEXT,
    genre=_TEXT,
    description=_TEXT,
    phash=_TEXT,
    width=_INT,
    height=_INT,
    genre_count=_INT,
    subset=_TEXT,
)
CATALOG_INTEGERS = ("width", "height", "genre_count")
CATALOG_REQUIRED = ("filename", "artist", "phash", "width", "height", "subset")
CATALOG_VERSION = "1.0"

BRONZE = _build_schema(
    *CATALOG,
    styles=_TEXT,
    ingestion_timestamp=_TEXT,
    source_dataset=_TEXT,
    schema_version=_TEXT,
    ingestion_id=_TEXT,
)
STREAMED_BRONZE = _build_schema(
    *_build_schema(delivery_id=_LONG, line_no=_INT, path=_TEXT),
    *CATALOG,
    styles=_TEXT,
    schema_version=_TEXT,
)
_WORK = _build_schema(
    filename=_TEXT,
    style=_TEXT,
    artist=_TEXT,
    primary_genre=_TEXT,
    description=_TEXT,
    phash=_TEXT,
    width=_INT,
    height=_INT,
    genre_count=_INT,
)
SILVER = _build_schema(*_WORK, subset=_TEXT)
SILVER_ENTRIES = _build_schema(
    *SILVER, raw_artist=_TEXT, raw_genre=_TEXT, deleted=_FLAG
)
GOLD = _build_schema(
    *_WORK, style_idx=_INT, artist_idx=_INT, genre_idx=_INT, split=_TEXT
)
VOCABULARIES = _build_schema(task=_TEXT, idx=_INT, label=_TEXT)

MANIFEST = _build_schema(
    id=_LONG,
    split=_TEXT,
    filename=_TEXT,
    mask=_TEXT,
    top_source=_TEXT,
    hidden_source=_TEXT,
    alpha=_DOUBLE,
    top_style_idx=_INT,
    top_artist_idx=_INT,
    top_genre_idx=_INT,
    hidden_style_idx=_INT,
    hidden_artist_idx=_INT,
    hidden_genre_idx=_INT,
)
# Column name for each image type in a pair.
PICTURE_COLUMNS = {
    "top": "top_image",
    "hidden": "hidden_image",
    "composite": "composite",
    "mask": "mask_image",
}
PAIR_PICTURES = _build_schema(
    *MANIFEST, **dict.fromkeys(PICTURE_COLUMNS.values(), PICTURE)
)
TRAINING_PAIRS = _build_schema(
    *MANIFEST, composite=PICTURE, mask_image=PICTURE, features=_VECTOR
)

MODEL_WEIGHTS = _build_schema(layer=_TEXT, unit=_INT, bias=_FLOAT, weights=_VECTOR)
LOGITS = _build_schema(
    style_logits=_VECTOR,
    artist_logits=_VECTOR,
    genre_logits=_VECTOR,
    hidden_logit=_FLOAT,
    heatmap_logits=_VECTOR,
)
SCORED_EXAMPLES = _build_schema(
    *_build_schema(
        score_id=_LONG,
        run_name=_TEXT,
        epoch=_INT,
        split=_TEXT,
        batch_id=_LONG,
        pair_id=_LONG,
    ),
    *_build_schema(scored_at=_INSTANT),
    *LOGITS,
    style_target=_INT,
    artist_target=_INT,
    genre_target=_INT,
    hidden_target=_INT,
    heatmap_target=_VECTOR,
    mix_lambda=_DOUBLE,
    partner_id=_LONG,
)
DAILY_ACCURACY = _build_schema(
    run_name=_TEXT,
    split=_TEXT,
    scored_day=DateType(),
    examples=_LONG,
    style_accuracy=_DOUBLE,
    artist_accuracy=_DOUBLE,
    genre_accuracy=_DOUBLE,
    hidden_accuracy=_DOUBLE,
)
EVALUATION = _build_schema(metric=_TEXT, metric_value=_DOUBLE, examples=_LONG)

RUN_METRICS = _build_schema(
    run_id=_LONG,
    study_id=_LONG,
    epoch=_INT,
    metric=_TEXT,
    metric_value=_DOUBLE,
    logged_at=_INSTANT,
)
RUN_LOSSES = _build_schema(
    run_id=_LONG, epoch=_INT, metric_value=_DOUBLE, logged_at=_INSTANT
)
RUN_STATUS = _build_schema(
    run_id=_LONG,
    best_epoch=_INT,
    best_loss=_DOUBLE,
    last_epoch=_INT,
    epochs_run=_INT,
    stopped=_FLAG,
)

UPLOADS = _build_schema(
    request_id=_LONG, received_at=_INSTANT, file_name=_TEXT, content=_BYTES
)
RESPONSES = _build_schema(
    request_id=_LONG,
    error=_TEXT,
    style=_TEXT,
    artist=_TEXT,
    genre=_TEXT,
    hidden_detected=_FLAG,
    hidden_confidence=_DOUBLE,
    heatmap=ArrayType(_DOUBLE),
)

_CHUNK_METADATA = _build_schema(kind=_TEXT, artist=_TEXT, style=_TEXT, genre=_TEXT)
CHUNK_WRITES = _build_schema(
    write_id=_LONG,
    chunk_id=_TEXT,
    written_at=_INSTANT,
    text=_TEXT,
    metadata=_CHUNK_METADATA,
    embedding=_VECTOR,
)
INDEX_RECORDS = _build_schema(
    *_build_schema(chunk_id=_TEXT, write_id=_LONG, text=_TEXT),
    *_CHUNK_METADATA,
    embedding=_VECTOR,
    written_at=_INSTANT,
)
CONTEXT_REQUESTS = _build_schema(
    request_id=_LONG,
    asked_at=_INSTANT,
    style=_TEXT,
    artist=_TEXT,
    genre=_TEXT,
    has_hidden=_FLAG,
    confidence=_DOUBLE,
    embedding=_VECTOR,
)
CONTEXT_ANSWERS = _build_schema(
    request_id=_LONG,
    query_text=_TEXT,
    hits=_INT,
    context=_TEXT,
    best_chunk_id=_TEXT,
    best_score=_DOUBLE,
)
DOCUMENTS = _build_schema(doc_id=_LONG, text=_TEXT)
