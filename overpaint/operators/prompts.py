"""Build prompts and generate narratives from model findings and their search hits."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.functions.language import TextWriter, restate_findings
from overpaint.functions.text import fill_template, format_fixed_point, null_to_empty
from overpaint.operators.batches import map_batches
from overpaint.schemas import CLASS_TASKS, UNKNOWN_LABEL

HITS_PER_REQUEST = 5
MAX_NARRATIVE_TOKENS = 300

# Templates and messages for context lines, prompts and generation errors.
CONTEXT_LINE_TEMPLATE = "- {text} (relevance: {score})"
NO_CONTEXT = "No additional context available."
HIDDEN_FOUND = "a hidden painting was detected beneath the surface"
HIDDEN_NOT_FOUND = "no hidden painting was detected"
PROMPT_TEMPLATE = (
    "You are an art historian analyzing a painting. Based on the model's predictions and the retrieved art history "
    "context, write a concise, grounded narrative about this painting.\n\n"
    "Model predictions:\n- Style: {style}\n- Artist: {artist}\n- Genre: {genre}\n"
    "- Hidden layer: {status}\n- Confidence: {percent}%\n\n"
    "Retrieved art history context:\n{context}\n\n"
    "Write a 3-4 sentence narrative that connects the model's findings with the historical context. "
    "If a hidden painting was detected, discuss what this might mean historically."
)
NARRATIVE_ERROR_PREFIX = "Narrative generation failed: "


def query_text() -> Column:
    """Build a search query from a finding's ``artist``, ``style`` and ``genre``, omitting an unknown artist."""
    artist_expr = f"if(artist in ('', '{UNKNOWN_LABEL}'), null, artist)"
    return F.expr(
        f"concat_ws(' ', {artist_expr}, nullif(style, ''), nullif(genre, ''))"
    )


def explode_hits(
    results_df: DataFrame, key_col: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Explode ``hits`` into rows with a 1-based ``hit_rank``, replacing null ``fields`` with empty strings."""
    field_exprs = (f"coalesce(hit.{name}, '') as {name}" for name in fields)
    hits_df = results_df.selectExpr(key_col, "posexplode(hits) as (place, hit)")
    return hits_df.selectExpr(
        key_col, "place + 1 as hit_rank", "hit.chunk_id", "hit.score", *field_exprs
    )


def context_block() -> Column:
    """Format ``hits`` as one line each, falling back to ``NO_CONTEXT`` if there are none."""

    def format_hit(hit: Column) -> Column:
        return fill_template(
            CONTEXT_LINE_TEMPLATE,
            text=F.coalesce(hit["text"], F.lit("")),
            score=format_fixed_point(hit["score"], 2),
        )

    return F.when(
        F.expr("size(hits) > 0"), F.array_join(F.transform("hits", format_hit), "\n")
    ).otherwise(NO_CONTEXT)


def prompt(detected_col: str, confidence_col: str) -> Column:
    """Build the prompt from a row's three labels, ``hits``, and the given detection and confidence columns."""
    return fill_template(
        PROMPT_TEMPLATE,
        **{task: null_to_empty(task) for task in CLASS_TASKS},
        status=F.when(F.col(detected_col), HIDDEN_FOUND).otherwise(HIDDEN_NOT_FOUND),
        percent=format_fixed_point(F.expr(f"100 * {confidence_col}"), 1),
        context=context_block(),
    )


def with_narratives(
    prompts_df: DataFrame, writer: TextWriter = restate_findings
) -> DataFrame:
    """Add a generated ``narrative`` for each ``prompt``. If ``writer`` raises, the narrative holds the error message.

    The writer is called every time the result is evaluated, so materialize the result before reusing it.
    """

    def generate_narrative(text: str | None) -> str | None:
        try:
            return None if text is None else str(writer(text, MAX_NARRATIVE_TOKENS))
        except Exception as error:
            return NARRATIVE_ERROR_PREFIX + (str(error) or type(error).__name__)

    def generate_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "narrative": pa.array(
                [generate_narrative(text) for text in batch["prompt"].to_pylist()],
                pa.string(),
            )
        }

    return map_batches(prompts_df, generate_batch, "narrative string")
