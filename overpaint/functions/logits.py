"""Column expressions that convert model logits to predictions and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def predicted_class(logits_col: str) -> Column:
    """Return the zero-based argmax of the logits, taking the first index on ties."""
    return F.expr(f"int(array_position({logits_col}, array_max({logits_col}))) - 1")


def probability(logit_col: str) -> Column:
    """Apply the sigmoid function. Extreme logits saturate to 0 or 1."""
    return F.expr(f"1 / (1 + exp(-{logit_col}))")


def probabilities(logits_col: str) -> Column:
    """Apply :func:`probability` to each logit in an array column."""
    return F.expr(f"transform({logits_col}, logit -> 1 / (1 + exp(-logit)))")
