"""Deterministic random numbers derived from a hash of a seed, a salt and the row key.

Unlike ``rand()``, they are stable across repartitioning and task retries. Each random decision uses its own salt, so
that two decisions about the same row are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash_sql(seed: int, salt: str, keys: tuple[str, ...]) -> str:
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(keys)})"


def row_seed(seed: int, salt: str, *keys: str) -> Column:
    """Return a non-negative 63-bit integer for seeding a per-row RNG."""
    return F.expr(f"shiftrightunsigned({_hash_sql(seed, salt, keys)}, 1)")


def uniform(
    seed: int, salt: str, *keys: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a value sampled uniformly from ``[low, high)``."""
    return F.expr(uniform_sql(seed, salt, *keys, low=low, high=high))


def uniform_sql(
    seed: int, salt: str, *keys: str, low: float = 0.0, high: float = 1.0
) -> str:
    """Return :func:`uniform` as a SQL string, for use inside a larger expression."""
    unit_uniform = f"shiftrightunsigned({_hash_sql(seed, salt, keys)}, 11) / {2**53}D"
    return f"({float(low)!r}D + {float(high - low)!r}D * ({unit_uniform}))"
