"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that joins broadcast explicitly.
BROADCAST_ROW_LIMIT = 2_000_000


def is_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a dimension has at most ``max_rows`` rows; reads at most one row more."""
    return dim.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after proving it has at most ``max_rows`` rows.

    The proof reads at most ``max_rows + 1`` rows. A larger dimension is returned as is
    and joins by shuffle (adaptive execution may still broadcast it at run time if its
    measured size is small).
    """
    return F.broadcast(dim) if is_small(dim, max_rows) else dim
