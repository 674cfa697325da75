"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables with at most this many rows are shipped to every task.
SMALL_DIMENSION_ROWS = 200_000


_counted: "weakref.WeakKeyDictionary[DataFrame, dict[int, int]]" = weakref.WeakKeyDictionary()


def bounded_count(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> int:
    """Rows of ``df``, reading at most ``max_rows + 1`` (so at most that).

    The answer is remembered for the same DataFrame object, so a dimension
    used by several parts of one job is counted once.
    """
    answers = _counted.setdefault(df, {})
    if max_rows not in answers:
        answers[max_rows] = df.limit(max_rows + 1).count()
    return answers[max_rows]


def is_small(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return bounded_count(df, max_rows) <= max_rows


def broadcast_when_small(
    df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS, check: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    ``check`` may name a source table known to have at least as many rows as
    ``df`` (a lookup derived from it), so the check reads the source instead
    of computing ``df`` twice. Larger inputs keep a shuffle join, which
    adaptive execution may still turn into a broadcast at runtime when the
    actual size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if is_small(check if check is not None else df, max_rows):
        return F.broadcast(df)
    return df
