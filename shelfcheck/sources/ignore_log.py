"""The ignore log that jobs and streams append to and audits read (see ``batch_log``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcheck import schemas
from shelfcheck.sources import batch_log


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All rows of the log; none if nothing was written yet."""
    return batch_log.read(spark, log, schemas.IGNORE_LIST)


def append(rows: DataFrame, log: str, name: str | None = None) -> None:
    """Add a batch. A batch of the same name is replaced, so a repeated write adds nothing."""
    batch_log.append(rows, log, schemas.IGNORE_LIST, name)


def replace_by(spark: SparkSession, log: str, compact: Callable[[DataFrame], DataFrame]) -> None:
    """Let ``compact(rows)`` stand for all that is in the log now."""
    batch_log.replace_by(spark, log, schemas.IGNORE_LIST, compact)
