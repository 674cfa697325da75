"""Tables that grow by whole batches and can be compacted while others read and write.

A log is a folder with three parts:

* ``entries/batch=<name>``: what writers added, one folder for each batch;
* ``compacted/batch=<name>``: what a compaction made of all earlier batches;
* ``states``: one small file for each compaction, naming its result and the
  batches that it stands for.

The newest state counts. It appears at once, as a single file, so a reader sees
the log either before a compaction or after it, never both. Batches that came
meanwhile are named in no state and stay. Readers leave out replaced batches by
name, so Spark doesn't open their files. Nothing is ever rewritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH = "batch"
_STATE = "version long, name string, replaced array<string>"


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def _live(spark: SparkSession, log: str, schema: StructType) -> tuple[DataFrame, DataFrame, int, list[str]]:
    """Entries that no compaction stands for, the last compaction's rows, its version and what it replaced."""
    log = log.rstrip("/")
    state = _read(spark, f"{log}/states", _STATE).orderBy(F.desc("version"), F.desc("name")).first()
    entries = _read(spark, f"{log}/entries", StructType([*schema.fields, StructField(BATCH, StringType())]))
    if state is None:
        return entries, spark.createDataFrame([], schema), 0, []
    compacted = _read(spark, f"{log}/compacted/{BATCH}={state['name']}", schema)
    return entries.where(~F.col(BATCH).isin(*state["replaced"])), compacted, state["version"], list(state["replaced"])


def read(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All rows of the log as it is now; none if nothing was written yet."""
    entries, compacted, version, _ = _live(spark, log, schema)
    rows = entries.select(*schema.names)
    return rows.unionByName(compacted) if version else rows


def append(rows: DataFrame, log: str, schema: StructType, name: str | None = None) -> None:
    """Add a batch. A batch of the same name is replaced, so a repeated write adds nothing."""
    path = f"{log.rstrip('/')}/entries/{BATCH}={name or f'added-{uuid.uuid4().hex}'}"
    rows.select(*schema.names).write.mode("overwrite").parquet(path)


def replace_by(spark: SparkSession, log: str, schema: StructType, compact: Callable[[DataFrame], DataFrame]) -> None:
    """Let ``compact(rows)`` stand for all that is in the log now."""
    entries, compacted, version, replaced = _live(spark, log, schema)
    names = [r[0] for r in entries.select(BATCH).distinct().collect()]
    name = f"compacted-{uuid.uuid4().hex}"
    rows = entries.select(*schema.names).unionByName(compacted)
    compact(rows).select(*schema.names).write.parquet(f"{log.rstrip('/')}/compacted/{BATCH}={name}")
    state = spark.createDataFrame([(version + 1, name, sorted({*replaced, *names}))], _STATE)
    state.coalesce(1).write.mode("append").parquet(f"{log.rstrip('/')}/states")
