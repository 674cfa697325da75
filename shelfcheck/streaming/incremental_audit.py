"""Streaming audit of copies as they arrive, against the current catalogue.

Copies stream in; call numbers, records, formats, locations, staff and the
organisation tree are static. What the rules need of records and call numbers
is stored once, without the records' text, and each micro-batch is joined to it
and evaluated with the same rule pass as the batch audit. A copy that would be
a finding if its record had a live copy waits until one arrives; only such
findings and the ids of the records in question are read again. From time to
time they are merged, so that a batch reads one merged state and the few
batches after it. Batches write into folders named by batch id with overwrite,
so a replay after a restart neither loses nor repeats findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcheck.operators import findings as fnd
from shelfcheck.operators import rules as R
from shelfcheck.operators.facts import audit_facts, holdings, live
from shelfcheck.session import work_folder
from shelfcheck.sources.catalog import Catalog
from shelfcheck.streaming.feedback import BATCH_COLUMN, _batch_folder

FINDING_COLUMNS = ("report_name", "copy_id", "bib_id", "system_id")
RECORDS_SCHEMA = "bib_id bigint"
FINDINGS_SCHEMA = "report_name string, copy_id bigint, bib_id bigint, system_id bigint"
POSSIBLE_SCHEMA = f"{FINDINGS_SCHEMA}, needs_live boolean"
#: Batches between two merges of the state.
MERGE_EVERY = 16


def _read_batches(spark: SparkSession, root: str, schema, upto: int) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(root)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    if BATCH_COLUMN in df.columns:
        df = df.filter(F.col(BATCH_COLUMN) <= upto).drop(BATCH_COLUMN)
    return df


def _state_before(spark: SparkSession, root: str, schema: str, batch_id: int, merge_every: int) -> DataFrame:
    """Rows of the latest merge before a batch and of the batches since."""
    first = batch_id // merge_every * merge_every
    paths = [_batch_folder(root, k) for k in range(first, batch_id)]
    if first:
        paths.append(_batch_folder(f"{root}_merged", first - 1))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def audit_batch(
    catalog: Catalog,
    held: DataFrame,
    batch: DataFrame,
    batch_id: int,
    state_path: str,
    findings_path: str,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
    merge_every: int = MERGE_EVERY,
) -> None:
    """Evaluate one batch of copies and write its new findings.

    ``held``: the stored result of ``holdings``. Batches are numbered from 0
    without gaps, and ``merge_every`` is the same for all batches of a state.
    """
    spark = batch.sparkSession
    live_path, possible_path = f"{state_path}/live", f"{state_path}/possible"
    on_live_records = [rule.report_name for rule in rules if R.LIVE_RECORD in rule.requires]
    facts = audit_facts(catalog.replace(item_copy=batch), held=held).persist()
    try:
        beside_deleted = held.filter("cn_deleted").select("bib_id")
        live_now = facts.filter(live()).select("bib_id").distinct().join(beside_deleted, "bib_id", "left_semi")
        live_now.write.mode("overwrite").parquet(_batch_folder(live_path, batch_id))
        # A live copy is one on its record; others may have to wait for one.
        needs_live = F.col("report_name").isin(*on_live_records) & ~F.col("live")
        possible = fnd.flag(catalog, [_without_live_record(rule) for rule in rules], facts=facts)
        possible.select(*FINDING_COLUMNS, needs_live.alias("needs_live")).write.mode("overwrite").parquet(
            _batch_folder(possible_path, batch_id)
        )
    finally:
        facts.unpersist()

    live_before = _state_before(spark, live_path, RECORDS_SCHEMA, batch_id, merge_every)
    live_so_far = live_before.unionByName(spark.read.schema(RECORDS_SCHEMA).parquet(_batch_folder(live_path, batch_id)))
    own = spark.read.schema(POSSIBLE_SCHEMA).parquet(_batch_folder(possible_path, batch_id))
    waiting = _state_before(spark, possible_path, POSSIBLE_SCHEMA, batch_id, merge_every).filter("needs_live")
    found = (
        own.filter("NOT needs_live")
        .unionByName(own.filter("needs_live").join(live_so_far, "bib_id", "left_semi"))
        .unionByName(waiting.join(live_so_far.join(live_before, "bib_id", "left_anti"), "bib_id", "left_semi"))
    )
    found.select(*FINDING_COLUMNS).write.mode("overwrite").parquet(_batch_folder(findings_path, batch_id))
    if (batch_id + 1) % merge_every == 0:
        live_so_far.distinct().write.mode("overwrite").parquet(_batch_folder(f"{live_path}_merged", batch_id))
        waiting.unionByName(own.filter("needs_live")).join(live_so_far, "bib_id", "left_anti").select(
            *FINDING_COLUMNS, "needs_live"
        ).write.mode("overwrite").parquet(_batch_folder(f"{possible_path}_merged", batch_id))


def _without_live_record(rule: R.Rule) -> R.Rule:
    return replace(rule, requires=tuple(name for name in rule.requires if name != R.LIVE_RECORD))


def audit_copy_stream(
    catalog: Catalog,
    copies: DataFrame,
    findings_path: str,
    state_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental audit over a stream of copies.

    Records and call numbers are read once, at the start; a restart sees the
    catalogue as it is then.
    """
    spark = catalog.spark
    held_path = work_folder(spark, "holdings")
    holdings(catalog).write.parquet(held_path)
    held = spark.read.parquet(held_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        audit_batch(catalog, held, batch, batch_id, state_path, findings_path)

    writer = copies.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_findings(spark: SparkSession, findings_path: str) -> DataFrame:
    """All findings the stream has emitted."""
    return _read_batches(spark, findings_path, FINDINGS_SCHEMA, 1 << 62).select(*FINDING_COLUMNS)
