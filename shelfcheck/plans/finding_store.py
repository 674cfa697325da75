"""Findings kept in a stored table and brought up to date when records or labels change.

A change of a record's formats or of a call number's label can only concern the
copies below it. Those alone are judged again, and what differs from the stored
findings is added to the table as a batch of its own: findings that are gone, and
new ones. Since copies are judged by the catalogue as it is, batches may come in
any order, overlap, or come twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck import schemas
from shelfcheck.operators import findings as fnd
from shelfcheck.operators.facts import audit_facts
from shelfcheck.session import stored
from shelfcheck.sources import batch_log
from shelfcheck.sources.catalog import Catalog

ADDED, WITHDRAWN = "added", "withdrawn"
_KEY = ["report_name", "copy_id"]
_FINDING = [*_KEY, "bib_id", "system_id"]
_SCHEMA = schemas.STORED_FINDING


def _latest(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("bib_id", "system_id", "change", "step"), "step").alias("last")
    return rows.groupBy(*_KEY).agg(last).select(*_KEY, "last.*").where(F.col("change") == ADDED)


def current_findings(spark: SparkSession, store: str) -> DataFrame:
    """The findings that the table at ``store`` holds: report_name, copy_id, bib_id and system_id."""
    return _latest(batch_log.read(spark, store, _SCHEMA)).select(*_FINDING)


def start(catalog: Catalog, store: str) -> None:
    """Fill a new table with all findings of the catalogue."""
    found = fnd.flag(catalog).select(*_FINDING, F.lit(ADDED).alias("change"), F.lit(0).cast("long").alias("step"))
    batch_log.append(found, store, _SCHEMA)


def apply_changes(catalog: Catalog, store: str, records: DataFrame, call_numbers: DataFrame) -> DataFrame:
    """Judge the copies again that hang on changed ``records`` (bib_id) or
    ``call_numbers`` (call_number_id), and bring the table up to date.

    ``catalog`` is the catalogue after the changes. Returns what they changed:
    report_name, copy_id, bib_id, system_id and change, ``added`` or ``withdrawn``.
    """
    spark = catalog.spark
    changed = call_numbers.select(F.col("call_number_id").alias("id")).union(
        catalog.call_number.join(records.select(F.col("bib_id").alias("record")), "record", "left_semi").select("id")
    )
    numbers = catalog.call_number.join(changed, "id", "left_semi")
    copies = stored(catalog.item_copy.join(numbers.select(F.col("id").alias("call_number")), "call_number", "left_semi"), "changed-copies")
    touched = catalog.replace(
        item_copy=copies,
        call_number=numbers,
        record_entry=catalog.record_entry.join(numbers.select(F.col("record").alias("id")), "id", "left_semi"),
    )
    now = fnd.flag(catalog, facts=audit_facts(touched)).select(*_FINDING)
    table = batch_log.read(spark, store, _SCHEMA)
    step = (table.agg(F.max("step")).first()[0] or 0) + 1
    before = _latest(table.join(copies.select(F.col("id").alias("copy_id")), "copy_id", "left_semi")).select(*_FINDING)
    changes = stored(
        now.join(before, _KEY, "left_anti")
        .withColumn("change", F.lit(ADDED))
        .unionByName(before.join(now, _KEY, "left_anti").withColumn("change", F.lit(WITHDRAWN)))
        .withColumn("step", F.lit(step).cast("long")),
        "finding-changes",
    )
    batch_log.append(changes, store, _SCHEMA)
    return changes.drop("step")


def compact(spark: SparkSession, store: str) -> None:
    """Replace the batches of the table by the findings that they come to."""
    batch_log.replace_by(spark, store, _SCHEMA, _latest)
