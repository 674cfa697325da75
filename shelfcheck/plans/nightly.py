"""The nightly audit job: run, export, publish manifests and pages.

The catalogue is flagged once and the result stored. The capped findings are
written once (partitioned by system and report) and read back for the manifests
and pages, so every output comes from the same rows and a lost executor never
forces the whole audit to be recomputed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfcheck import schemas
from shelfcheck.operators import findings as fnd
from shelfcheck.plans import analysis, history, ignore_jobs, publish
from shelfcheck.plans.audit import DEFAULT_LIMIT, audit_rows, run_audit
from shelfcheck.session import stored, work_folder
from shelfcheck.sources.catalog import (
    Catalog,
    IgnoreSources,
    load_catalog,
    load_ignore_sources,
    load_submissions,
    read_table,
    table_path,
)
from shelfcheck.streaming import incremental_audit as inc
from shelfcheck.streaming.feedback import read_stream

logger = logging.getLogger(__name__)

_LONGS = {"system_id", "bib_id", "copy_id", "creator_id", "editor_id", "deletor_id", "circ_lib"}

EXPORT_SCHEMA = StructType(
    [
        StructField(
            name,
            IntegerType() if name == "row_no" else LongType() if name in _LONGS else StringType(),
            True,
        )
        for name in publish.EXPORT_SCHEMA_COLUMNS
    ]
)


def read_findings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an export back with its declared schema (partition columns included)."""
    reader = spark.read.schema(EXPORT_SCHEMA)
    if fmt == "csv":
        reader = reader.options(**publish.CSV_OPTIONS)
    elif fmt == "json":
        reader = reader.option("multiLine", False)
    return reader.format(fmt).load(path).select(*publish.EXPORT_SCHEMA_COLUMNS)


def nightly_audit(
    spark: SparkSession,
    base: str,
    out: str,
    limit: int = DEFAULT_LIMIT,
    fmt: str = "parquet",
    ignore_log: str | None = None,
) -> dict[str, DataFrame]:
    """Run the audit and publish findings, manifests and pages under ``out``.

    Copies dismissed in ``ignore_log`` since the last run are hidden as well.
    Returns the published outputs read back, plus the run summary.
    """
    catalog = load_catalog(spark, base)
    ignore = load_ignore_sources(spark, base, log=ignore_log)
    return publish_audit(catalog, ignore, stored(fnd.flag(catalog), "flagged"), out, limit, fmt)


def publish_audit(
    catalog: Catalog, ignore: IgnoreSources, flagged: DataFrame, out: str, limit: int = DEFAULT_LIMIT, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Publish what is ``flagged`` and not dismissed, replacing all earlier output under ``out``.

    Returns the published outputs read back. ``run_summary`` counts the rows of
    all reports, those without any included, which are logged too.
    """
    spark = catalog.spark
    publish.write_findings(run_audit(catalog, ignore, limit=limit, flagged=flagged), f"{out}/findings", fmt)
    published = read_findings(spark, f"{out}/findings", fmt)
    outputs = {
        "report_manifest": publish.report_manifest(published, catalog.org_unit),
        "system_manifest": publish.system_manifest(published, catalog.org_unit),
        "report_documents": publish.report_documents(published, catalog.org_unit),
        "run_summary": analysis.run_summary(catalog, ignore, limit, flagged).coalesce(1),
    }
    for name, frame in outputs.items():
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
    result = {name: spark.read.parquet(f"{out}/{name}") for name in outputs}
    for row in result["run_summary"].orderBy("report_name").collect():
        logger.info("%s: %d rows published", row["report_name"], row["rows_published"])
    result["findings"] = published
    return result


def run_nights(
    spark: SparkSession, base: str, folder: str, nights: list[dt.datetime], limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Run the nightly cycle for each of ``nights`` that ``folder`` doesn't hold yet.

    The folder lasts from night to night:

    * ``ignore_log``: dismissals taken in so far, beside those of ``base``
    * ``quarantine``: posts and ids that were refused
    * ``finding_log.parquet``: all findings of each night, as the history jobs read them
    * ``open``: the findings of the newest nights and since when each has stood
    * ``pages``: the newest findings, manifests and review pages
    * ``shown``, ``changes`` and ``summary``: for each night what the pages hold,
      what that changes, and the rows of each report

    A night takes in the posts of ``base`` made before it. One that was broken off
    is run again as a whole, and a finished one is left as it is. Returns the
    changes of all nights: night, report_name, copy_id, system_id and change,
    ``added`` or ``removed``.
    """
    root = folder.rstrip("/")
    log = f"{root}/ignore_log"
    done = {r[0] for r in _by_night(spark, f"{root}/summary", "night timestamp_ntz").distinct().collect()}
    open_nights = sorted(set(nights) - done)
    if open_nights:
        catalog = load_catalog(spark, base)
        flagged = stored(fnd.flag(catalog), "flagged")
        posts = load_submissions(spark, table_path(base, "ignore_submissions"))
    for night in open_nights:
        at = F.lit(night.isoformat(" ")).cast("timestamp_ntz")
        run = history.run_folder(night)
        ignore_jobs.take_in(posts.where(F.col("submitted_at") < at), log, f"{root}/quarantine/{run}")
        ignore = load_ignore_sources(spark, base, log=log)
        outputs = publish_audit(catalog, ignore, flagged, f"{root}/pages", limit)
        history.log_findings(flagged, night, f"{root}/finding_log.parquet")

        before = max((n for n in done if n < night), default=None)
        newest = max(done | {night})
        if newest == night:
            since = history.still_open(flagged, _open_since(spark, f"{root}/open", before), night)
        else:
            # A night before finished ones may begin series that they go on with.
            since = history.open_findings(history.read_finding_log(spark, f"{root}/finding_log.parquet"))
        since.write.mode("overwrite").parquet(f"{root}/open/{history.run_folder(newest)}")
        shown = outputs["findings"].select(at.alias("night"), *_SHOWN)
        shown.write.mode("overwrite").parquet(f"{root}/shown/{run}")
        now = _by_night(spark, f"{root}/shown/{run}", _SHOWN_SCHEMA)
        last = _by_night(spark, f"{root}/shown/{history.run_folder(before)}", _SHOWN_SCHEMA) if before else now.limit(0)
        key = ["report_name", "copy_id"]
        changes = now.join(last, key, "left_anti").withColumn("change", F.lit("added")).unionByName(
            last.join(now, key, "left_anti").withColumn("change", F.lit("removed"))
        )
        changes.withColumn("night", at).coalesce(1).write.mode("overwrite").parquet(f"{root}/changes/{run}")
        # The summary comes last: a night that has one is finished.
        outputs["run_summary"].withColumn("night", at).write.mode("overwrite").parquet(f"{root}/summary/{run}")
        done.add(night)
    if open_nights:
        ignore_jobs.compact_log(spark, log)
    changes = _by_night(spark, f"{root}/changes", f"{_SHOWN_SCHEMA}, change string")
    return changes.select("night", "report_name", "copy_id", "system_id", "change")


def changes_since_last_night(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Findings of ``base`` as it is now that are new, still open or resolved since the newest
    night in ``folder``. Reads what that night held, however many nights there are."""
    root = folder.rstrip("/")
    last = _by_night(spark, f"{root}/summary", "night timestamp_ntz").agg(F.max("night")).first()[0]
    return history.changes_since(load_catalog(spark, base), _open_since(spark, f"{root}/open", last))


def _open_since(spark: SparkSession, path: str, night: dt.datetime | None) -> DataFrame:
    schema = "report_name string, copy_id bigint, first_run_at timestamp_ntz"
    if night is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{history.run_folder(night)}")


_SHOWN = ("report_name", "copy_id", "system_id")
_SHOWN_SCHEMA = "night timestamp_ntz, report_name string, copy_id bigint, system_id bigint"


def _by_night(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder with one subfolder a night; none if it isn't there yet."""
    declared = StructType.fromDDL(schema)
    return read_table(spark, path, declared, strict=False, missing_ok=True).select(*declared.names)


def nights_job(spark: SparkSession, base: str) -> DataFrame:
    """Nightly cycles at the times of the finding log in ``base``, in a new folder; what each changes."""
    log = history.read_finding_log(spark, table_path(base, "finding_log"))
    nights = [r[0] for r in log.select("run_at").distinct().collect()]
    return run_nights(spark, base, work_folder(spark, "nights"), nights)


def nightly_job(spark: SparkSession, base: str) -> DataFrame:
    """One night over the tables of ``base``, with a log and outputs of its own.

    Takes in the new dismissals, compacts the ignore log, publishes the audit
    and adds all findings to the finding log. Returns the published findings.
    """
    root = work_folder(spark, "night")
    log = f"{root}/ignore_log"
    ignore_jobs.take_in(load_submissions(spark, table_path(base, "ignore_submissions")), log, f"{root}/quarantine")
    ignore_jobs.compact_log(spark, log)
    catalog = load_catalog(spark, base)
    flagged = stored(fnd.flag(catalog), "flagged")
    outputs = publish_audit(catalog, load_ignore_sources(spark, base, log=log), flagged, f"{root}/pages")
    history.log_findings(flagged, dt.datetime.now(), f"{root}/finding_log.parquet")
    return audit_rows(outputs["findings"])


def audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish an audit to a new folder, log the rows of each report, and return the findings."""
    return audit_rows(nightly_audit(spark, base, work_folder(spark, "audit"))["findings"])


def export_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the published findings to a new folder and read them back."""
    out = work_folder(spark, "findings-export")
    catalog = load_catalog(spark, base)
    publish.write_findings(run_audit(catalog, load_ignore_sources(spark, base)), out)
    return read_findings(spark, out)


def incremental_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the copies in ``base`` through the audit; all findings emitted."""
    root = work_folder(spark, "incremental-audit")
    catalog = load_catalog(spark, base)
    copies = read_stream(spark, table_path(base, "item_copy"), schemas.ITEM_COPY)
    query = inc.audit_copy_stream(catalog, copies, f"{root}/findings", f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return inc.read_findings(spark, f"{root}/findings")
