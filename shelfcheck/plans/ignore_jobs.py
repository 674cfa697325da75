"""Jobs that maintain the ignore log: append, stream, compact, daily counts.

All of them work on an ignore log (``sources.ignore_log``), which the nightly
audit reads when it is given the log's path. Each ``*_job(spark, base)`` reads its inputs from
``base`` and writes into a fresh folder of its own (see
``session.work_folder``), then returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.operators import feedback as fb
from shelfcheck.operators import ignore as ign
from shelfcheck.session import work_folder
from shelfcheck.sources import ignore_log
from shelfcheck.sources.catalog import load_ignore_sources, load_submissions, table_path
from shelfcheck.streaming import feedback as stream
from shelfcheck.streaming.double_posts import double_posts, watch_double_posts


def append_feedback(submissions: DataFrame, log: str, quarantine_path: str) -> None:
    """Append accepted posts to the ignore log and rejects to the quarantine."""
    submissions = submissions.persist()
    try:
        ignore_log.append(fb.ignore_rows(submissions), log)
        fb.rejects(submissions).write.mode("append").parquet(quarantine_path)
    finally:
        submissions.unpersist()


def take_in(submissions: DataFrame, log: str, quarantine_path: str) -> None:
    """Bring the ignore log up to date with all posts so far.

    Dismissals that the log already holds from the same time or earlier are
    passed over, so posts may be handed in again. Rejects replace those in
    ``quarantine_path``.
    """
    spark = submissions.sparkSession
    key = ["report_name", "system_id", "copy_id"]
    known = ignore_log.read_log(spark, log).select(*key, F.col("submitted_at").alias("known_at"))
    rows = fb.ignore_rows(submissions).groupBy(*key).agg(F.min("submitted_at").alias("submitted_at"))
    new = rows.join(known.groupBy(*key).agg(F.min("known_at").alias("known_at")), key, "left").where(
        "known_at IS NULL OR known_at > submitted_at"
    )
    ignore_log.append(new, log)
    fb.rejects(submissions).write.mode("overwrite").parquet(quarantine_path)


def append_job(spark: SparkSession, base: str) -> DataFrame:
    """Append the posts in ``base`` to a new log; the ignore list and the log after."""
    root = work_folder(spark, "ignore-append")
    append_feedback(load_submissions(spark, table_path(base, "ignore_submissions")), f"{root}/log", f"{root}/quarantine")
    return load_ignore_sources(spark, base, log=f"{root}/log").ignore_list.select(*ign.ENTRY_COLUMNS)


def compact_log(spark: SparkSession, log: str) -> None:
    """Replace what is in the log by its compacted form; writers may go on meanwhile."""
    ignore_log.replace_by(spark, log, ign.compact)


def compaction_job(spark: SparkSession, base: str) -> DataFrame:
    """Put the ignore list of ``base`` into a new log, compact it, and return the log."""
    log = work_folder(spark, "ignore-compacted")
    ignore_log.append(load_ignore_sources(spark, base).ignore_list, log)
    compact_log(spark, log)
    return ignore_log.read_log(spark, log)


def stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the feedback stream over ``base`` until caught up; rows appended."""
    root = work_folder(spark, "ignore-stream")
    query = stream.ingest_feedback(
        stream.read_submissions_stream(spark, table_path(base, "ignore_submissions")),
        f"{root}/log",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return ignore_log.read_log(spark, f"{root}/log").select(*ign.ENTRY_COLUMNS)


def daily_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily-dismissals stream over ``base``; the daily totals."""
    root = work_folder(spark, "dismissals-daily")
    query = stream.count_daily_dismissals(
        stream.read_submissions_stream(spark, table_path(base, "ignore_submissions")),
        f"{root}/partials",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return stream.daily_dismissals(spark, f"{root}/partials")


def double_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the watch for double posts over ``base`` until caught up; all series found."""
    root = work_folder(spark, "double-posts")
    posts = stream.read_submissions_stream(spark, table_path(base, "ignore_submissions"))
    watch_double_posts(posts, f"{root}/found", f"{root}/checkpoint").awaitTermination()
    return double_posts(spark, f"{root}/found")
