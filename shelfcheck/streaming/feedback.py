"""Streaming ingestion of reviewer form posts into the ignore log.

Posts are read as a file stream with the declared schema. Each micro-batch
is validated (``operators.feedback``); accepted ids are appended to the
ignore log and malformed posts to a quarantine, both inside one
``foreachBatch``. Every batch writes into folders named by its batch id with
overwrite, so a restart that replays a batch rewrites the same files: no
post is lost (the checkpoint records progress) and none is written twice.
Late posts (older ``submitted_at``) are kept: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcheck import schemas
from shelfcheck.operators import feedback as fb
from shelfcheck.sources.ignore_log import append

BATCH_COLUMN = "batch"


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in whatever store it lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(where) and store.getFileStatus(where).isFile()


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a table with a declared schema.

    ``path`` is the folder that the table's part files arrive in, or a single
    file, which is read from its parent folder by name.
    """
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_submissions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviewer form posts arriving as Parquet files."""
    return read_stream(spark, path, schemas.IGNORE_SUBMISSIONS, max_files_per_trigger)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def ingest_feedback(
    submissions: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    stream_name: str = "stream",
) -> StreamingQuery:
    """Start the stream that turns posts into rows of the ignore log at ``log_path``.

    Streams that share a log need different names and keep them on a restart.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append(fb.ignore_rows(batch), log_path, f"{stream_name}-{batch_id:012d}")
            fb.rejects(batch).write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    writer = submissions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_partials(batch: DataFrame) -> DataFrame:
    """Per day, report and copy, the ignore rows of one batch."""
    return (
        fb.ignore_rows(batch)
        .groupBy(F.to_date("submitted_at").alias("day"), "report_name", "copy_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_daily_dismissals(
    submissions: DataFrame, partials_path: str, checkpoint_path: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps per-day dismissal counts.

    Each batch stores its (day, report, copy) counts in its own folder; the
    daily totals are an aggregation over those partials, so state lives in
    files rather than in an ever-growing in-memory store, and late posts
    land in their own day.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily_partials(batch).write.mode("overwrite").parquet(_batch_folder(partials_path, batch_id))

    writer = submissions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


PARTIALS_SCHEMA = "day date, report_name string, copy_id bigint, n bigint"


def daily_dismissals(spark: SparkSession, partials_path: str) -> DataFrame:
    """Daily totals from the stored partials: copies and distinct copies."""
    try:
        partials = spark.read.schema(PARTIALS_SCHEMA).parquet(partials_path)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        partials = spark.createDataFrame([], PARTIALS_SCHEMA)
    return partials.groupBy("day", "report_name").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count_distinct("copy_id").cast("bigint").alias("distinct_copies"),
    )
