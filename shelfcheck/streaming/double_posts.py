"""Streaming watch for reviewer posts that were sent twice within minutes.

Posts of equal content form a series while each follows the one before within
``GAP``. Every micro-batch joins its posts to those kept from earlier ones,
works out the series anew, and writes down the ones that are over: those that no
post can join any more, since posts older than ``LATEST`` before the newest are
not waited for. Only the posts of other series are kept for the next batch.

Each batch writes into folders named by its number, from what the batch before
left, so a batch that is repeated after a restart writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shelfcheck.operators import feedback as fb
from shelfcheck.schemas import POST_SERIES, POST_TIMES
from shelfcheck.sources.catalog import read_table
from shelfcheck.streaming.feedback import BATCH_COLUMN, _batch_folder

GAP = "INTERVAL 10 MINUTES"
LATEST = "INTERVAL 30 DAYS"
_CONTENT = ["report_name", "system_id", "copy_ids"]


def _with_series(posts: DataFrame) -> DataFrame:
    """Posts (content, submitted_at and n, how many came at that time) with the number of their series."""
    order = Window.partitionBy(*_CONTENT).orderBy("submitted_at")
    before = F.lag("submitted_at").over(order)
    starts = F.coalesce(F.col("submitted_at") >= before + F.expr(GAP), F.lit(True))
    return posts.withColumn("starts", starts.cast("int")).withColumn("series", F.sum("starts").over(order)).drop("starts")


def _summed(posts: DataFrame) -> DataFrame:
    return posts.groupBy(*_CONTENT, "series").agg(
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"), F.sum("n").alias("posts")
    )


def watch_double_posts(submissions: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start the watch over a stream of posts; ``double_posts`` reads what it found under ``out``."""

    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        kept = _kept(spark, out, number - 1)
        newest_before = kept.agg(F.max("submitted_at")).first()[0]
        new = fb.accepted_posts(batch).groupBy(*_CONTENT, "submitted_at").agg(F.count("*").alias("n"))
        if newest_before is not None:
            # A post that comes too late would only make up a part of its series.
            new = new.where(F.col("submitted_at") >= F.lit(str(newest_before)).cast("timestamp_ntz") - F.expr(LATEST))
        posts = kept.unionByName(new).groupBy(*_CONTENT, "submitted_at").agg(F.sum("n").alias("n"))
        newest = posts.agg(F.max("submitted_at").alias("newest"))
        marked = _with_series(posts).crossJoin(F.broadcast(newest))
        last = F.max("submitted_at").over(Window.partitionBy(*_CONTENT, "series"))
        # The newest post stays, for its time.
        over = (last + F.expr(GAP) <= F.col("newest") - F.expr(LATEST))
        marked = marked.withColumn("over", over).persist()
        try:
            _summed(marked.where("over")).where("posts > 1").select(*POST_SERIES.names).write.mode("overwrite").parquet(
                _batch_folder(f"{out}/over", number)
            )
            marked.where("NOT over").select(*POST_TIMES.names).write.mode("overwrite").parquet(_batch_folder(f"{out}/kept", number))
        finally:
            marked.unpersist()

    writer = submissions.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def _kept(spark: SparkSession, out: str, number: int) -> DataFrame:
    """The posts that batch ``number`` left for the next one."""
    return read_table(spark, _batch_folder(f"{out}/kept", number), POST_TIMES, strict=False, missing_ok=True)


def double_posts(spark: SparkSession, out: str) -> DataFrame:
    """All series of two or more posts so far: content, first_at, last_at and posts."""
    over = read_table(spark, f"{out}/over", POST_SERIES, strict=False, missing_ok=True).select(*POST_SERIES.names)
    numbered = StructType([*POST_TIMES.fields, StructField(BATCH_COLUMN, LongType())])
    kept = read_table(spark, f"{out}/kept", numbered, strict=False, missing_ok=True)
    # What the last batch left is still open.
    last = kept.agg(F.max(BATCH_COLUMN)).first()[0]
    still_open = _summed(_with_series(kept.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)))
    return over.unionByName(still_open.where("posts > 1").select(*POST_SERIES.names))
