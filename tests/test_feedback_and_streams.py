"""Feedback validation, the append job, compaction and the streaming jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcheck import schemas
from shelfcheck.operators import feedback as fb
from shelfcheck.operators import ignore as ign
from shelfcheck.plans import ignore_jobs
from shelfcheck.sources import ignore_log
from shelfcheck.sources.catalog import load_submissions, table_path
from shelfcheck.streaming import feedback as stream

T = dt.datetime(2026, 1, 2, 3, 4, 5)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_posts_are_validated(spark):
    # Made-up reviewer posts, including malformed ones.
    posts = spark.createDataFrame(
        [
            (" DVD-mismatch\t", " 10 ", ["1", " 2", "2", "12e3", "abc", "", None, "-5"], T),
            ("", "10", ["3"], T),
            (None, "10", ["3"], T),
            ("VHS-mismatch", "1.5", ["3"], T),
            ("VHS-mismatch", None, ["3"], T),
            ("VHS-mismatch", "10", [], T),
            ("VHS-mismatch", "10", None, T),
        ],
        schemas.IGNORE_SUBMISSIONS,
    )
    assert _bag(fb.ignore_rows(posts)) == [
        ("DVD-mismatch", 10, -5, T),
        ("DVD-mismatch", 10, 1, T),
        ("DVD-mismatch", 10, 2, T),
        ("DVD-mismatch", 10, 2, T),
    ]
    reasons = sorted(((r["reason"], r["element"]) for r in fb.rejects(posts).collect()), key=lambda x: (x[0], x[1] or ""))
    assert reasons == sorted(
        [
            ("bad_id", "12e3"),
            ("bad_id", "abc"),
            ("bad_id", ""),
            ("bad_id", None),
            ("missing_report", None),
            ("missing_report", None),
            ("bad_system", None),
            ("bad_system", None),
            ("no_ids", None),
            ("no_ids", None),
        ],
        key=lambda x: (x[0], x[1] or ""),
    )


def test_legacy_files_are_parsed_not_run(spark):
    body = (
        "insert into ignore_list\r\n values\r\n('DVD-mismatch', 10 ,501),( 'x' ,abc,0);"
        "INSERT INTO ignore_list VALUES ;"
        "INSERT INTO ignore_list VALUES ('VHS-mismatch',-3,7);INSERT INTO ignore_list VALUES ('a;b',1,2),('c',3,4);"
    )
    files = spark.createDataFrame([("20200102030405.sql", body)], schemas.IGNORE_FILES)
    got = _bag(ign.legacy_ignore_import(files).drop("file_name"))
    at = dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got == [
        ("DVD-mismatch", 10, 501, at),
        ("VHS-mismatch", -3, 7, at),
        ("a;b", 1, 2, at),
        ("c", 3, 4, at),
        ("x", None, 0, at),
    ]


def test_compaction_keeps_what_reports_hide(spark):
    log = spark.createDataFrame(
        [("A", 1, 5, T), ("A", 1, 5, T + dt.timedelta(days=1)), ("A", None, 5, T), ("B", 1, None, T)],
        schemas.IGNORE_LIST,
    )
    assert _bag(ign.compact(log)) == [("A", 1, 5, T)]
    assert _bag(ign.duplicates(log).select("entries")) == [(2,)]


def test_append_job_only_adds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    result = ignore_jobs.append_job(spark, base)
    existing = spark.read.parquet(table_path(base, "ignore_list"))
    new = fb.ignore_rows(load_submissions(spark, table_path(base, "ignore_submissions")))
    assert result.count() == existing.count() + new.count()
    assert existing.exceptAll(result).count() == 0


@pytest.mark.parametrize("in_parts", [False, True])
def test_feedback_stream_survives_restart(spark, data_root, tmp_path, in_parts):
    source = table_path(os.path.join(data_root, "sf0.01"), "ignore_submissions")
    expected = fb.ignore_rows(load_submissions(spark, source))
    if in_parts:
        load_submissions(spark, source).repartition(3).write.parquet(str(tmp_path / "posts.parquet"))
        source = str(tmp_path / "posts.parquet")
    for _ in range(2):
        query = stream.ingest_feedback(
            stream.read_submissions_stream(spark, source, max_files_per_trigger=1),
            str(tmp_path / "log"),
            str(tmp_path / "quarantine"),
            str(tmp_path / "checkpoint"),
        )
        query.awaitTermination()
        got = ignore_log.read_log(spark, str(tmp_path / "log"))
        assert _bag(got) == _bag(expected)


def test_daily_stream_counts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = fb.ignore_rows(load_submissions(spark, table_path(base, "ignore_submissions")))
    expected = rows.groupBy(F.to_date("submitted_at").alias("day"), "report_name").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("copy_id").alias("distinct_copies")
    )
    got = ignore_jobs.daily_stream_job(spark, base)
    assert _bag(got) == _bag(expected)
