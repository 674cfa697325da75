"""Reviewer feedback: validate form posts and turn ticked copies into rows.

A post carries a report name, a system id (as typed) and the list of ticked
copy ids (as typed). Posts are accepted when the report name is non-empty
and the system id is an integer after stripping blanks; each ticked id that
is an integer becomes one typed ignore row. Everything else goes to a
quarantine with the reason, so no malformed post is executed, guessed at or
silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.text import integer_or_null, strip_blanks

MISSING_REPORT = "missing_report"
BAD_SYSTEM = "bad_system"
NO_IDS = "no_ids"
BAD_ID = "bad_id"


def _checked(submissions: DataFrame) -> DataFrame:
    report = strip_blanks(F.col("report_name"))
    system = integer_or_null(strip_blanks(F.col("system_id")))
    problem = (
        F.when(F.col("report_name").isNull() | (F.length(report) == 0), F.lit(MISSING_REPORT))
        .when(system.isNull(), F.lit(BAD_SYSTEM))
        .when(F.col("copy_ids").isNull() | (F.size("copy_ids") == 0), F.lit(NO_IDS))
    )
    return submissions.select(
        "*",
        report.alias("clean_report"),
        system.alias("clean_system"),
        problem.alias("problem"),
    )


def _elements(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "*",
        F.explode("copy_ids").alias("element"),
    ).withColumn("copy_value", integer_or_null(strip_blanks(F.col("element"))))


def ignore_rows(submissions: DataFrame) -> DataFrame:
    """One typed ignore row per valid ticked id of each accepted post."""
    accepted = _checked(submissions).filter(F.col("problem").isNull())
    return (
        _elements(accepted)
        .filter(F.col("copy_value").isNotNull())
        .select(
            F.col("clean_report").alias("report_name"),
            F.col("clean_system").alias("system_id"),
            F.col("copy_value").alias("copy_id"),
            "submitted_at",
        )
    )


def accepted_posts(submissions: DataFrame) -> DataFrame:
    """Posts that give ignore rows, in plain form: report_name, system_id, copy_ids and submitted_at.

    ``copy_ids`` are the valid ids without repeats in ascending order, joined by
    commas, so posts of equal content are equal.
    """
    ids = F.transform("copy_ids", lambda x: integer_or_null(strip_blanks(x)))
    valid = F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))
    return (
        _checked(submissions)
        .filter(F.col("problem").isNull())
        .select(
            F.col("clean_report").alias("report_name"),
            F.col("clean_system").alias("system_id"),
            F.array_join(valid.cast("array<string>"), ",").alias("copy_ids"),
            "submitted_at",
        )
        .filter("copy_ids != ''")
    )


def rejects(submissions: DataFrame) -> DataFrame:
    """Quarantine rows: failing posts, and bad ids of accepted posts."""
    checked = _checked(submissions)
    failed_posts = checked.filter(F.col("problem").isNotNull()).select(
        "report_name",
        "system_id",
        F.lit(None).cast("string").alias("element"),
        "submitted_at",
        F.col("problem").alias("reason"),
    )
    bad_ids = (
        _elements(checked.filter(F.col("problem").isNull()))
        .filter(F.col("copy_value").isNull())
        .select("report_name", "system_id", "element", "submitted_at", F.lit(BAD_ID).alias("reason"))
    )
    return failed_posts.unionByName(bad_ids)
