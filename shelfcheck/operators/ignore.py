"""The reviewers' ignore list: legacy files, the typed log, effective entries.

Legacy dismissal files hold ``INSERT INTO ignore_list VALUES (...),...;``
statements. They are read as whole text and parsed as data with regular
expressions; their contents are never executed.

An entry is effective when report, system and copy are all present. Report
names are compared exactly (case and spaces count), so an entry with a
misspelt report hides nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.text import integer_or_null, strip_blanks
from shelfcheck.sources.catalog import IgnoreSources

# One tuple of a legacy insert: ('report', system, copy), blanks allowed
# between tokens. Groups: report text, system token, copy token.
LEGACY_TUPLE = r"\(\s*'([^']*)'\s*,([^,()]*),([^,()]*)\)"
# A statement: INSERT INTO ignore_list VALUES ... up to a ';' outside quotes.
LEGACY_STATEMENT = r"(?is)insert\s+into\s+ignore_list\s+values\s*((?:[^;']++|'[^']*+')*+);?"
FILE_TIMESTAMP = r"^([0-9]{14})"

ENTRY_COLUMNS = ("report_name", "system_id", "copy_id", "submitted_at")


def legacy_ignore_import(files: DataFrame) -> DataFrame:
    """One typed row per tuple in the legacy files, repeats kept.

    ``system_id`` and ``copy_id`` are the trimmed tokens read as BIGINT when
    they are integer literals, else NULL; ``submitted_at`` is the file
    name's 14 leading digits read as YYYYMMDDHHMMSS.
    """
    stamp = F.regexp_extract("file_name", FILE_TIMESTAMP, 1)
    statements = files.select(
        "file_name",
        F.explode(F.regexp_extract_all("body", F.lit(LEGACY_STATEMENT), 1)).alias("values_text"),
    )
    tuples = statements.select(
        "file_name",
        F.explode(F.regexp_extract_all("values_text", F.lit(LEGACY_TUPLE), 0)).alias("tuple_text"),
    )

    def token(index: int):
        return strip_blanks(F.regexp_extract("tuple_text", LEGACY_TUPLE, index))

    return tuples.select(
        "file_name",
        F.regexp_extract("tuple_text", LEGACY_TUPLE, 1).alias("report_name"),
        integer_or_null(token(2)).alias("system_id"),
        integer_or_null(token(3)).alias("copy_id"),
        F.when(
            F.length(stamp) == 14,
            F.try_make_timestamp_ntz(
                F.substring(stamp, 1, 4).cast("int"),
                F.substring(stamp, 5, 2).cast("int"),
                F.substring(stamp, 7, 2).cast("int"),
                F.substring(stamp, 9, 2).cast("int"),
                F.substring(stamp, 11, 2).cast("int"),
                F.substring(stamp, 13, 2).cast("decimal(16,6)"),
            ),
        ).alias("submitted_at"),
    )


def ignore_rows(sources: IgnoreSources) -> DataFrame:
    """All ignore rows from the typed log and the legacy files, as a bag."""
    log = sources.ignore_list.select(*ENTRY_COLUMNS)
    legacy = legacy_ignore_import(sources.ignore_files).select(*ENTRY_COLUMNS)
    return log.unionByName(legacy)


def complete(rows: DataFrame) -> DataFrame:
    """Rows whose report, system and copy are all present."""
    return rows.filter(
        F.col("report_name").isNotNull() & F.col("system_id").isNotNull() & F.col("copy_id").isNotNull()
    )


def effective_entries(sources: IgnoreSources) -> DataFrame:
    """One row per distinct effective (report, system, copy) entry."""
    return (
        complete(ignore_rows(sources))
        .groupBy("report_name", "system_id", "copy_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("submitted_at").alias("first_submitted_at"),
        )
        .select("report_name", "system_id", "copy_id", F.col("entries").cast("bigint"), "first_submitted_at")
    )


def compact(log: DataFrame) -> DataFrame:
    """The log reduced to one row per effective entry, earliest time kept."""
    return (
        complete(log)
        .groupBy("report_name", "system_id", "copy_id")
        .agg(F.min("submitted_at").alias("submitted_at"))
    )


def duplicates(log: DataFrame) -> DataFrame:
    """Log entries recorded more than once; NULL keys group together."""
    return (
        log.groupBy("report_name", "system_id", "copy_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .filter(F.col("entries") >= 2)
        .select(
            "report_name",
            "system_id",
            "copy_id",
            F.col("entries").cast("bigint"),
            "first_submitted_at",
            "last_submitted_at",
        )
    )
