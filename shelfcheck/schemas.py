"""Declared schemas of the catalogue export and the reviewers' feedback.

Every source is read with these schemas so that a type change in an export
fails the load instead of silently changing a rule's result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORG_UNIT = _schema(
    ("id", LongType()),
    ("parent_ou", LongType()),
    ("name", StringType()),
    ("shortname", StringType()),
)

COPY_LOCATION = _schema(
    ("id", LongType()),
    ("owning_lib", LongType()),
    ("name", StringType()),
    ("opac_visible", BooleanType()),
    ("deleted", BooleanType()),
)

USR = _schema(
    ("id", LongType()),
    ("usrname", StringType()),
    ("email", StringType()),
    ("home_ou", LongType()),
    ("create_date", TimestampNTZType()),
)

RECORD_ENTRY = _schema(
    ("id", LongType()),
    ("deleted", BooleanType()),
    ("creator", LongType()),
    ("editor", LongType()),
    ("create_date", TimestampNTZType()),
    ("edit_date", TimestampNTZType()),
    ("marc", StringType()),
)

RECORD_ATTR_FLAT = _schema(
    ("id", LongType()),
    ("attr", StringType()),
    ("value", StringType()),
)

CALL_NUMBER = _schema(
    ("id", LongType()),
    ("record", LongType()),
    ("owning_lib", LongType()),
    ("label", StringType()),
    ("deleted", BooleanType()),
    ("create_date", TimestampNTZType()),
)

ITEM_COPY = _schema(
    ("id", LongType()),
    ("barcode", StringType()),
    ("call_number", LongType()),
    ("circ_lib", LongType()),
    ("location", LongType()),
    ("circ_modifier", StringType()),
    ("status", IntegerType()),
    ("deleted", BooleanType()),
    ("creator", LongType()),
    ("editor", LongType()),
    ("create_date", TimestampNTZType()),
    ("edit_date", TimestampNTZType()),
)

IGNORE_LIST = _schema(
    ("report_name", StringType()),
    ("system_id", LongType()),
    ("copy_id", LongType()),
    ("submitted_at", TimestampNTZType()),
)

IGNORE_SUBMISSIONS = _schema(
    ("report_name", StringType()),
    ("system_id", StringType()),
    ("copy_ids", ArrayType(StringType(), True)),
    ("submitted_at", TimestampNTZType()),
)

IGNORE_FILES = _schema(
    ("file_name", StringType()),
    ("body", StringType()),
)

FINDING_LOG = _schema(
    ("run_at", TimestampNTZType()),
    ("report_name", StringType()),
    ("system_id", LongType()),
    ("bib_id", LongType()),
    ("copy_id", LongType()),
    ("call_number_label", StringType()),
)

STORED_FINDING = _schema(
    ("report_name", StringType()),
    ("copy_id", LongType()),
    ("bib_id", LongType()),
    ("system_id", LongType()),
    ("change", StringType()),
    ("step", LongType()),
)

RUN_SUMMARY = _schema(
    ("run_at", TimestampNTZType()),
    ("system_id", LongType()),
    ("copies", BinaryType()),
)

_POST = (("report_name", StringType()), ("system_id", LongType()), ("copy_ids", StringType()))
POST_TIMES = _schema(*_POST, ("submitted_at", TimestampNTZType()), ("n", LongType()))
POST_SERIES = _schema(*_POST, ("first_at", TimestampNTZType()), ("last_at", TimestampNTZType()), ("posts", LongType()))

CATALOG_TABLES = {
    "item_copy": ITEM_COPY,
    "call_number": CALL_NUMBER,
    "record_entry": RECORD_ENTRY,
    "record_attr_flat": RECORD_ATTR_FLAT,
    "copy_location": COPY_LOCATION,
    "usr": USR,
    "org_unit": ORG_UNIT,
}

IGNORE_TABLES = {
    "ignore_list": IGNORE_LIST,
    "ignore_files": IGNORE_FILES,
}

FEEDBACK_TABLES = {
    "ignore_submissions": IGNORE_SUBMISSIONS,
}

ALL_TABLES = {**CATALOG_TABLES, **IGNORE_TABLES, **FEEDBACK_TABLES}
