"""Per-record, per-call-number and per-copy facts the audit rules test.

Plan shape: record-level facts (deleted flag, staff, MARC flags, joined
icon formats) are computed once per record and joined to call numbers,
whose label keyword tests are also computed once per call number. The
copy table, the largest, is then shuffled exactly once, on its call number.
Shelving locations and organisation units are fixed-size dimensions and are
broadcast after a size check. A hot call number (the pre-catalogued -1
holds a large share of copies) is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions import keywords as kwd
from shelfcheck.functions import marc
from shelfcheck.operators.hierarchy import unit_systems
from shelfcheck.operators.joins import broadcast_when_small
from shelfcheck.sources.catalog import Catalog

FORMAT_ATTR = "icon_format"
#: Keyword patterns by field and name of the test.
Tests = dict[str, dict[str, str]]

ITEM_FACT_COLUMNS = [
    "copy_id",
    "bib_id",
    "call_number_id",
    "label",
    "location_id",
    "location_name",
    "circ_modifier",
    "circ_lib",
    "barcode",
    "copy_deleted",
    "cn_deleted",
    "bib_deleted",
    "bib_editor",
    "edit_date",
    "format_count",
    "format",
]


def live() -> Column:
    """LIVE: neither the copy nor its call number is deleted."""
    return ~F.col("copy_deleted") & ~F.col("cn_deleted")


def bib_formats(attrs: DataFrame) -> DataFrame:
    """Each record's icon formats: ``bib_id, format, format_count``.

    ``format_count`` counts every icon-format row, NULL values and repeats
    included. ``format`` joins the non-NULL values in binary order with one
    space, repeats kept, and is NULL when no value is non-NULL.

    The values are first counted per (record, value), map-side, so the
    per-record group holds distinct values only, however many rows repeat.
    """
    per_value = (
        attrs.filter(F.col("attr") == FORMAT_ATTR)
        .groupBy("id", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    collected = per_value.groupBy(F.col("id").alias("bib_id")).agg(
        F.sum("n").alias("format_count"),
        F.array_sort(
            F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "n")))
        ).alias("values"),
    )
    repeated = F.flatten(F.transform("values", lambda v: F.array_repeat(v["value"], v["n"].cast("int"))))
    return collected.select(
        "bib_id",
        F.when(F.size("values") > 0, F.array_join(repeated, " ")).alias("format"),
        F.col("format_count").cast("bigint").alias("format_count"),
    )


def bib_facts(records: DataFrame, attrs: DataFrame) -> DataFrame:
    """Record-level facts; the MARC text itself is not carried."""
    text = F.col("marc")
    return (
        records.select(
            F.col("id").alias("bib_id"),
            F.col("deleted").alias("bib_deleted"),
            F.col("creator").alias("bib_creator"),
            F.col("editor").alias("bib_editor"),
            *marc.flag_columns(text),
        )
        .join(bib_formats(attrs), "bib_id", "left")
        .withColumn("format_count", F.coalesce("format_count", F.lit(0)).cast("bigint"))
    )


def call_number_facts(call_numbers: DataFrame, keyword_tests: bool = True, tests: Tests = kwd.TESTS) -> DataFrame:
    keywords = kwd.keyword_tests(F.col("label"), kwd.LABEL, tests[kwd.LABEL]) if keyword_tests else []
    return call_numbers.select(
        F.col("id").alias("call_number_id"),
        F.col("record").alias("bib_id"),
        F.col("deleted").alias("cn_deleted"),
        "label",
        *keywords,
    )


def location_facts(locations: DataFrame, keyword_tests: bool = True, tests: Tests = kwd.TESTS) -> DataFrame:
    keywords = kwd.keyword_tests(F.col("name"), kwd.LOCATION, tests[kwd.LOCATION]) if keyword_tests else []
    return locations.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.lit(True).alias("location_found"),
        *keywords,
    )


def copy_rows(copies: DataFrame, keyword_tests: bool = True, tests: Tests = kwd.TESTS) -> DataFrame:
    keywords = kwd.keyword_tests(F.col("circ_modifier"), kwd.MODIFIER, tests[kwd.MODIFIER]) if keyword_tests else []
    return copies.select(
        F.col("id").alias("copy_id"),
        F.col("call_number").alias("call_number_id"),
        F.col("location").alias("location_id"),
        "circ_modifier",
        "circ_lib",
        "barcode",
        F.col("deleted").alias("copy_deleted"),
        "creator",
        "editor",
        "edit_date",
        *keywords,
    )


def holdings(catalog: Catalog, keyword_tests: bool = True, tests: Tests = kwd.TESTS) -> DataFrame:
    """Call numbers on existing records, with the record's facts."""
    return call_number_facts(catalog.call_number, keyword_tests, tests).join(
        bib_facts(catalog.record_entry, catalog.record_attr_flat), "bib_id", "inner"
    )


def audit_facts(
    catalog: Catalog,
    keyword_tests: bool = True,
    with_system: bool = True,
    held: DataFrame | None = None,
    tests: Tests = kwd.TESTS,
) -> DataFrame:
    """One wide row per copy on an existing call number and record.

    Carries the ``item_facts`` columns plus keyword tests, MARC flags, staff
    ids, location presence and, with ``with_system``, the copy's library
    name and system. ``held`` may be a stored result of ``holdings``. ``tests``
    may name other keyword patterns than the rules' own.
    """
    held = held if held is not None else holdings(catalog, keyword_tests, tests)
    facts = copy_rows(catalog.item_copy, keyword_tests, tests).join(held, "call_number_id", "inner")
    locations = broadcast_when_small(location_facts(catalog.copy_location, keyword_tests, tests))
    facts = facts.join(locations, "location_id", "left").withColumn(
        "location_found", F.coalesce("location_found", F.lit(False))
    )
    if with_system:
        units = unit_systems(catalog.org_unit).withColumnRenamed("unit_id", "circ_lib")
        facts = facts.join(units, "circ_lib", "left")
    return facts


def item_facts(catalog: Catalog) -> DataFrame:
    """The copy facts every rule tests, one row per copy (``ITEM_FACT_COLUMNS``)."""
    return audit_facts(catalog, keyword_tests=False, with_system=False).select(*ITEM_FACT_COLUMNS)


def live_holdings(catalog: Catalog) -> DataFrame:
    """Live copies on live call numbers; the record need not exist."""
    call_numbers = catalog.call_number.filter(~F.col("deleted")).select(
        F.col("id").alias("call_number_id"), F.col("record").alias("bib_id")
    )
    return (
        catalog.item_copy.filter(~F.col("deleted"))
        .select(F.col("id").alias("copy_id"), F.col("call_number").alias("call_number_id"), "circ_lib")
        .join(call_numbers, "call_number_id", "inner")
        .select("copy_id", "call_number_id", "bib_id", "circ_lib")
    )


def bibs_with_live_items(catalog: Catalog) -> DataFrame:
    """Records with at least one live copy on a live call number, and how many."""
    counts = live_holdings(catalog).groupBy("bib_id").agg(F.count(F.lit(1)).alias("live_copies"))
    records = catalog.record_entry.select(F.col("id").alias("bib_id"))
    return records.join(counts, "bib_id", "inner").select("bib_id", F.col("live_copies").cast("bigint"))


def single_format_bibs(attrs: DataFrame) -> DataFrame:
    """Records with exactly one icon-format row (NULL value allowed)."""
    return bib_formats(attrs).filter(F.col("format_count") == 1)


def bibs_without_format(records: DataFrame, attrs: DataFrame) -> DataFrame:
    """Records with no icon-format row at all."""
    with_rows = attrs.filter(F.col("attr") == FORMAT_ATTR).select(F.col("id").alias("bib_id"))
    return (
        records.select(F.col("id").alias("bib_id"), "deleted")
        .join(with_rows, "bib_id", "left_anti")
    )


def marc_flags(records: DataFrame) -> DataFrame:
    """Per record, the MARC codes and online-resource tests."""
    text = F.col("marc")
    is_online = marc.online(text)
    return records.select(
        F.col("id").alias("bib_id"),
        "deleted",
        marc.char_after(text, marc.LEADER, 6).alias("leader_type"),
        marc.char_after(text, marc.LEADER, 7).alias("leader_level"),
        marc.char_after(text, marc.CONTROL_008, 23).alias("form_008"),
        marc.char_after(text, marc.CONTROL_006, 6).alias("form_006"),
        marc.has_856_40(text).alias("has_856_40"),
        is_online.alias("online"),
        (is_online & marc.leader_audio(text)).alias("eaudio"),
        (is_online & text.rlike(marc.LEADER_TEXT_TYPE) & text.rlike(marc.LEADER_TEXT_LEVEL)).alias("etext"),
    )


def keyword_evidence(catalog: Catalog) -> DataFrame:
    """Per copy with an existing location, the three-valued keyword tests."""
    facts = audit_facts(catalog, keyword_tests=True, with_system=False).filter(F.col("location_found"))
    label_music = (kwd.kw(kwd.LABEL, "music") & ~kwd.kw(kwd.LABEL, "folktale")) | kwd.kw(
        kwd.LOCATION, "music"
    ) | kwd.kw(kwd.MODIFIER, "music")
    return facts.select(
        "copy_id",
        kwd.any_field("dvd").alias("dvd"),
        kwd.any_field("vhs").alias("vhs"),
        kwd.any_field("video").alias("video"),
        label_music.alias("music"),
        (kwd.kw(kwd.LABEL, "large_print") | kwd.kw(kwd.LOCATION, "large_print")).alias("large_print"),
        (kwd.kw(kwd.LABEL, "audio") | kwd.kw(kwd.LOCATION, "audio")).alias("audio"),
    )


def with_staff(df: DataFrame, usr: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Left-join one ``usr`` lookup per role; ``roles`` maps role to id column.

    Adds ``<role>_id``, ``<role>_found`` and ``<role>_email``. The staff
    table grows with the catalogue, so it is not hinted for broadcast;
    adaptive execution broadcasts it when its runtime size is small and
    otherwise splits hot accounts (the administrator, batch-load users) with
    skew-join handling.
    """
    for role, id_column in roles.items():
        key = f"{role}_key"
        lookup = usr.select(F.col("id").alias(key), F.col("email").alias(f"{role}_email"))
        kept = df.columns
        df = df.join(lookup, df[id_column] == lookup[key], "left").select(
            *kept,
            F.col(id_column).alias(f"{role}_id"),
            F.col(key).isNotNull().alias(f"{role}_found"),
            f"{role}_email",
        )
    return df


def staff_attribution(catalog: Catalog) -> DataFrame:
    """Per copy, the creating and last-editing staff accounts and emails."""
    copies = catalog.item_copy.select(F.col("id").alias("copy_id"), "creator", "editor")
    return with_staff(copies, catalog.usr, {"creator": "creator", "editor": "editor"}).select(
        "copy_id",
        "creator_id",
        "creator_found",
        "creator_email",
        "editor_id",
        "editor_found",
        "editor_email",
    )
