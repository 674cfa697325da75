"""Analyses over the audit's findings and the catalogue.

All of these aggregate flagged rows that are already narrow (report, copy,
record, system). Per-copy groups hold at most one row per rule, so grouping
by copy is bounded by the number of rules, never by the data; per-system
counts use partial (map-side) aggregation, so a hot system or staff account
is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck import schemas
from shelfcheck.functions.text import simple_lower
from shelfcheck.operators import findings as fnd
from shelfcheck.operators import hierarchy as H
from shelfcheck.operators import ignore as ign
from shelfcheck.operators import rules as R
from shelfcheck.operators.facts import live_holdings
from shelfcheck.operators.joins import broadcast_when_small
from shelfcheck.plans.audit import DEFAULT_LIMIT
from shelfcheck.sources.catalog import Catalog, IgnoreSources


def report_list(spark: SparkSession, rules: Sequence[R.Rule] = R.BUILT_IN_RULES) -> DataFrame:
    """The rules' report names as a small DataFrame (one row per rule)."""
    return spark.createDataFrame([(rule.report_name,) for rule in rules], "report_name string")


def rule_arm_counts(catalog: Catalog, rules: Sequence[R.Rule] = R.BUILT_IN_RULES) -> DataFrame:
    """Copies meeting each rule arm, with lookups but before system and cap."""
    spark = catalog.spark
    arms = spark.createDataFrame(
        [(rule.report_name, name) for rule in rules for name, _ in rule.arms],
        "report_name string, arm string",
    )
    counts = (
        fnd.flag(catalog, rules, require_system=False)
        .select("report_name", F.explode("arms").alias("arm"))
        .groupBy("report_name", "arm")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return arms.join(F.broadcast(counts), ["report_name", "arm"], "left").select(
        "report_name", "arm", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")
    )


def reports_per_copy(flagged: DataFrame) -> DataFrame:
    """Per flagged copy, its system and the sorted set of reports flagging it."""
    return flagged.groupBy("copy_id").agg(
        F.any_value("system_id").alias("system_id"),
        F.array_sort(F.collect_set("report_name")).alias("reports"),
    )


def multi_rule_copies(catalog: Catalog) -> DataFrame:
    """Copies flagged by two or more reports."""
    per_copy = reports_per_copy(fnd.flag(catalog).select("report_name", "copy_id", "system_id"))
    return per_copy.select(
        "copy_id", "system_id", "reports", F.size("reports").cast("int").alias("n_reports")
    ).filter(F.col("n_reports") >= 2)


def rule_overlap(catalog: Catalog, rules: Sequence[R.Rule] = R.BUILT_IN_RULES) -> DataFrame:
    """For each pair of reports, the copies both flag.

    The pairs come from the fixed rule list, so this is one aggregation of
    conditional counts over per-copy report sets; no self-join of findings.
    """
    names = sorted(rule.report_name for rule in rules)
    pairs = list(combinations(names, 2))
    per_copy = reports_per_copy(fnd.flag(catalog, rules).select("report_name", "copy_id", "system_id"))
    sums = [
        F.sum(
            (F.array_contains("reports", F.lit(a)) & F.array_contains("reports", F.lit(b))).cast("long")
        ).alias(f"pair_{i}")
        for i, (a, b) in enumerate(pairs)
    ]
    totals = per_copy.agg(*sums)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("report_a"), F.lit(b).alias("report_b"), F.col(f"pair_{i}").alias("copies"))
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    return (
        totals.select(stacked.alias("pair"))
        .select("pair.report_a", "pair.report_b", F.col("pair.copies").cast("bigint").alias("copies"))
        .filter(F.col("copies") > 0)
    )


def staff_finding_counts(catalog: Catalog) -> DataFrame:
    """Per creating staff account and report, how many of its copies are flagged."""
    counts = (
        fnd.flag(catalog)
        .groupBy(F.col("creator").alias("creator_id"), "report_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    emails = catalog.usr.select(F.col("id").alias("creator_id"), F.col("email").alias("creator_email"))
    return counts.join(emails, "creator_id", "left").select(
        "creator_id", "creator_email", "report_name", F.col("copies").cast("bigint")
    )


def bib_finding_rollup(catalog: Catalog) -> DataFrame:
    """Per record and report, flagged copies and the systems they sit in."""
    return (
        fnd.flag(catalog)
        .groupBy("bib_id", "report_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct("system_id").cast("bigint").alias("systems"),
        )
    )


def label_prefix(label):
    """lower(label) without leading or trailing spaces, up to its first space."""
    return F.substring_index(F.btrim(simple_lower(label), F.lit(" ")), " ", 1)


def call_number_prefix_profile(catalog: Catalog) -> DataFrame:
    """Label prefixes among live copies and among live flagged copies."""
    flagged = fnd.flag(catalog).select("copy_id").distinct().withColumn("flagged", F.lit(True))
    labels = catalog.call_number.select(F.col("id").alias("call_number_id"), "label")
    live = live_holdings(catalog).join(labels, "call_number_id", "inner")
    return (
        live.join(flagged, "copy_id", "left")
        .groupBy(label_prefix(F.col("label")).alias("prefix"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("live_copies"),
            F.count(F.col("flagged")).cast("bigint").alias("flagged_copies"),
        )
    )


# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01


def approx_distinct_flagged_per_system(catalog: Catalog) -> DataFrame:
    """Per system, an estimate of the distinct copies flagged by any report."""
    return (
        fnd.flag(catalog)
        .groupBy("system_id")
        .agg(F.approx_count_distinct("copy_id", APPROX_RSD).cast("double").alias("approx_copies"))
    )


def approx_distinct_bibs_per_report(catalog: Catalog) -> DataFrame:
    """Per report and system, an estimate of the distinct records flagged."""
    return (
        fnd.flag(catalog)
        .groupBy("report_name", "system_id")
        .agg(F.approx_count_distinct("bib_id", APPROX_RSD).cast("double").alias("approx_bibs"))
    )


def system_holdings_rollup(catalog: Catalog) -> DataFrame:
    """Per system (child of the root), copies, live copies and records held."""
    systems = catalog.org_unit.filter(F.col("parent_ou") == H.ROOT_ID).select(
        F.col("id").alias("system_id"), "shortname"
    )
    units = H.unit_systems(catalog.org_unit).select(F.col("unit_id").alias("circ_lib"), "system_id")
    call_numbers = catalog.call_number.select(
        F.col("id").alias("call_number"), F.col("record"), F.col("deleted").alias("cn_deleted")
    )
    copies = (
        catalog.item_copy.select("call_number", "circ_lib", "deleted")
        .join(units, "circ_lib", "inner")
        .join(call_numbers, "call_number", "left")
    )
    is_live = ~F.col("deleted") & (F.col("cn_deleted") == F.lit(False))
    counts = copies.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(is_live, F.lit(1))).alias("live_copies"),
        F.count_distinct(F.when(is_live, F.col("record"))).alias("records"),
    )
    return systems.join(counts, "system_id", "left").select(
        "system_id",
        "shortname",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("copies", "live_copies", "records")],
    )


def system_finding_counts(catalog: Catalog, ignore: IgnoreSources, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per system and report: flagged, dismissed and published copies."""
    keys = fnd.ignore_keys(ign.effective_entries(ignore)).withColumn("dismissed", F.lit(True))
    return (
        fnd.flag(catalog)
        .select("system_id", "report_name", "copy_id")
        .join(keys, ["report_name", "copy_id"], "left")
        .groupBy("system_id", "report_name")
        .agg(F.count(F.lit(1)).alias("flagged"), F.count("dismissed").alias("suppressed"))
        .select(
            "system_id",
            "report_name",
            F.col("flagged").cast("bigint"),
            F.col("suppressed").cast("bigint"),
            F.least(F.lit(limit), F.col("flagged") - F.col("suppressed")).cast("bigint").alias("published"),
        )
    )


def run_summary(
    catalog: Catalog, ignore: IgnoreSources, limit: int = DEFAULT_LIMIT, flagged: DataFrame | None = None
) -> DataFrame:
    """Rows published per report (capped per system) and before the cap.

    ``flagged`` may be a stored result of ``findings.flag``.
    """
    flagged = flagged if flagged is not None else fnd.flag(catalog)
    per_system = (
        fnd.suppress(
            flagged.select("report_name", "system_id", "copy_id"),
            ign.effective_entries(ignore),
        )
        .groupBy("report_name", "system_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_system.groupBy("report_name").agg(
        F.sum(F.least(F.col("n"), F.lit(limit))).alias("rows_published"),
        F.sum("n").alias("rows_unsuppressed"),
    )
    return report_list(catalog.spark).join(F.broadcast(totals), "report_name", "left").select(
        "report_name",
        R.title(F.col("report_name")).alias("title"),
        F.coalesce("rows_published", F.lit(0)).cast("bigint").alias("rows_published"),
        F.coalesce("rows_unsuppressed", F.lit(0)).cast("bigint").alias("rows_unsuppressed"),
    )


def ignore_effect_by_report(catalog: Catalog, ignore: IgnoreSources) -> DataFrame:
    """Per report: effective entries, copies they name, flagged and hidden copies."""
    entries = ign.effective_entries(ignore)
    entry_counts = entries.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("copy_id").alias("copies_ignored")
    )
    keys = fnd.ignore_keys(entries).withColumn("dismissed", F.lit(True))
    flag_counts = (
        fnd.flag(catalog)
        .select("report_name", "copy_id")
        .join(keys, ["report_name", "copy_id"], "left")
        .groupBy("report_name")
        .agg(F.count(F.lit(1)).alias("flagged"), F.count("dismissed").alias("suppressed"))
    )
    return (
        report_list(catalog.spark)
        .join(entry_counts, "report_name", "left")
        .join(flag_counts, "report_name", "left")
        .select(
            "report_name",
            *[
                F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                for c in ("entries", "copies_ignored", "flagged", "suppressed")
            ],
        )
    )


def stale_ignore_entries(catalog: Catalog, ignore: IgnoreSources) -> DataFrame:
    """Effective entries that hide nothing, with the reason."""
    entries = ign.effective_entries(ignore).select("report_name", "system_id", "copy_id")
    flagged = fnd.flag(catalog).select("report_name", "copy_id")
    copies = catalog.item_copy.select(F.col("id").alias("copy_id"), F.lit(True).alias("copy_exists"))
    stale = entries.join(flagged, ["report_name", "copy_id"], "left_anti").join(copies, "copy_id", "left")
    reason = (
        F.when(~F.col("report_name").isin(*R.REPORT_NAMES), "unknown_report")
        .when(F.col("copy_exists").isNull(), "no_such_copy")
        .otherwise("not_flagged")
    )
    return stale.select("report_name", "system_id", "copy_id", reason.alias("reason"))


def ignore_entries_moved_system(catalog: Catalog, ignore: IgnoreSources) -> DataFrame:
    """Effective entries whose copy now sits in another system (or in none)."""
    entries = ign.effective_entries(ignore).select(
        "report_name", "copy_id", F.col("system_id").alias("entry_system_id")
    )
    current = H.assign_system(catalog.item_copy, catalog.org_unit).select(
        "copy_id", F.col("system_id").alias("current_system_id")
    )
    return (
        entries.join(current, "copy_id", "inner")
        .filter(~F.col("current_system_id").eqNullSafe(F.col("entry_system_id")))
        .select("report_name", "copy_id", "entry_system_id", "current_system_id")
    )


# Links checked by the validation job: (child table, column, parent table).
CATALOG_LINKS = (
    ("item_copy", "call_number", "call_number"),
    ("call_number", "record", "record_entry"),
    ("record_attr_flat", "id", "record_entry"),
    ("item_copy", "location", "copy_location"),
    ("item_copy", "circ_lib", "org_unit"),
    ("call_number", "owning_lib", "org_unit"),
    ("copy_location", "owning_lib", "org_unit"),
    ("usr", "home_ou", "org_unit"),
    ("org_unit", "parent_ou", "org_unit"),
    ("item_copy", "creator", "usr"),
    ("item_copy", "editor", "usr"),
    ("record_entry", "creator", "usr"),
    ("record_entry", "editor", "usr"),
)


def catalog_validation(catalog: Catalog) -> DataFrame:
    """Per link between catalogue tables, non-NULL references and dangling ones.

    Rows are counted per referenced id before they meet the parent table, so
    an id that many rows name costs one row.
    """
    tables = catalog.tables()
    results = []
    for child, column, parent in CATALOG_LINKS:
        named = tables[child].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
        ids = tables[parent].select("id").distinct().withColumn("found", F.lit(True))
        if parent in ("org_unit", "copy_location"):
            ids = broadcast_when_small(ids, check=tables[parent])
        results.append(
            named.join(ids, "id", "left")
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_checked"),
                F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("dangling"),
            )
            .select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "rows_checked",
                "dangling",
            )
        )
    return reduce(DataFrame.unionByName, results)


def catalog_load(spark: SparkSession, base: str) -> DataFrame:
    """Read every source with its declared schema (failing on a type mismatch)
    and report rows read and rows whose first column is NULL."""
    from shelfcheck.sources.catalog import read_table, register_tables, table_path

    frames = []
    sources = {**schemas.CATALOG_TABLES, **schemas.IGNORE_TABLES}
    tables = {
        name: read_table(spark, table_path(base, name), schema, strict=True, missing_ok=name in schemas.IGNORE_TABLES)
        for name, schema in sources.items()
    }
    register_tables(tables)
    for name, schema in sources.items():
        df = tables[name]
        first = schema.fields[0].name
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count(F.when(F.col(first).isNull(), F.lit(1))).cast("bigint").alias("null_first_column"),
            ).select(F.lit(name).alias("table_name"), "rows", "null_first_column")
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
