"""Evaluate rules over copy facts, suppress dismissed copies, cap per system.

One pass: every rule's condition is tested on the same copy facts, the
copies meeting any rule are joined to the lookups the rules need (staff
accounts, live copies on the record), and each copy becomes one row per
rule it meets. Only candidate copies reach the staff joins.

The cap is a ``row_number`` over ``(report_name, system_id)`` filtered
against a literal, which Spark plans as a ``WindowGroupLimit``: each task
keeps its top rows per group before the shuffle, so a hot system never
ships more than ``limit`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.operators import rules as R
from shelfcheck.operators.facts import audit_facts, live, live_holdings, with_staff
from shelfcheck.operators.joins import SMALL_DIMENSION_ROWS
from shelfcheck.sources.catalog import Catalog

GLOBAL = "global"
SYSTEM = "system"

# Columns a finding can show, in the order the combined audit publishes them.
REPORT_COLUMNS = (
    "call_number_label",
    "format",
    "creator_id",
    "creator_email",
    "editor_id",
    "editor_email",
    "deletor_id",
    "deletor_email",
    "library_name",
    "circ_lib",
    "marc",
    "barcodes",
)

AUDIT_COLUMNS = ("report_name", "system_id", "row_no", "bib_id", "copy_id", *REPORT_COLUMNS)

_ROLE_COLUMNS = {
    "creator": "creator",
    "editor": "editor",
    "bib_creator": "bib_creator",
    "bib_editor": "bib_editor",
}


def _any(columns: Sequence[Column]) -> Column:
    result = None
    for column in columns:
        result = column if result is None else result | column
    return result if result is not None else F.lit(False)


def _needed_roles(rules: Sequence[R.Rule]) -> dict[str, str]:
    roles = set()
    for rule in rules:
        roles.update(name for name in rule.requires if name in _ROLE_COLUMNS)
        shown = set(rule.columns)
        if shown & {"creator_id", "creator_email"}:
            roles.add("creator")
        if shown & {"editor_id", "editor_email"}:
            roles.add("editor")
        if shown & {"deletor_id", "deletor_email"}:
            roles.add("bib_editor")
    return {role: _ROLE_COLUMNS[role] for role in _ROLE_COLUMNS if role in roles}


def _live_beside_deleted(catalog: Catalog) -> DataFrame:
    """Records with a deleted call number that also have a live copy.

    A live copy meets that test itself. Others can only hang on deleted call
    numbers, so only the records of those are looked up.
    """
    beside_deleted = catalog.call_number.filter("deleted").select(F.col("record").alias("bib_id"))
    return (
        live_holdings(catalog)
        .select("bib_id")
        .distinct()
        .join(beside_deleted, "bib_id", "left_semi")
        .withColumn("live_beside", F.lit(True))
    )


def flag(
    catalog: Catalog,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
    *,
    require_system: bool = True,
    facts: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (rule, copy) meeting the rule, before dismissals and cap.

    Columns: ``report_name, arms, system_id, system_shortname, bib_id,
    copy_id, creator, label, format, edit_date, barcode, circ_lib,
    library_name, live``, the staff ids and emails the rules need, and the
    columns of the facts that ``carry`` names.

    ``facts`` may bring ``live_beside``, whether the record has a live copy;
    otherwise that is looked up.
    """
    facts = facts if facts is not None else audit_facts(catalog)
    compiled = [rule.compile() for rule in rules]
    candidates = facts.filter(_any([c.condition for c in compiled]))
    if require_system:
        candidates = candidates.filter(F.col("system_id").isNotNull())

    roles = _needed_roles(rules)
    if roles:
        candidates = with_staff(candidates, catalog.usr, roles)

    if any(R.LIVE_RECORD in rule.requires for rule in rules):
        if "live_beside" not in facts.columns:
            candidates = candidates.join(_live_beside_deleted(catalog), "bib_id", "left")
        candidates = candidates.withColumn(
            R.LOOKUP_FLAGS[R.LIVE_RECORD], live() | F.coalesce("live_beside", F.lit(False))
        )

    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    c.condition & c.lookups_met,
                    F.struct(F.lit(c.rule.report_name).alias("report_name"), c.arm_names.alias("arms")),
                )
                for c in compiled
            ]
        )
    )
    staff = []
    for role, prefix in (("creator", "creator"), ("editor", "editor"), ("bib_editor", "bib_editor")):
        if role in roles:
            staff += [F.col(f"{prefix}_id"), F.col(f"{prefix}_email")]
    return (
        candidates.select(
            F.explode(hits).alias("hit"),
            "system_id",
            "system_shortname",
            "bib_id",
            "copy_id",
            "creator",
            "label",
            "format",
            "edit_date",
            "barcode",
            "circ_lib",
            "library_name",
            live().alias("live"),
            *staff,
            *carry,
        )
        .select(F.col("hit.report_name").alias("report_name"), F.col("hit.arms").alias("arms"), "*")
        .drop("hit")
    )


def shape(flagged: DataFrame, rules: Sequence[R.Rule] = R.BUILT_IN_RULES) -> DataFrame:
    """Project flagged rows to the report columns; unshown columns are NULL."""
    available = set(flagged.columns)
    sources = {
        "call_number_label": F.col("label"),
        "format": F.col("format"),
        "creator_id": F.col("creator_id") if "creator_id" in available else F.lit(None),
        "creator_email": F.col("creator_email") if "creator_email" in available else F.lit(None),
        "editor_id": F.col("editor_id") if "editor_id" in available else F.lit(None),
        "editor_email": F.col("editor_email") if "editor_email" in available else F.lit(None),
        "deletor_id": F.col("bib_editor_id") if "bib_editor_id" in available else F.lit(None),
        "deletor_email": F.col("bib_editor_email") if "bib_editor_email" in available else F.lit(None),
        "library_name": F.col("library_name"),
        "circ_lib": F.col("circ_lib"),
        "barcodes": F.col("barcode"),
    }
    types = {
        "creator_id": "bigint",
        "editor_id": "bigint",
        "deletor_id": "bigint",
        "circ_lib": "bigint",
    }
    report = F.col("report_name")
    projected = []
    for name in REPORT_COLUMNS:
        if name == "marc":
            continue
        showing = [rule.report_name for rule in rules if name in rule.columns]
        value = sources[name].cast(types.get(name, "string"))
        projected.append(F.when(report.isin(*showing), value).alias(name) if showing else F.lit(None).cast(types.get(name, "string")).alias(name))
    recent = [rule.report_name for rule in rules if rule.order == R.BY_RECENT_EDIT]
    return flagged.select(
        "report_name",
        "system_id",
        "system_shortname",
        "bib_id",
        "copy_id",
        *projected,
        F.when(report.isin(*recent), F.col("edit_date")).alias("edit_key"),
        F.when(~report.isin(*recent), F.col("bib_id")).alias("bib_key"),
    )


def ignore_keys(entries: DataFrame, scope: str = GLOBAL) -> DataFrame:
    """Distinct keys an ignore entry hides: report and copy, or with system."""
    if scope == GLOBAL:
        return entries.select("report_name", "copy_id").distinct()
    if scope == SYSTEM:
        return entries.select("report_name", "system_id", "copy_id").distinct()
    raise ValueError(f"unknown scope {scope!r}")


def suppress(findings: DataFrame, entries: DataFrame, scope: str = GLOBAL) -> DataFrame:
    """Remove findings hidden by effective ignore entries.

    ``global``: an entry hides the copy in its report whatever system it was
    dismissed in. ``system``: only within the system it was dismissed in.
    """
    keys = ignore_keys(entries, scope)
    on = ["report_name", "copy_id"] if scope == GLOBAL else ["report_name", "system_id", "copy_id"]
    return findings.join(keys, on, "left_anti")


def cap_order() -> list[Column]:
    """Newest edit first for the large-print reports, else by record; then copy."""
    return [F.col("edit_key").desc_nulls_first(), F.col("bib_key").asc_nulls_last(), F.col("copy_id").asc()]


def cap(findings: DataFrame, limit: int | None) -> DataFrame:
    """Keep at most ``limit`` findings per report and system, numbered 1..n."""
    window = Window.partitionBy("report_name", "system_id").orderBy(*cap_order())
    numbered = findings.withColumn("row_no", F.row_number().over(window))
    if limit is None:
        return numbered
    return numbered.filter(F.col("row_no") <= F.lit(int(limit)))


def with_marc(
    capped: DataFrame,
    records: DataFrame,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
    bound_rows: int | None = None,
) -> DataFrame:
    """Attach the raw record text to capped findings of reports that show it.

    Every finding has a record, so the capped findings are joined to the
    record table once: broadcast into its scan when ``bound_rows`` (an upper
    bound of capped rows) proves them small.
    """
    showing = [rule.report_name for rule in rules if "marc" in rule.columns]
    if not showing:
        return capped.withColumn("marc", F.lit(None).cast("string"))
    if bound_rows is not None and bound_rows <= SMALL_DIMENSION_ROWS:
        capped = F.broadcast(capped)
    texts = records.select(F.col("id").alias("bib_id"), "marc")
    return texts.join(capped, "bib_id", "inner").withColumn(
        "marc", F.when(F.col("report_name").isin(*showing), F.col("marc"))
    )
