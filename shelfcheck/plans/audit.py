"""The audit: flag, assign to systems, drop dismissed copies, cap and number.

``run_audit`` is the nightly job's core. Every report's rows come from one
shared pass over the copy facts (see ``operators.findings``), so the tables
are joined once for all ten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.operators import findings as fnd
from shelfcheck.operators import ignore as ign
from shelfcheck.operators import rules as R
from shelfcheck.operators.hierarchy import ROOT_ID
from shelfcheck.operators.joins import bounded_count, is_small
from shelfcheck.sources.catalog import Catalog, IgnoreSources

DEFAULT_LIMIT = 15

UNCAPPED_COLUMNS = (
    "report_name",
    "system_id",
    "bib_id",
    "copy_id",
    "call_number_label",
    "format",
    "library_name",
    "circ_lib",
)


def flagged_copies(catalog: Catalog, rules: Sequence[R.Rule] = R.BUILT_IN_RULES) -> DataFrame:
    """Every (report, copy) flagged, with a system, before dismissals and cap."""
    return fnd.flag(catalog, rules).select("report_name", "copy_id", "bib_id", "system_id")


def shaped_findings(
    catalog: Catalog,
    ignore: IgnoreSources | None,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
    scope: str = fnd.GLOBAL,
    flagged: DataFrame | None = None,
) -> DataFrame:
    """Flagged rows in report shape, minus copies hidden by effective entries.

    ``flagged`` may be a stored result of ``findings.flag``.
    """
    shaped = fnd.shape(flagged if flagged is not None else fnd.flag(catalog, rules), rules)
    if ignore is None:
        return shaped
    return fnd.suppress(shaped, ign.effective_entries(ignore), scope)


def audit_uncapped(
    catalog: Catalog,
    ignore: IgnoreSources | None,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
    scope: str = fnd.GLOBAL,
) -> DataFrame:
    """All reports without the per-system cap, dismissed copies removed."""
    return shaped_findings(catalog, ignore, rules, scope).select(*UNCAPPED_COLUMNS)


def _capped_bound(catalog: Catalog, rules: Sequence[R.Rule], limit: int) -> int | None:
    """Upper bound of capped rows: limit x systems x rules, when systems are few."""
    systems = catalog.org_unit.filter(F.col("parent_ou") == ROOT_ID)
    if not is_small(systems):
        return None
    return limit * bounded_count(systems) * len(rules)


def run_audit(
    catalog: Catalog,
    ignore: IgnoreSources | None,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
    limit: int | None = DEFAULT_LIMIT,
    scope: str = fnd.GLOBAL,
    record_text: bool = True,
    flagged: DataFrame | None = None,
) -> DataFrame:
    """Published findings: capped per report and system and numbered.

    Columns are ``AUDIT_COLUMNS`` plus ``system_shortname`` (for publishing);
    a column a report does not show is NULL. Without ``record_text`` the
    records' text is left NULL and not read. ``flagged`` may be a stored result
    of ``findings.flag``.
    """
    capped = fnd.cap(shaped_findings(catalog, ignore, rules, scope, flagged), limit)
    if record_text:
        bound = _capped_bound(catalog, rules, limit) if limit is not None else None
        with_text = fnd.with_marc(capped, catalog.record_entry, rules, bound)
    else:
        with_text = capped.withColumn("marc", F.lit(None).cast("string"))
    return with_text.select(
        "report_name",
        "system_id",
        F.col("row_no").cast("int").alias("row_no"),
        "bib_id",
        "copy_id",
        *fnd.REPORT_COLUMNS,
        "system_shortname",
    )


def report(
    catalog: Catalog,
    ignore: IgnoreSources | None,
    rule: R.Rule,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """One report's published rows, in its own column layout."""
    rows = run_audit(catalog, ignore, (rule,), limit)
    return rows.select("system_id", "row_no", "bib_id", "copy_id", *rule.columns)


def audit_rows(published: DataFrame) -> DataFrame:
    """Published findings in the combined audit layout (no publishing columns)."""
    return published.select(*fnd.AUDIT_COLUMNS)
