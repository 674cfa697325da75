"""System assignment, dismissals, the cap, numbering and plan shape."""

import datetime as dt

from pyspark.sql import functions as F

from builder import CatalogBuilder
from shelfcheck.operators import findings as fnd
from shelfcheck.operators import hierarchy as H
from shelfcheck.operators import rules as R
from shelfcheck.plans import audit as A

DVD = R.DVD_MISMATCH.report_name
LP = R.LARGE_PRINT_ON_REGULAR_BIB.report_name


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_copies_below_a_system_belong_to_it(spark):
    b = CatalogBuilder()
    at = {lib: b.copy(label="DVD 1", circ_lib=lib) for lib in (10, 100, 1000, 1, 999, 4242)}
    found = dict(_rows(fnd.flag(b.catalog(spark), (R.DVD_MISMATCH,)), "copy_id", "system_id"))
    assert found == {at[10]: 10, at[100]: 10, at[1000]: 10}


def test_org_anomalies(spark):
    b = CatalogBuilder()
    b.org += [(500, 501, "Cycle A", "CA"), (501, 500, "Cycle B", "CB"), (502, 500, "Under", "UN"), (7, None, "Root 2", "R2")]
    b.copy(circ_lib=500)
    got = dict(_rows(H.unreachable_units(b.catalog(spark).org_unit), "org_id", "reason"))
    assert got == {999: "missing_parent", 500: "cycle", 501: "cycle", 502: "under_unreachable", 7: "other_root"}


def test_cap_skips_ignored_and_renumbers(spark):
    b = CatalogBuilder()
    first, second, third = (b.copy(label="DVD 1", bib_id=bib) for bib in (21, 22, 23))
    b.ignore(DVD, 10, first)
    rows = A.run_audit(b.catalog(spark), b.ignore_sources(spark), (R.DVD_MISMATCH,), limit=2)
    assert _rows(rows, "copy_id", "row_no") == [(second, 1), (third, 2)]


def test_ignore_scopes(spark):
    b = CatalogBuilder()
    hidden = b.copy(label="DVD 1")
    other_report = b.copy(label="DVD 1")
    null_system = b.copy(label="DVD 1")
    b.ignore(DVD, 11, hidden)
    b.ignore(VHS := R.VHS_MISMATCH.report_name, 10, other_report)
    b.ignore(DVD, None, null_system)
    b.ignore(DVD, 10, None)
    catalog, ignore = b.catalog(spark), b.ignore_sources(spark)
    global_scope = {r["copy_id"] for r in A.audit_uncapped(catalog, ignore, (R.DVD_MISMATCH,)).collect()}
    system_scope = {
        r["copy_id"] for r in A.audit_uncapped(catalog, ignore, (R.DVD_MISMATCH,), scope=fnd.SYSTEM).collect()
    }
    assert global_scope == {other_report, null_system}
    assert system_scope == {hidden, other_report, null_system}
    assert VHS


def test_missing_editor_drops_only_rules_that_need_it(spark):
    b = CatalogBuilder()
    copy = b.copy(label="DVD MUSIC 1", editor=777)
    reports = {r["report_name"] for r in fnd.flag(b.catalog(spark)).filter(F.col("copy_id") == copy).collect()}
    assert reports == {R.MUSIC_MISMATCH.report_name}


def test_recent_edit_order_puts_null_first(spark):
    b = CatalogBuilder()
    old = b.copy(label="LP 1", edit_date=dt.datetime(2010, 1, 1))
    new = b.copy(label="LP 1", edit_date=dt.datetime(2020, 1, 1))
    never = b.copy(label="LP 1", edit_date=None)
    rows = A.report(b.catalog(spark), None, R.LARGE_PRINT_ON_REGULAR_BIB)
    assert _rows(rows, "row_no", "copy_id") == [(1, never), (2, new), (3, old)]


def test_combined_audit_equals_single_reports(spark, data_root):
    from shelfcheck.sources import load_catalog, load_ignore_sources

    base = f"{data_root}/sf0.001"
    catalog, ignore = load_catalog(spark, base), load_ignore_sources(spark, base)
    combined = A.run_audit(catalog, ignore)
    for rule in R.BUILT_IN_RULES:
        alone = A.run_audit(catalog, ignore, (rule,))
        part = combined.filter(F.col("report_name") == rule.report_name)
        assert alone.exceptAll(part).count() == 0 and part.exceptAll(alone).count() == 0


def test_capped_plan_uses_group_limit_and_no_python(spark, data_root):
    from shelfcheck.sources import load_catalog, load_ignore_sources

    base = f"{data_root}/sf0.001"
    df = A.run_audit(load_catalog(spark, base), load_ignore_sources(spark, base))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from shelfcheck.sources import load_catalog

    base = f"{data_root}/sf0.001"
    catalog = load_catalog(spark, base)
    reshuffled = catalog.replace(item_copy=catalog.item_copy.repartition(13, "location"))
    a = A.flagged_copies(catalog)
    b = A.flagged_copies(reshuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
