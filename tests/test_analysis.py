"""Counts over a small catalogue, worked out by hand.

Eight copies in two systems: three DVDs on book records (one dismissed), a VHS
tape on a book record, three ordinary books, and a deleted book. All are made up.
"""

import datetime as dt

import pytest
from builder import CatalogBuilder
from shelfcheck.operators import rules as R
from shelfcheck.plans import analysis, audit, custom

DVD, VHS, VIDEO = "DVD-mismatch", "VHS-mismatch", "questionable-video-format-mismatches"


@pytest.fixture(scope="module")
def built():
    b = CatalogBuilder()
    b.dvds = [b.copy(label="DVD a"), b.copy(label="DVD b"), b.copy(label="DVD c", circ_lib=11)]
    b.vhs = b.copy(label="VHS a", circ_lib=11)
    b.books = [b.copy(), b.copy(label="GEN 1"), b.copy(circ_lib=11)]
    b.deleted = b.copy(copy_deleted=True)
    b.ignore(DVD, 10, b.dvds[0])
    b.ignore(DVD, 10, b.books[0])
    b.ignore(VHS, 10, b.vhs)
    return b


@pytest.fixture(scope="module")
def catalog(spark, built):
    return built.catalog(spark)


@pytest.fixture(scope="module")
def ignore(spark, built):
    return built.ignore_sources(spark)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_rules_and_their_overlap(catalog, built):
    both = {r["copy_id"] for r in analysis.multi_rule_copies(catalog).collect()}
    assert both == {*built.dvds, built.vhs}
    shared = {frozenset((r["report_a"], r["report_b"])): r["copies"] for r in analysis.rule_overlap(catalog).collect()}
    assert {pair: n for pair, n in shared.items() if n} == {frozenset((DVD, VIDEO)): 3, frozenset((VHS, VIDEO)): 1}
    arms = analysis.rule_arm_counts(catalog).where(f"report_name = '{DVD}'").collect()
    assert sum(r["copies"] for r in arms) == 3


def test_findings_by_person_and_record(catalog):
    assert sum(r["copies"] for r in analysis.staff_finding_counts(catalog).where(f"report_name = '{DVD}'").collect()) == 3
    assert _rows(analysis.bib_finding_rollup(catalog).where(f"report_name = '{VIDEO}'"), "copies", "systems") == {(1, 1)}
    estimates = {tuple(r)[:2]: round(r["approx_bibs"]) for r in analysis.approx_distinct_bibs_per_report(catalog).collect()}
    assert estimates == {(DVD, 10): 2, (DVD, 11): 1, (VHS, 11): 1, (VIDEO, 10): 2, (VIDEO, 11): 2}


def test_dismissals(catalog, ignore, built):
    stale = _rows(analysis.stale_ignore_entries(catalog, ignore), "report_name", "copy_id")
    assert stale == {(DVD, built.books[0])}
    moved = _rows(analysis.ignore_entries_moved_system(catalog, ignore), "copy_id", "entry_system_id", "current_system_id")
    assert moved == {(built.vhs, 10, 11)}
    effect = {r["report_name"]: tuple(r)[1:] for r in analysis.ignore_effect_by_report(catalog, ignore).collect()}
    assert effect[DVD] == (2, 2, 3, 1) and effect[VHS] == (1, 1, 1, 1)


def test_findings_by_system(catalog, ignore):
    counts = {(r["system_id"], r["report_name"]): tuple(r)[-3:] for r in analysis.system_finding_counts(catalog, ignore).collect()}
    assert counts[10, DVD] == (2, 1, 1) and counts[11, DVD] == (1, 0, 1) and counts[11, VHS] == (1, 1, 0)
    estimate = {r["system_id"]: round(r["approx_copies"]) for r in analysis.approx_distinct_flagged_per_system(catalog).collect()}
    assert estimate == {10: 2, 11: 2}


def test_run_summary(catalog, ignore):
    found = {r["report_name"]: (r["rows_published"], r["rows_unsuppressed"]) for r in analysis.run_summary(catalog, ignore).collect()}
    assert len(found) == 10 and found[DVD] == (2, 2) and found[VHS] == (0, 0) and found[VIDEO] == (4, 4)


def test_label_prefixes(catalog):
    assert _rows(analysis.call_number_prefix_profile(catalog), "prefix", "live_copies", "flagged_copies") == {
        ("dvd", 3, 3), ("vhs", 1, 1), ("fic", 2, 0), ("gen", 1, 0),
    }


def test_dangling_references(catalog):
    broken = catalog.replace(usr=catalog.usr.filter("id != 2"))
    found = {(r["child_table"], r["child_column"]): (r["rows_checked"], r["dangling"]) for r in analysis.catalog_validation(broken).collect()}
    assert found["item_copy", "creator"] == (8, 8) and found["item_copy", "call_number"] == (8, 0)


def test_user_rule(catalog, ignore, built):
    rule = custom.custom_rule("general", "NOT copy_deleted AND label = 'GEN 1'")
    found = audit.run_audit(catalog, ignore, (*R.BUILT_IN_RULES, rule)).where("report_name = 'general'")
    assert [r["copy_id"] for r in found.collect()] == [built.books[1]]
