"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every function reads the catalogue (and, where it needs them, the ignore
sources) from ``base`` with declared schemas and returns a DataFrame; no
function collects rows to the Spark driver. Tables are ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.operators import facts as FA
from shelfcheck.operators import findings as fnd
from shelfcheck.operators import hierarchy as H
from shelfcheck.operators import ignore as ign
from shelfcheck.operators import rules as R
from shelfcheck.plans import audit as A
from shelfcheck.sources.catalog import load_catalog, load_ignore_sources, table_path


def _catalog(spark: SparkSession, base: str):
    return load_catalog(spark, base)


def _ignore(spark: SparkSession, base: str):
    return load_ignore_sources(spark, base)


# --- building blocks -------------------------------------------------------


def item_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per copy on an existing call number and record, with its facts."""
    return FA.item_facts(_catalog(spark, base))


def live_holdings(spark: SparkSession, base: str) -> DataFrame:
    """Copies that are not deleted, on call numbers that are not deleted."""
    return FA.live_holdings(_catalog(spark, base))


def bib_formats(spark: SparkSession, base: str) -> DataFrame:
    """Each record's icon formats joined by spaces, with the row count."""
    return FA.bib_formats(_catalog(spark, base).record_attr_flat)


def single_format_bibs(spark: SparkSession, base: str) -> DataFrame:
    """Records with exactly one icon-format row (the DVD and VHS audit set)."""
    return FA.single_format_bibs(_catalog(spark, base).record_attr_flat)


def bibs_without_format(spark: SparkSession, base: str) -> DataFrame:
    """Records with no icon-format row."""
    catalog = _catalog(spark, base)
    return FA.bibs_without_format(catalog.record_entry, catalog.record_attr_flat)


def bibs_with_live_items(spark: SparkSession, base: str) -> DataFrame:
    """Records with a live copy on a live call number, with the live copy count."""
    return FA.bibs_with_live_items(_catalog(spark, base))


def marc_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per record, leader/008/006 codes and the online-resource tests."""
    return FA.marc_flags(_catalog(spark, base).record_entry)


def keyword_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Per copy with a known location, the keyword tests the rules apply."""
    return FA.keyword_evidence(_catalog(spark, base))


def staff_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per copy, its creating and last-editing staff accounts and emails."""
    return FA.staff_attribution(_catalog(spark, base))


def assign_system(spark: SparkSession, base: str) -> DataFrame:
    """Each copy with the library system above its circulating library."""
    catalog = _catalog(spark, base)
    return H.assign_system(catalog.item_copy, catalog.org_unit)


def org_ancestor_at_depth(spark: SparkSession, base: str, depth: int = 1) -> DataFrame:
    """Each unit reachable from the root with its ancestor at ``depth``."""
    return H.ancestor_at_depth(_catalog(spark, base).org_unit, depth)


def org_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every organisation unit with names, depth and system."""
    return H.org_directory(_catalog(spark, base).org_unit)


def org_tree_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Units the root never reaches (their copies drop from every report)."""
    catalog = _catalog(spark, base)
    return H.unreachable_units(catalog.org_unit, catalog.item_copy)


# --- the ten reports -------------------------------------------------------


def _report(spark: SparkSession, base: str, rule: R.Rule, limit: int | None = A.DEFAULT_LIMIT) -> DataFrame:
    return A.report(_catalog(spark, base), _ignore(spark, base), rule, limit)


def dvd_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 live copies whose DVD evidence contradicts a single-format record."""
    return _report(spark, base, R.DVD_MISMATCH)


def vhs_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 live copies whose VHS evidence contradicts a single-format record."""
    return _report(spark, base, R.VHS_MISMATCH)


def video_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 copies shelved as video on non-video records, or the reverse."""
    return _report(spark, base, R.VIDEO_MISMATCH)


def music_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 copies shelved as music on non-music records, or the reverse."""
    return _report(spark, base, R.MUSIC_MISMATCH)


def large_print_on_regular_bib(spark: SparkSession, base: str) -> DataFrame:
    """Per system, the 15 most recently edited large-print copies on regular records."""
    return _report(spark, base, R.LARGE_PRINT_ON_REGULAR_BIB)


def regular_on_large_print_bib(spark: SparkSession, base: str) -> DataFrame:
    """Per system, the 15 most recently edited regular copies on large-print records."""
    return _report(spark, base, R.REGULAR_ON_LARGE_PRINT_BIB)


def audio_on_non_audio_bib(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 audio copies on records with no audio format."""
    return _report(spark, base, R.AUDIO_ON_NON_AUDIO_BIB)


def non_audio_on_audio_bib(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 non-audio copies on spoken-word sound recordings."""
    return _report(spark, base, R.NON_AUDIO_ON_AUDIO_BIB)


def eaudio_bib_with_items(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 copies on online electronic-audiobook records."""
    return _report(spark, base, R.EAUDIO_BIB_WITH_ITEMS)


def ebook_bib_with_items(spark: SparkSession, base: str) -> DataFrame:
    """Per system, up to 15 live copies on live online electronic-text records."""
    return _report(spark, base, R.EBOOK_BIB_WITH_ITEMS)


# --- whole-audit views -----------------------------------------------------


def audit_run(spark: SparkSession, base: str) -> DataFrame:
    """All ten reports per system, dismissed copies removed, capped at 15 and numbered."""
    from shelfcheck.plans import nightly

    return nightly.audit_job(spark, base)


def flagged_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every (report, copy) flagged, uncapped and before dismissals."""
    return A.flagged_copies(_catalog(spark, base))


def audit_uncapped(spark: SparkSession, base: str) -> DataFrame:
    """All ten reports without the cap, after dismissed copies are removed."""
    return A.audit_uncapped(_catalog(spark, base), _ignore(spark, base))


def suppress_ignored_system_scope(spark: SparkSession, base: str) -> DataFrame:
    """Uncapped findings where a dismissal hides a copy only in its own system."""
    return A.audit_uncapped(_catalog(spark, base), _ignore(spark, base), scope=fnd.SYSTEM).select(
        "report_name", "system_id", "bib_id", "copy_id"
    )


def rule_arm_counts(spark: SparkSession, base: str) -> DataFrame:
    """Copies meeting each rule and each direction, before system, dismissals and cap."""
    from shelfcheck.plans import analysis

    return analysis.rule_arm_counts(_catalog(spark, base))


# --- analyses --------------------------------------------------------------


def multi_rule_copies(spark: SparkSession, base: str) -> DataFrame:
    """Copies flagged by two or more reports."""
    from shelfcheck.plans import analysis

    return analysis.multi_rule_copies(_catalog(spark, base))


def rule_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of reports, how many copies both flag."""
    from shelfcheck.plans import analysis

    return analysis.rule_overlap(_catalog(spark, base))


def staff_finding_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per creating staff account and report, flagged copies."""
    from shelfcheck.plans import analysis

    return analysis.staff_finding_counts(_catalog(spark, base))


def bib_finding_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per record and report, flagged copies and systems."""
    from shelfcheck.plans import analysis

    return analysis.bib_finding_rollup(_catalog(spark, base))


def call_number_prefix_profile(spark: SparkSession, base: str) -> DataFrame:
    """Label prefixes of live copies and flagged live copies."""
    from shelfcheck.plans import analysis

    return analysis.call_number_prefix_profile(_catalog(spark, base))


def approx_distinct_flagged_per_system(spark: SparkSession, base: str) -> DataFrame:
    """Per system, approximate distinct copies flagged by any report."""
    from shelfcheck.plans import analysis

    return analysis.approx_distinct_flagged_per_system(_catalog(spark, base))


def approx_distinct_bibs_per_report(spark: SparkSession, base: str) -> DataFrame:
    """Per report and system, approximate distinct flagged records."""
    from shelfcheck.plans import analysis

    return analysis.approx_distinct_bibs_per_report(_catalog(spark, base))


def system_holdings_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per system, copies, live copies and records held."""
    from shelfcheck.plans import analysis

    return analysis.system_holdings_rollup(_catalog(spark, base))


def system_finding_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per system and report: flagged, dismissed and published copies."""
    from shelfcheck.plans import analysis

    return analysis.system_finding_counts(_catalog(spark, base), _ignore(spark, base))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows published per report, including reports with none."""
    from shelfcheck.plans import analysis

    return analysis.run_summary(_catalog(spark, base), _ignore(spark, base))


def ignore_effect_by_report(spark: SparkSession, base: str) -> DataFrame:
    """Per report, dismissals and the flagged copies they hide."""
    from shelfcheck.plans import analysis

    return analysis.ignore_effect_by_report(_catalog(spark, base), _ignore(spark, base))


def stale_ignore_entries(spark: SparkSession, base: str) -> DataFrame:
    """Effective ignore entries that hide nothing, with the reason."""
    from shelfcheck.plans import analysis

    return analysis.stale_ignore_entries(_catalog(spark, base), _ignore(spark, base))


def ignore_entries_moved_system(spark: SparkSession, base: str) -> DataFrame:
    """Effective ignore entries whose copy now sits in another system."""
    from shelfcheck.plans import analysis

    return analysis.ignore_entries_moved_system(_catalog(spark, base), _ignore(spark, base))


def catalog_validation(spark: SparkSession, base: str) -> DataFrame:
    """Dangling references between catalogue tables, per link."""
    from shelfcheck.plans import analysis

    return analysis.catalog_validation(_catalog(spark, base))


def catalog_load(spark: SparkSession, base: str) -> DataFrame:
    """Rows read per source, read with declared schemas."""
    from shelfcheck.plans import analysis

    return analysis.catalog_load(spark, base)


# --- ignore list and feedback ---------------------------------------------


def legacy_ignore_import(spark: SparkSession, base: str) -> DataFrame:
    """Legacy dismissal files parsed (never executed) into typed rows."""
    return ign.legacy_ignore_import(_ignore(spark, base).ignore_files)


def ignore_list_load(spark: SparkSession, base: str) -> DataFrame:
    """The effective ignore list from the typed log and legacy files."""
    return ign.effective_entries(_ignore(spark, base))


def ignore_list_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Ignore log entries recorded more than once."""
    return ign.duplicates(_ignore(spark, base).ignore_list)


def ignore_list_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The ignore log rewritten to one row per effective entry, read back."""
    from shelfcheck.plans import ignore_jobs

    return ignore_jobs.compaction_job(spark, base)


def feedback_to_ignore_rows(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer posts validated into typed ignore rows."""
    from shelfcheck.operators import feedback as fb
    from shelfcheck.sources.catalog import load_submissions, table_path

    return fb.ignore_rows(load_submissions(spark, table_path(base, "ignore_submissions")))


def feedback_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer posts and ids that cannot become ignore rows, with the reason."""
    from shelfcheck.operators import feedback as fb
    from shelfcheck.sources.catalog import load_submissions, table_path

    return fb.rejects(load_submissions(spark, table_path(base, "ignore_submissions")))


def ignore_list_append(spark: SparkSession, base: str) -> DataFrame:
    """Append validated posts to the ignore log; the log after the append."""
    from shelfcheck.plans import ignore_jobs

    return ignore_jobs.append_job(spark, base)


def ignore_list_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream posts into the ignore log; the rows the stream appended."""
    from shelfcheck.plans import ignore_jobs

    return ignore_jobs.stream_job(spark, base)


def dismissals_per_day_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming daily count of dismissed copies per report."""
    from shelfcheck.plans import ignore_jobs

    return ignore_jobs.daily_stream_job(spark, base)


# --- publishing ------------------------------------------------------------


def _published(spark: SparkSession, base: str, record_text: bool = False):
    catalog = _catalog(spark, base)
    return catalog, A.run_audit(catalog, _ignore(spark, base), record_text=record_text)


def report_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Index of published pages, one per system and report with rows."""
    from shelfcheck.plans import publish

    catalog, published = _published(spark, base)
    return publish.report_manifest(published, catalog.org_unit)


def system_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Root index: systems with at least one published finding."""
    from shelfcheck.plans import publish

    catalog, published = _published(spark, base)
    return publish.system_manifest(published, catalog.org_unit)


def finding_links(spark: SparkSession, base: str) -> DataFrame:
    """Staff-client and mail links for each published finding."""
    from shelfcheck.plans import publish

    _, published = _published(spark, base)
    return publish.finding_links(published)


def report_documents(spark: SparkSession, base: str) -> DataFrame:
    """One escaped HTML review page per system and report."""
    from shelfcheck.plans import publish

    catalog, published = _published(spark, base, record_text=True)
    return publish.report_documents(published, catalog.org_unit)


def findings_export(spark: SparkSession, base: str) -> DataFrame:
    """Export published findings partitioned by system and report; read back."""
    from shelfcheck.plans import nightly

    return nightly.export_job(spark, base)


def incremental_copy_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stream copies through the audit; the findings it emitted."""
    from shelfcheck.plans import nightly

    return nightly.incremental_job(spark, base)


def custom_rule_audit(spark: SparkSession, base: str) -> DataFrame:
    """The audit with extra user rules beside the ten built-in ones."""
    from shelfcheck.plans import custom

    return custom.example_custom_audit(spark, base)


# --- learned helpers --------------------------------------------------------


def dismissal_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Open findings scored by how likely reviewers are to dismiss them."""
    from shelfcheck.plans import learning

    return learning.dismissal_likelihood(_catalog(spark, base), _ignore(spark, base))


def copy_format_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Each live copy's format predicted from its shelving text, mismatches marked."""
    from shelfcheck.plans import learning

    return learning.copy_format_prediction(_catalog(spark, base))


# --- between runs ----------------------------------------------------------


def nightly_audit(spark: SparkSession, base: str) -> DataFrame:
    """The nightly cycle: new dismissals, compaction, audit, publishing, finding log."""
    from shelfcheck.plans import nightly

    return nightly.nightly_job(spark, base)


# --- corrections ------------------------------------------------------------


# --- trends and lists to look at --------------------------------------------


def page_changes_by_night(spark: SparkSession, base: str) -> DataFrame:
    """What each night of a series adds to the review pages and takes from them."""
    from shelfcheck.plans import nightly

    return nightly.nights_job(spark, base)


def rule_change_trial(spark: SparkSession, base: str) -> DataFrame:
    """What the large-print reports gain and lose if they look for more words."""
    from shelfcheck.plans import trials

    rules = (R.LARGE_PRINT_ON_REGULAR_BIB, R.REGULAR_ON_LARGE_PRINT_BIB)
    return trials.rule_change_trial(_catalog(spark, base), _ignore(spark, base), trials.with_large_type(), rules=rules)


def double_posts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Series of equal reviewer posts within minutes, found by a stream."""
    from shelfcheck.plans import ignore_jobs

    return ignore_jobs.double_posts_job(spark, base)
