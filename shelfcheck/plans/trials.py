"""Tries changed keyword patterns on the catalogue before the rules use them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions import keywords as kwd
from shelfcheck.operators import findings as fnd
from shelfcheck.operators import ignore as ign
from shelfcheck.operators import rules as R
from shelfcheck.operators.facts import Tests, audit_facts
from shelfcheck.sources.catalog import Catalog, IgnoreSources

#: Large print is also written "LT" (large type) or "l.p.".
LARGE_TYPE = r"|(^| )lt( |$)|l\.p\."


def with_large_type(tests: Tests = kwd.TESTS) -> Tests:
    """The patterns with more words for large print, in labels and locations."""
    wider = {name: pattern + LARGE_TYPE for name, pattern in tests[kwd.LABEL].items() if name.startswith("large_print")}
    return {**tests, kwd.LABEL: {**tests[kwd.LABEL], **wider}, kwd.LOCATION: {**tests[kwd.LOCATION], **wider}}


def rule_change_trial(
    catalog: Catalog,
    ignore: IgnoreSources,
    changed: Tests,
    present: Tests = kwd.TESTS,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
) -> DataFrame:
    """What the reports would gain and lose if the patterns ``changed`` replaced the ``present`` ones.

    One row per finding that only one of them gives: report_name, copy_id,
    bib_id, system_id, change (``added`` or ``removed``), and whether reviewers
    had dismissed it. Name the ``rules`` concerned to try no others.
    """
    finding = ["report_name", "copy_id"]

    def found(tests: Tests) -> DataFrame:
        return fnd.flag(catalog, rules, facts=audit_facts(catalog, tests=tests)).select(*finding, "bib_id", "system_id")

    before, after = found(present), found(changed)
    changes = after.join(before, finding, "left_anti").withColumn("change", F.lit("added")).unionByName(
        before.join(after, finding, "left_anti").withColumn("change", F.lit("removed"))
    )
    dismissed = fnd.ignore_keys(ign.effective_entries(ignore)).withColumn("dismissed", F.lit(True))
    return changes.join(dismissed, finding, "left").select(
        *finding, "bib_id", "system_id", "change", F.coalesce("dismissed", F.lit(False)).alias("dismissed")
    )
