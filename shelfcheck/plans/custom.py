"""User-supplied rules beside the ten built-in ones.

A rule may be written as a Spark SQL predicate or a function returning a
DataFrame ``Column``
over the copy facts. Usable columns include ``copy_id, bib_id, label,
location_name, circ_modifier, format, format_count, copy_deleted,
cn_deleted, bib_deleted, bib_editor, edit_date, leader_audio, eaudio,
etext``; a report may show any of the audit's report columns. User rules
run in the same single pass as the built-in ones, so adding rules does not
add scans of the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.operators import rules as R
from shelfcheck.plans.audit import DEFAULT_LIMIT, audit_rows, run_audit
from shelfcheck.sources.catalog import load_catalog, load_ignore_sources

DEFAULT_COLUMNS = ("call_number_label", "format", "library_name", "circ_lib")


def custom_rule(
    report_name: str,
    predicate: str | Callable[[], Column],
    *,
    requires: Sequence[str] = (R.LOCATION,),
    columns: Sequence[str] = DEFAULT_COLUMNS,
    order: str = R.BY_BIB,
) -> R.Rule:
    """A rule from a SQL predicate, or a function returning a Column, over the copy facts."""

    def condition() -> Column:
        return F.expr(predicate) if isinstance(predicate, str) else predicate()

    return R.Rule(
        report_name=report_name,
        query_name=report_name,
        scope=lambda: F.lit(True),
        arms=(("all", condition),),
        requires=tuple(requires),
        columns=tuple(columns),
        order=order,
    )


def audit_with(
    spark: SparkSession, base: str, extra: Sequence[R.Rule], limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """The audit with ``extra`` rules after the built-in ones."""
    rules = (*R.BUILT_IN_RULES, *extra)
    return audit_rows(run_audit(load_catalog(spark, base), load_ignore_sources(spark, base), rules, limit))


# Two example rules a team might add: Blu-ray shelving on records without a
# Blu-ray format, and live copies with an empty call-number label.
EXAMPLE_RULES = (
    custom_rule(
        "bluray-mismatch",
        "NOT copy_deleted AND NOT cn_deleted AND bib_id > 0 AND lower(label) RLIKE 'blu-?ray' "
        "AND (format_count = 0 OR NOT format RLIKE 'blu')",
    ),
    custom_rule(
        "empty-call-number-label",
        lambda: F.expr("NOT copy_deleted AND NOT cn_deleted AND bib_id > 0") & (F.trim(F.col("label")) == ""),
    ),
)


def example_custom_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit_with(spark, base, EXAMPLE_RULES)
