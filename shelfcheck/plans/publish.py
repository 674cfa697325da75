"""Publishing: manifests, staff-client links, review pages and the export.

Everything is computed from the published (capped) findings, so the pages,
manifests and exported partitions always agree. Outputs are partitioned by
system short name and report; a rerun overwrites the whole output folder so
a (system, report) that became empty leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.text import html_escape
from shelfcheck.operators import findings as fnd
from shelfcheck.operators import rules as R
from shelfcheck.operators.joins import broadcast_when_small

# Staff-client URL paths appended to https://<system short name>.
BIB_URL = "/eg/staff/cat/catalog/record/"
COPY_URL = "/eg/staff/cat/item/"
PATRON_URL = "/eg/staff/circ/patron/"

EXPORT_FORMATS = ("parquet", "csv", "json")

# CSV keeps values verbatim: no trimming, quoted multi-line values.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    # An empty string is written as "", so it isn't taken for a missing value.
    "nullValue": "\\N",
}


def _systems(org: DataFrame) -> DataFrame:
    return broadcast_when_small(
        org.select(F.col("id").alias("system_id"), F.col("name").alias("system_name"), F.col("shortname"))
    )


def report_manifest(published: DataFrame, org: DataFrame) -> DataFrame:
    """One entry per (system, report) page with published rows."""
    pages = published.groupBy("system_id", "report_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return pages.join(_systems(org), "system_id", "left").select(
        "system_id",
        "report_name",
        F.col("shortname").alias("system_shortname"),
        "system_name",
        R.title(F.col("report_name")).alias("title"),
        F.concat(F.col("shortname"), F.lit("/"), F.col("report_name"), F.lit(".html")).alias("path"),
        "n_rows",
    )


def system_manifest(published: DataFrame, org: DataFrame) -> DataFrame:
    """One entry per system with any published row."""
    per_system = published.groupBy("system_id").agg(
        F.count_distinct("report_name").cast("bigint").alias("n_reports"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
    return per_system.join(_systems(org), "system_id", "left").select(
        "system_id",
        "shortname",
        F.col("system_name").alias("name"),
        "n_reports",
        "n_rows",
        F.concat(F.col("shortname"), F.lit("/index.html")).alias("path"),
    )


def _host() -> F.Column:
    return F.concat(F.lit("https://"), F.col("system_shortname"), F.lit("."))


def link_columns(
    bib_url: str = BIB_URL, copy_url: str = COPY_URL, patron_url: str = PATRON_URL
) -> dict[str, F.Column]:
    """Links by column role; NULL when the value (or the column) is NULL."""

    def patron(column: str) -> F.Column:
        return F.concat(_host(), F.lit(patron_url), F.col(column).cast("string"), F.lit("/checkout"))

    return {
        "bib_link": F.concat(_host(), F.lit(bib_url), F.col("bib_id").cast("string")),
        "copy_link": F.concat(_host(), F.lit(copy_url), F.col("copy_id").cast("string")),
        "creator_link": patron("creator_id"),
        "editor_link": patron("editor_id"),
        "deletor_link": patron("deletor_id"),
        "creator_mailto": F.concat(F.lit("mailto:"), F.col("creator_email")),
        "editor_mailto": F.concat(F.lit("mailto:"), F.col("editor_email")),
        "deletor_mailto": F.concat(F.lit("mailto:"), F.col("deletor_email")),
    }


def finding_links(published: DataFrame, **urls: str) -> DataFrame:
    """Staff-client and mail links for each published finding."""
    links = link_columns(**urls)
    return published.select("report_name", "copy_id", *[column.alias(name) for name, column in links.items()])


# Which link a report column carries in a review page.
_LINK_OF = {
    "bib_id": "bib_link",
    "copy_id": "copy_link",
    "creator_id": "creator_link",
    "editor_id": "editor_link",
    "deletor_id": "deletor_link",
    "creator_email": "creator_mailto",
    "editor_email": "editor_mailto",
    "deletor_email": "deletor_mailto",
}


def _cell(cell: F.Column) -> F.Column:
    """HTML of a cell with a text and perhaps a link."""
    text = html_escape(cell["text"])
    linked = F.concat(F.lit('<a href="'), html_escape(cell["link"]), F.lit('">'), text, F.lit("</a>"))
    return F.concat(F.lit("<td>"), F.when(cell["link"].isNull(), text).otherwise(linked), F.lit("</td>"))


def report_documents(
    published: DataFrame, org: DataFrame, rules: Sequence[R.Rule] = R.BUILT_IN_RULES
) -> DataFrame:
    """One HTML review page per (system, report) holding its published rows.

    Rows are rendered as table rows on the executors and joined in
    ``row_no`` order per page; a page holds at most the capped rows.
    """
    layouts = {rule.report_name: ("system_id", "bib_id", "copy_id", *rule.columns) for rule in rules}
    linked = published.withColumns(link_columns())
    cells, header_html = F, F
    for name, columns in layouts.items():
        shown = F.array(
            *(
                F.struct(
                    F.col(c).cast("string").alias("text"),
                    (F.col(_LINK_OF[c]) if c in _LINK_OF else F.lit(None).cast("string")).alias("link"),
                )
                for c in columns
            )
        )
        header = "<tr><th>#</th>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"
        is_report = F.col("report_name") == name
        cells, header_html = cells.when(is_report, shown), header_html.when(is_report, F.lit(header))
    # Rows are first reduced to cells, so that the markup is written down once and not for each column.
    rendered = linked.select("system_id", "report_name", "row_no", cells.alias("cells"), header_html.alias("header_html")).select(
        "system_id",
        "report_name",
        "row_no",
        F.concat(
            F.lit("<tr><td>"), F.col("row_no").cast("string"), F.lit("</td>"), F.array_join(F.transform("cells", _cell), ""), F.lit("</tr>")
        ).alias("row_html"),
        "header_html",
    )
    pages = rendered.groupBy("system_id", "report_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.any_value("header_html").alias("header_html"),
        F.array_sort(F.collect_list(F.struct("row_no", "row_html"))).alias("rows"),
    )
    manifest = report_manifest(published, org).drop("n_rows")
    body = F.array_join(F.transform("rows", lambda r: r["row_html"]), "\n")
    html = F.concat(
        F.lit("<html><head><meta charset=\"utf-8\"><title>"),
        html_escape(F.col("title")),
        F.lit("</title></head><body><h1>"),
        html_escape(F.col("system_name")),
        F.lit("</h1><h2>"),
        html_escape(F.col("title")),
        F.lit("</h2><table>\n"),
        F.col("header_html"),
        F.lit("\n"),
        body,
        F.lit("\n</table></body></html>"),
    )
    return pages.join(manifest, ["system_id", "report_name"], "inner").select(
        "system_id",
        "report_name",
        "system_shortname",
        "system_name",
        "title",
        "path",
        "n_rows",
        html.alias("html"),
    )


def write_findings(published: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write findings partitioned by system short name and report.

    The whole output is replaced (static overwrite), so partitions of a
    previous run that have no rows now disappear.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    writer = (
        published.repartition("system_shortname", "report_name")
        .sortWithinPartitions("system_shortname", "report_name", "row_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("system_shortname", "report_name")
    )
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)


EXPORT_SCHEMA_COLUMNS = (*fnd.AUDIT_COLUMNS, "system_shortname")
