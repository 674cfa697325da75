"""Export round trips, reruns leave nothing stale, manifests and pages agree."""

import os

from pyspark.sql import functions as F

from shelfcheck.plans import audit as A
from shelfcheck.plans import nightly, publish
from shelfcheck.sources import load_catalog, load_ignore_sources


def _published(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    catalog = load_catalog(spark, base)
    return catalog, A.run_audit(catalog, load_ignore_sources(spark, base))


def test_export_round_trip_all_formats(spark, data_root, tmp_path):
    _, published = _published(spark, data_root)
    expected = published.select(*publish.EXPORT_SCHEMA_COLUMNS)
    for fmt in publish.EXPORT_FORMATS:
        out = str(tmp_path / fmt)
        publish.write_findings(published, out, fmt)
        back = nightly.read_findings(spark, out, fmt)
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_rerun_drops_emptied_partitions(spark, data_root, tmp_path):
    _, published = _published(spark, data_root)
    out = str(tmp_path / "export")
    publish.write_findings(published, out)
    publish.write_findings(published.filter(F.col("report_name") == "DVD-mismatch"), out)
    reports = {p.split("=", 1)[1] for s in os.listdir(out) if s.startswith("system_shortname=")
               for p in os.listdir(os.path.join(out, s)) if p.startswith("report_name=")}
    assert reports == {"DVD-mismatch"}


def test_manifests_and_pages_agree(spark, data_root):
    catalog, published = _published(spark, data_root)
    manifest = publish.report_manifest(published, catalog.org_unit)
    pages = publish.report_documents(published, catalog.org_unit)
    systems = publish.system_manifest(published, catalog.org_unit)
    assert manifest.count() == pages.count()
    assert manifest.agg(F.sum("n_rows")).first()[0] == published.count()
    assert systems.agg(F.sum("n_rows")).first()[0] == published.count()
    page = pages.filter(F.col("report_name") == "audio-not-attached-to-audio-bibs").first()
    assert "<record>" not in page["html"] and "&lt;record&gt;" in page["html"]
    assert page["html"].count("<tr><td>") == page["n_rows"]


def test_links(spark):
    df = spark.createDataFrame(
        [("R", 5, 7, 3, "a@example.org", None, None, None, None, None, "TEN")],
        "report_name string, bib_id long, copy_id long, creator_id long, creator_email string, editor_id long, "
        "editor_email string, deletor_id long, deletor_email string, x string, system_shortname string",
    )
    row = publish.finding_links(df).first()
    assert row["bib_link"] == "https://TEN./eg/staff/cat/catalog/record/5"
    assert row["copy_link"] == "https://TEN./eg/staff/cat/item/7"
    assert row["creator_link"] == "https://TEN./eg/staff/circ/patron/3/checkout"
    assert row["creator_mailto"] == "mailto:a@example.org"
    assert row["editor_link"] is None and row["deletor_mailto"] is None
