"""The nightly run over small written catalogues: dismissals, reruns, formats.

Copies, labels and dismissals are made up for the tests.
"""

import datetime as dt
import os

import pytest
from builder import CatalogBuilder

from shelfcheck import schemas
from shelfcheck.operators import ignore as ign
from shelfcheck.operators.facts import holdings
from shelfcheck.plans import audit, ignore_jobs, nightly, publish
from shelfcheck.sources import ignore_log
from shelfcheck.sources.catalog import table_path
from shelfcheck.streaming import feedback as stream
from shelfcheck.streaming import incremental_audit

T = dt.datetime(2026, 1, 2)
REPORT = "DVD-mismatch"


def _write(spark, built, base):
    for name, frame in built.catalog(spark).tables().items():
        frame.write.mode("overwrite").parquet(table_path(base, name))


def _findings(outputs):
    return sorted(r["copy_id"] for r in outputs["findings"].where(f"report_name = '{REPORT}'").collect())


def test_each_way_of_dismissing_hides_the_copy_next_time(spark, tmp_path):
    built, base, log = CatalogBuilder(), str(tmp_path / "in"), str(tmp_path / "log")
    copies = [built.copy(label=f"DVD {k}") for k in range(4)]
    _write(spark, built, base)

    def run():
        return _findings(nightly.nightly_audit(spark, base, str(tmp_path / "out"), ignore_log=log))

    def posts(copy):
        return spark.createDataFrame([(REPORT, "10", [str(copy)], T)], schemas.IGNORE_SUBMISSIONS)

    assert run() == copies
    ignore_jobs.append_feedback(posts(copies[0]), log, str(tmp_path / "rejects"))
    assert run() == copies[1:]
    posts(copies[1]).write.parquet(str(tmp_path / "posts"))
    query = stream.ingest_feedback(
        stream.read_submissions_stream(spark, str(tmp_path / "posts")), log, str(tmp_path / "bad"), str(tmp_path / "state")
    )
    query.awaitTermination()
    assert run() == copies[2:]

    def compact_while_someone_appends(rows):
        rows = ign.compact(rows)
        ignore_jobs.append_feedback(posts(copies[2]), log, str(tmp_path / "rejects"))
        return rows

    ignore_log.replace_by(spark, log, compact_while_someone_appends)
    assert run() == copies[3:]
    assert sorted(r["copy_id"] for r in ignore_log.read_log(spark, log).collect()) == copies[:3]


def test_rerun_leaves_nothing_of_an_emptied_system(spark, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    both, one = CatalogBuilder(), CatalogBuilder()
    for built, systems in ((both, (10, 11)), (one, (10,))):
        for system in systems:
            built.copy(label="DVD", circ_lib=system)
        _write(spark, built, base)
        outputs = nightly.nightly_audit(spark, base, out)
        for name in ("findings", "report_manifest", "system_manifest", "report_documents"):
            assert {r["system_id"] for r in outputs[name].collect()} == set(systems), name
        published = {r["report_name"]: r["rows_published"] for r in outputs["run_summary"].collect()}
        assert len(published) == 10 and published[REPORT] == len(systems)
    page = outputs["report_documents"].where(f"report_name = '{REPORT}'").first()["html"]
    assert "<th>#</th><th>system_id</th><th>bib_id</th>" in page


@pytest.mark.parametrize("fmt", publish.EXPORT_FORMATS)
def test_empty_and_missing_values_survive_export(spark, tmp_path, fmt):
    built = CatalogBuilder()
    built.copy(label="", modifier="DVD")
    built.copy(label="DVD", modifier=None)
    published = audit.run_audit(built.catalog(spark), built.ignore_sources(spark))
    publish.write_findings(published, str(tmp_path / fmt), fmt)
    back = nightly.read_findings(spark, str(tmp_path / fmt), fmt)
    assert {r["call_number_label"] for r in back.where(f"report_name = '{REPORT}'").collect()} == {"", "DVD"}
    assert sorted(map(str, back.collect())) == sorted(map(str, published.select(*back.columns).collect()))


def test_dotted_capital_i_counts_as_i(spark):
    built = CatalogBuilder()
    copy = built.copy(label="VİDEO 12")
    plain = built.copy(label="VIDEO 12")
    found = audit.flagged_copies(built.catalog(spark)).collect()
    assert {r["report_name"] for r in found if r["copy_id"] == copy} == {r["report_name"] for r in found if r["copy_id"] == plain} != set()


def test_streamed_copies_in_part_files_give_the_batch_findings(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name, schema in schemas.CATALOG_TABLES.items():
        spark.read.schema(schema).parquet(table_path(source, name)).repartition(2).write.parquet(table_path(str(tmp_path), name))
    got = nightly.incremental_job(spark, str(tmp_path))
    from shelfcheck.plans import queries

    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, queries.flagged_copies(spark, source).collect()))


@pytest.mark.parametrize("merge_every", [1, 2, 16])
def test_copy_waits_for_a_live_copy_on_its_record(spark, tmp_path, merge_every):
    built = CatalogBuilder()
    waits = built.copy(bib_id=50, online=True, formats=("ebook",), cn_deleted=True)
    alive = built.copy(bib_id=50, online=True)
    never = built.copy(bib_id=60, online=True, formats=("ebook",), cn_deleted=True)
    catalog = built.catalog(spark)
    expected = sorted(map(tuple, audit.flagged_copies(catalog).collect()))
    assert {waits, alive} <= {row[1] for row in expected} and never not in {row[1] for row in expected}
    held = holdings(catalog)
    # The last batch is evaluated twice, as after a restart.
    for number, copy in enumerate((waits, never, alive)):
        for _ in range(1 + (copy == alive)):
            batch = catalog.item_copy.where(f"id = {copy}")
            incremental_audit.audit_batch(
                catalog, held, batch, number, str(tmp_path / "state"), str(tmp_path / "found"), merge_every=merge_every
            )
    assert sorted(map(tuple, incremental_audit.read_findings(spark, str(tmp_path / "found")).collect())) == expected


def test_findings_stand_from_night_to_night(spark, tmp_path):
    built, base, folder = CatalogBuilder(), str(tmp_path / "in"), str(tmp_path / "nights")
    old = built.copy(label="DVD 1")
    _write(spark, built, base)
    spark.createDataFrame([], schemas.IGNORE_SUBMISSIONS).write.parquet(table_path(base, "ignore_submissions"))
    nights = [dt.datetime(2026, 1, day, 3) for day in (1, 5, 9)]

    def changes():
        found = nightly.changes_since_last_night(spark, base, folder).where(f"report_name = '{REPORT}'").collect()
        return {(r["copy_id"], r["status"], r["open_since"]) for r in found}

    nightly.run_nights(spark, base, folder, nights[1:2])
    new = built.copy(label="DVD 2")
    _write(spark, built, base)
    assert changes() == {(old, "open", nights[1]), (new, "new", None)}
    nightly.run_nights(spark, base, folder, nights[2:])
    assert changes() == {(old, "open", nights[1]), (new, "open", nights[2])}
    # A night that is made up for later begins the series that the others go on with.
    nightly.run_nights(spark, base, folder, nights[:1])
    assert changes() == {(old, "open", nights[0]), (new, "open", nights[2])}
