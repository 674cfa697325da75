"""Stored findings under changes of formats and labels. All copies are made up."""

from builder import CatalogBuilder
from pyspark.sql import functions as F

from shelfcheck import schemas
from shelfcheck.operators import findings as fnd
from shelfcheck.plans import finding_store


def _findings(df):
    return sorted(map(tuple, df.select("report_name", "copy_id", "bib_id", "system_id").collect()))


def test_changes_in_any_order(spark, tmp_path):
    b = CatalogBuilder()
    b.copy(label="DVD 1", bib_id=500, formats=("book",))
    b.copy(label="FIC", bib_id=501, formats=("dvd",))
    b.copy(label="FIC", bib_id=502, formats=("dvd",), circ_lib=11)
    b.copy(label="DVD 2", bib_id=503, formats=("book",))
    before = b.catalog(spark)
    formats = {500: "dvd", 502: "book"}
    after = before.replace(
        record_attr_flat=spark.createDataFrame(
            [(i, attr, formats.get(i, value)) for i, attr, value in b.attrs], schemas.RECORD_ATTR_FLAT
        ),
        call_number=before.call_number.withColumn("label", F.when(F.col("record") == 501, "VHS 3").otherwise(F.col("label"))),
    )
    ids = {r["record"]: r["id"] for r in before.call_number.collect()}

    def batch(bibs, numbers):
        return (
            spark.createDataFrame([(x,) for x in bibs], "bib_id long"),
            spark.createDataFrame([(ids[x],) for x in numbers], "call_number_id long"),
        )

    wanted = _findings(fnd.flag(after))
    assert wanted != _findings(fnd.flag(before))
    batches = [batch([500], []), batch([502], [501]), batch([500, 502], [503])]
    for k, order in enumerate([batches, batches[::-1], [batches[1], batches[0], batches[1]]]):
        store = str(tmp_path / f"store-{k}")
        finding_store.start(before, store)
        changes = [r for x in order for r in finding_store.apply_changes(after, store, *x).collect()]
        assert _findings(finding_store.current_findings(spark, store)) == wanted
        state = set(_findings(fnd.flag(before)))
        for r in changes:
            (state.add if r["change"] == "added" else state.remove)(tuple(r)[:4])
        assert sorted(state) == wanted
        if k == 0:
            finding_store.compact(spark, store)
            assert _findings(finding_store.current_findings(spark, store)) == wanted
            assert finding_store.apply_changes(after, store, *batches[0]).count() == 0
            undone = finding_store.apply_changes(before, store, *batch(ids, []))
            assert undone.count() > 0
            assert _findings(finding_store.current_findings(spark, store)) == _findings(fnd.flag(before))
