"""Properties of the capped audit over generated limits and dismissals."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcheck import schemas
from shelfcheck.operators import findings as fnd
from shelfcheck.plans import audit as A
from shelfcheck.sources import load_catalog, load_ignore_sources
from shelfcheck.sources.catalog import IgnoreSources


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(limit=st.integers(min_value=1, max_value=20), picks=st.lists(st.integers(0, 10_000), max_size=30))
def test_cap_and_dismissals(spark, data_root, limit, picks):
    base = os.path.join(data_root, "sf0.001")
    catalog = load_catalog(spark, base)
    flagged = fnd.flag(catalog).select("report_name", "system_id", "copy_id").orderBy("report_name", "copy_id")
    candidates = [tuple(r) for r in flagged.collect()]
    chosen = [candidates[p % len(candidates)] for p in picks] if candidates else []
    # Each chosen dismissal is entered twice: repeats must change nothing.
    rows = [(r, s, c, None) for r, s, c in chosen] * 2
    ignore = IgnoreSources(
        ignore_list=spark.createDataFrame(rows, schemas.IGNORE_LIST),
        ignore_files=load_ignore_sources(spark, base).ignore_files.limit(0),
    )
    published = A.run_audit(catalog, ignore, limit=limit)
    sizes = published.groupBy("report_name", "system_id").agg(F.count(F.lit(1)).alias("n"), F.max("row_no").alias("m"))
    assert sizes.filter((F.col("n") > limit) | (F.col("n") != F.col("m"))).count() == 0
    hidden = {(r, c) for r, _, c in chosen}
    shown = {(r["report_name"], r["copy_id"]) for r in published.select("report_name", "copy_id").collect()}
    assert not (hidden & shown)
    once = IgnoreSources(
        ignore_list=spark.createDataFrame(rows[: len(chosen)], schemas.IGNORE_LIST), ignore_files=ignore.ignore_files
    )
    again = A.run_audit(catalog, once, limit=limit)
    assert published.exceptAll(again).count() == 0 and again.exceptAll(published).count() == 0
