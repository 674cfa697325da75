"""How findings develop over many audit runs, read from the finding log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcheck import schemas
from shelfcheck.operators import findings as fnd
from shelfcheck.operators import ignore as ign
from shelfcheck.operators import rules as R
from shelfcheck.plans.audit import DEFAULT_LIMIT
from shelfcheck.sources import batch_log

#: A deviation this far above the usual scatter, summed over runs, is a lasting shift.
SHIFT_LIMIT = 5.0
#: What a run may deviate without adding to that sum, in units of the scatter.
SLACK = 0.5
#: Sketches of 2**16 buckets count within 0.5 % in most cases.
SKETCH_SIZE = 16


def _of_reports(log: DataFrame) -> DataFrame:
    return log.where(F.col("report_name").isin(*R.REPORT_NAMES) & F.col("system_id").isNotNull())


def finding_count_shifts(log: DataFrame) -> DataFrame:
    """Runs at which a system's findings of a report moved lastingly up or down.

    A cumulative sum (CUSUM) per report and system adds up how far each run's
    count lies above, or below, the level ``expected``, in units of its square
    root. Where the sum exceeds ``SHIFT_LIMIT``, the run is a shift and its count
    the new level. ``since`` is the run from which the sum was above 0 throughout.
    """
    # One entry a night: runs are few, however long the log is.
    runs = log.select("run_at").distinct().agg(F.array_sort(F.collect_list("run_at")).alias("runs"))
    counts = (
        _of_reports(log)
        .groupBy("report_name", "system_id", "run_at")
        .agg(F.count_distinct("copy_id").alias("copies"))
        .groupBy("report_name", "system_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("run_at", "copies"))).alias("copies"))
    )
    points = F.transform("runs", lambda run: F.struct(run.alias("run_at"), F.coalesce(F.try_element_at("copies", run), F.lit(0)).cast("long").alias("x")))
    shift = "struct<run_at: timestamp_ntz, direction: string, since: timestamp_ntz, expected: bigint, found: bigint>"
    nothing = "CAST(NULL AS timestamp_ntz)"
    start = (
        f"named_struct('b', points[0].x, 'up', 0D, 'down', 0D, 'up_since', {nothing}, 'down_since', {nothing}, "
        f"'shifts', CAST(array() AS array<{shift}>))"
    )
    # The sums with this run, bound to a name so that each is worked out once.
    z = "(p.x - s.b) / sqrt(greatest(s.b, 1))"
    sums = f"array(named_struct('up', greatest(0D, s.up + {z} - {SLACK}D), 'down', greatest(0D, s.down - {z} - {SLACK}D)))"
    new = (
        "named_struct("
        f"'b', if(greatest(n.up, n.down) > {SHIFT_LIMIT}, p.x, s.b), "
        f"'up', if(greatest(n.up, n.down) > {SHIFT_LIMIT}, 0D, n.up), "
        f"'down', if(greatest(n.up, n.down) > {SHIFT_LIMIT}, 0D, n.down), "
        f"'up_since', if(greatest(n.up, n.down) > {SHIFT_LIMIT} OR n.up = 0, {nothing}, coalesce(s.up_since, p.run_at)), "
        f"'down_since', if(greatest(n.up, n.down) > {SHIFT_LIMIT} OR n.down = 0, {nothing}, coalesce(s.down_since, p.run_at)), "
        f"'shifts', if(greatest(n.up, n.down) > {SHIFT_LIMIT}, concat(s.shifts, array(named_struct("
        "'run_at', p.run_at, 'direction', if(n.up > n.down, 'up', 'down'), "
        "'since', coalesce(if(n.up > n.down, s.up_since, s.down_since), p.run_at), 'expected', s.b, 'found', p.x))), s.shifts))"
    )
    found = F.expr(f"aggregate(slice(points, 2, size(points)), {start}, (s, p) -> transform({sums}, n -> {new})[0], s -> s.shifts)")
    # One row holds the runs.
    return (
        counts.crossJoin(F.broadcast(runs))
        .select("report_name", "system_id", points.alias("points"))
        .select("report_name", "system_id", F.inline(found))
    )


def add_run_summaries(log: DataFrame, store: str, name: str | None = None) -> None:
    """Summarise runs for ``distinct_findings``: a sketch of the copies flagged in each system.

    ``log`` holds the new runs only; earlier ones aren't read. A repeated write
    under the same name replaces the first.
    """
    sketches = _of_reports(log).groupBy("run_at", "system_id").agg(F.hll_sketch_agg("copy_id", F.lit(SKETCH_SIZE)).alias("copies"))
    # A run without findings is a run all the same.
    runs = log.select("run_at", F.lit(None).cast("bigint").alias("system_id"), F.lit(None).cast("binary").alias("copies")).distinct()
    batch_log.append(sketches.unionByName(runs), store, schemas.RUN_SUMMARY, name)


def distinct_findings(spark: SparkSession, store: str) -> DataFrame:
    """For each span of runs and each system, about how many different copies were flagged.

    Columns: from_run, to_run, system_id and approx_copies. Only the stored
    summaries are read.
    """
    summaries = batch_log.read(spark, store, schemas.RUN_SUMMARY)
    systems = summaries.where("system_id IS NOT NULL").select("system_id").distinct()
    # Runs and systems are few, so their grid is small.
    grid = systems.crossJoin(summaries.select("run_at").distinct())
    filled = grid.join(summaries.where("system_id IS NOT NULL"), ["run_at", "system_id"], "left")
    earlier = Window.partitionBy("system_id").orderBy("run_at")
    until_now = Window.partitionBy("system_id", "from_run").orderBy("run_at")
    return (
        filled.withColumn("from_runs", F.collect_list("run_at").over(earlier))
        .withColumn("from_run", F.explode("from_runs"))
        .withColumn("union", F.hll_union_agg("copies").over(until_now))
        .withColumn("any", F.count("copies").over(until_now))
        .where("any > 0")
        .select("from_run", F.col("run_at").alias("to_run"), "system_id", F.hll_sketch_estimate("union").cast("double").alias("approx_copies"))
    )


def findings_never_shown(log: DataFrame, copies: DataFrame, dismissals: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Open findings of the latest run that no run's pages ever showed.

    Each run showed the first ``limit`` findings of a report and system that were
    not dismissed by then (``dismissals``: ignore rows; one without a time counts
    from the start). ``place`` is the finding's place in the latest run, and
    ``runs_missed`` the number of runs that found it without showing it.
    """
    finding = ["report_name", "copy_id"]
    found = (
        _of_reports(log)
        .where("bib_id IS NOT NULL")
        .groupBy("run_at", *finding)
        .agg(F.min(F.struct("bib_id", "system_id")).alias("place"))
        .select("run_at", *finding, "place.bib_id", "place.system_id")
    )
    always = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    dismissed = ign.complete(dismissals).groupBy(*finding).agg(F.min(F.coalesce("submitted_at", always)).alias("dismissed_at"))
    recent = [rule.report_name for rule in R.BUILT_IN_RULES if rule.order == R.BY_RECENT_EDIT]
    by_edit = F.col("report_name").isin(*recent)
    open_then = (
        found.join(dismissed, finding, "left")
        .where("dismissed_at IS NULL OR dismissed_at >= run_at")
        .join(copies.select(F.col("id").alias("copy_id"), "edit_date"), "copy_id", "left")
        .withColumns({"edit_key": F.when(by_edit, F.col("edit_date")), "bib_key": F.when(~by_edit, F.col("bib_id"))})
    )
    place = F.row_number().over(Window.partitionBy("run_at", "report_name", "system_id").orderBy(*fnd.cap_order()))
    latest = log.agg(F.max("run_at").alias("latest"))
    return (
        open_then.withColumn("place", place)
        .groupBy(*finding)
        .agg(
            F.max(F.struct("run_at", "system_id", "bib_id", "place")).alias("last"),
            F.min("place").alias("best"),
            F.count("*").alias("runs_missed"),
        )
        .where(F.col("best") > limit)
        .join(F.broadcast(latest), F.col("last.run_at") == F.col("latest"))
        .select(*finding, "last.system_id", "last.bib_id", F.col("last.place").cast("long").alias("place"), "runs_missed")
    )
