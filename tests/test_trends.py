"""Findings over many runs, against plain Python. All log rows are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from builder import CatalogBuilder

from shelfcheck import schemas
from shelfcheck.functions import keywords as kwd
from shelfcheck.operators import rules as R
from shelfcheck.plans import trends, trials


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    rows = []
    for run in range(14):
        at = dt.datetime(2026, 3, 1, 2) + dt.timedelta(days=7 * run)
        for report in (*R.REPORT_NAMES[:3], "some-other-report"):
            for system in (2, 3, None):
                n = rng.choice([3, 4, 5]) + (30 if run in (6, 7, 8) and system == 2 else 0)
                if system == 3 and run < 3:
                    n = 0
                rows += [(at, report, system, 1, rng.randrange(60), "x") for _ in range(n)]
    # A run in which nothing was found but for another report, and repeated rows.
    rows.append((dt.datetime(2026, 9, 1), "some-other-report", 2, 1, 1, "x"))
    return rows + rows[:40]


def test_count_shifts(spark, rows):
    runs = sorted({r[0] for r in rows})
    copies = defaultdict(set)
    for run, report, system, _, copy, _ in rows:
        if report in R.REPORT_NAMES and system is not None:
            copies[report, system, run].add(copy)
    expected = set()
    for report, system in {k[:2] for k in copies}:
        counts = [len(copies.get((report, system, run), ())) for run in runs]
        level, up, down, up_since, down_since = counts[0], 0.0, 0.0, None, None
        for run, x in list(zip(runs, counts, strict=True))[1:]:
            z = (x - level) / math.sqrt(max(level, 1))
            up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
            up_since = (up_since or run) if up > 0 else None
            down_since = (down_since or run) if down > 0 else None
            if max(up, down) > 5:
                way, since = ("up", up_since) if up > 5 else ("down", down_since)
                expected.add((report, system, run, way, since, level, x))
                level, up, down, up_since, down_since = x, 0.0, 0.0, None, None
    log = spark.createDataFrame(rows, schemas.FINDING_LOG)
    assert {r[3] for r in expected} == {"up", "down"}
    assert {tuple(r) for r in trends.finding_count_shifts(log).collect()} == expected
    assert trends.finding_count_shifts(log.limit(0)).count() == 0


def test_distinct_findings_of_every_span(spark, rows, tmp_path):
    runs = sorted({r[0] for r in rows})
    expected = {}
    for i, first in enumerate(runs):
        for last in runs[i:]:
            for system in (2, 3):
                found = {r[4] for r in rows if first <= r[0] <= last and r[2] == system and r[1] in R.REPORT_NAMES}
                if found:
                    expected[first, last, system] = len(found)
    store = str(tmp_path / "store")
    half = [r for r in rows if r[0] < runs[7]]
    for name, part in (("a", half), ("b", [r for r in rows if r[0] >= runs[7]]), ("a", half)):
        trends.add_run_summaries(spark.createDataFrame(part, schemas.FINDING_LOG), store, name)
    found = {tuple(r)[:3]: r["approx_copies"] for r in trends.distinct_findings(spark, store).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())


def test_findings_never_shown(spark):
    rng = random.Random(5)
    runs = [dt.datetime(2026, 5, day) for day in (1, 8, 15)]
    reports = (R.DVD_MISMATCH.report_name, R.LARGE_PRINT_ON_REGULAR_BIB.report_name)
    log = [
        (run, report, system, rng.randrange(1, 9), copy, "x")
        for run in runs for report in reports for system in (2, None) for copy in range(30) if rng.random() < 0.6
    ]
    log += [(*r[:3], None, *r[4:]) for r in log[:20]] + log[:9]
    edits = {copy: rng.choice([None, dt.datetime(2020, 1, 1 + copy % 9)]) for copy in range(25)}
    ignored = [
        (rng.choice(reports), rng.choice([2, 7, None]), rng.randrange(30), rng.choice([None, *(r - dt.timedelta(1) for r in runs), runs[1]]))
        for _ in range(15)
    ]
    best, missed, last = {}, defaultdict(int), {}
    for run in runs:
        for report in reports:
            found = {}
            for at, name, system, bib, copy, _ in log:
                if (at, name) == (run, report) and system is not None and bib is not None:
                    found[copy] = min(found.get(copy, (99, 99)), (bib, system))
            gone = {c for name, s, c, at in ignored if name == report and s is not None and (at is None or at < run)}

            def order(copy, found=found, report=report):
                edited = edits.get(copy)
                newest = (edited is not None, -edited.timestamp() if edited else 0)
                return (*newest, copy) if report == reports[1] else (found[copy][0], copy)

            for place, copy in enumerate(sorted(found.keys() - gone, key=order), 1):
                key = report, copy
                best[key] = min(best.get(key, 99), place)
                missed[key] += 1
                last[key] = run, found[copy][1], found[copy][0], place
    expected = {(*k, *last[k][1:], missed[k]) for k in best if best[k] > 4 and last[k][0] == runs[-1]}
    columns = "id bigint, edit_date timestamp_ntz"
    found = trends.findings_never_shown(
        spark.createDataFrame(log, schemas.FINDING_LOG),
        spark.createDataFrame(list(edits.items()), columns),
        spark.createDataFrame(ignored, schemas.IGNORE_LIST),
        limit=4,
    )
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_changed_patterns(spark):
    b = CatalogBuilder()
    gained = [b.copy(label="LT Smith"), b.copy(location="L.P. corner")]
    lost = b.copy(label="fic lt", formats=("lpbook",))
    b.copy(label="Alto 3")
    b.copy(label="LP 1")
    b.ignore(R.LARGE_PRINT_ON_REGULAR_BIB.report_name, 11, gained[1])
    catalog, ignore, wider = b.catalog(spark), b.ignore_sources(spark), trials.with_large_type()

    def changes(*tests):
        return {tuple(r)[1::3] + (r["dismissed"],) for r in trials.rule_change_trial(catalog, ignore, *tests).select(
            "report_name", "copy_id", "bib_id", "system_id", "change", "dismissed").collect()}

    assert changes(wider) == {(gained[0], "added", False), (gained[1], "added", True), (lost, "removed", False)}
    assert changes(kwd.TESTS, wider) == {(gained[0], "removed", False), (gained[1], "removed", True), (lost, "added", False)}
    assert changes(kwd.TESTS) == set()
