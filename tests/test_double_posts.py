"""Posts sent twice, found by a stream, against plain Python. All posts are made up."""

import datetime as dt
import random
from collections import defaultdict

from shelfcheck import schemas
from shelfcheck.streaming.double_posts import double_posts, watch_double_posts
from shelfcheck.streaming.feedback import read_submissions_stream


def test_series_over_several_batches(spark, tmp_path):
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    batches = []
    for month in range(4):
        posts = []
        for _ in range(240):
            at = start + dt.timedelta(days=25 * month + rng.randrange(25), minutes=rng.choice([0, 5, 9, 10, 19]))
            ids = rng.choice([["1", "2"], [" 2", "1", "2"], ["3"], ["x"], ["3", "x"], [], None])
            posts.append((rng.choice(["DVD-mismatch", " DVD-mismatch", None]), rng.choice(["2", "2 ", "two"]), ids, at))
        batches.append(posts)
    # Some posts of each month arrive with the next.
    batches = [[*b[:200], *a[200:]] for a, b in zip([[]] + batches, [*batches, []], strict=True)]

    times = defaultdict(list)
    for report, system, ids, at in sum(batches, []):
        valid = sorted({int(x) for x in ids or [] if x.strip().isdigit()})
        if report and system.strip() == "2" and valid:
            times[",".join(map(str, valid))].append(at)
    expected = set()
    for ids, found in times.items():
        series = []
        for at in [*sorted(found), dt.datetime.max]:
            if series and at - series[-1] >= dt.timedelta(minutes=10):
                if len(series) > 1:
                    expected.add(("DVD-mismatch", 2, ids, series[0], series[-1], len(series)))
                series = []
            series.append(at)

    posts, out, state = (str(tmp_path / x) for x in ("posts", "out", "state"))
    for batch in batches:
        # The stream starts anew for each batch and goes on from its checkpoint.
        spark.createDataFrame(batch, schemas.IGNORE_SUBMISSIONS).coalesce(1).write.mode("append").parquet(posts)
        watch_double_posts(read_submissions_stream(spark, posts), out, state).awaitTermination()
    assert len(expected) > 10
    assert sorted(map(tuple, double_posts(spark, out).collect())) == sorted(expected)
    assert spark.read.parquet(f"{out}/over").count() > 0
