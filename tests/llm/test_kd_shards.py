"""Shards of made-up rows: every row once, equal sizes, numbered without gaps, alike inside."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcheck.llm.kd_shards import shard_rows, write_shards

SCHEMA = "id long, lang string, n double, day date, size long, shard string, first string"


def made_up_rows(n, seed=1):
    rng = random.Random(seed)
    day = dt.date(2020, 1, 1)
    rows = [
        (
            k,
            rng.choice(["de", "de", "de", "en", "fr-old", "fr-new", "", None]),
            rng.choice([rng.random(), 5.0, None, float("nan"), float("inf"), -1e300]),
            day + dt.timedelta(rng.randrange(900)) if k % 9 else None,
            rng.randint(1, 100),
            "replaced",
            "kept",
        )
        for k in range(n)
    ]
    return [*rows, *rows[:5], *[(None, None, None, None, 7, None, "kept")] * (n // 2)]


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_equal_shards(spark, tmp_path, shards):
    rows = made_up_rows(600)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    dealt = shard_rows(table, F.col("size"), ["lang", "n", "day"], shards=shards)
    assert dealt.columns == ["id", "lang", "n", "day", "size", "first", "shard", "slot"]
    write_shards(dealt, str(tmp_path / "out"), rows_per_file=50)
    found = spark.read.parquet(str(tmp_path / "out")).collect()
    assert Counter((r["id"], r["size"], r["first"]) for r in found) == Counter((r[0], r[4], "kept") for r in rows)
    size, slots = Counter(), defaultdict(list)
    for r in found:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(size) == set(range(shards))
    assert max(size.values()) - min(size.values()) <= 2 * 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_shard_holds_what_is_alike(spark):
    rows = [(k, "de" if k % 2 else "en", k % 10) for k in range(400)]
    dealt = shard_rows(spark.createDataFrame(rows, "id long, lang string, n long"), F.lit(10), ["lang"], target_bytes=1000)
    langs = defaultdict(set)
    for r in dealt.collect():
        langs[r["shard"]].add(r["lang"])
    assert len(langs) == 4 and all(len(x) == 1 for x in langs.values())


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "x"), (2, None)], "id long, lang string")
    found = shard_rows(rows, F.lit(1), ["lang"], shards=5).collect()
    assert len({r["shard"] for r in found}) == 2 and {r["slot"] for r in found} == {0}
    assert shard_rows(rows.limit(0), F.lit(1), ["lang"], shards=5).count() == 0
    with pytest.raises(ValueError):
        shard_rows(rows, F.lit(1), ["lang"])
