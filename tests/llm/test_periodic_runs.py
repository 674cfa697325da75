"""Periodic runs against a search that tries every period. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from shelfcheck.llm import periodic_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                length = k - start + period
                if k > start and length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def looped_text(rng, size):
    words = [rng.choice(["alpha", "beta", "é", "d.", str(rng.randrange(9))]) for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 3))
        for k in range(start + period, rng.randint(start, size)):
            words[k] = words[k - period]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("tile_words", [64, 8192])
def test_runs_equal_brute_force(spark, tile_words):
    rng = random.Random(3)
    texts = [looped_text(rng, rng.choice([5, 40, 300, 900])) for _ in range(60)]
    texts += [None, "", " \n", "word", "again " * 500, "a b " * 12, texts[0], texts[0], "no break " * 30]
    rows = [(k if k % 7 else None, t, "kept", "gone", "kept too") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, repeats string, others string").repartition(3)
    found = periodic_runs.repeated_runs(docs, tile_words=tile_words)
    assert set(found.columns) == set(docs.columns)
    got = sorted(
        (r["text"] or "-", str(r["doc_id"]), [tuple(x) for x in r["repeats"]["runs"]], r["repeats"]["text"], r["runs"], r["others"])
        for r in found.collect()
    )
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        expected.append((text or "-", str(doc_id), runs, without_repeats(words, runs), "kept", "kept too"))
    assert got == sorted(expected)


def test_empty_table_and_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "x y z")], "doc_id long, text string")
    assert periodic_runs.repeated_runs(docs.limit(0)).count() == 0
    long_text = " ".join(str(k % 30_000) for k in range(200_000))
    found = periodic_runs.repeated_runs(docs.withColumn("text", F.lit(long_text))).first()["repeats"]
    assert [tuple(r) for r in found["runs"]] == [(0, 200_000, 30_000)]
    assert len(found["text"].split()) == 30_000
