"""Finds stretches of a text that repeat themselves: the same few words over and over.

A run is a stretch of words with smallest period p (words p apart are equal)
that no neighbouring word extends. Long documents are cut into overlapping
tiles, whose length grows with the periods sought in them: a short period shows
in any small part of its run, a long one needs more words. Tiles are solved
independently, wherever Spark puts them. What they find of one run is then
joined by document and period.

Within a tile, periods are sought by octave, P to 2P - 1. Every run holds one of
the boundaries 0, P, 2P, ... with P equal words p further on. Hashes of P words
show at which boundaries and periods that is so; there, the boundary's Z-values
(how far the text agrees with itself p words on, to either side) give the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text
from shelfcheck.llm.storage import written

MIN_WORDS = 24
MIN_REPEATS = 3
#: Words in the smallest tiles; each further size is ``GROWTH`` times as long.
TILE_WORDS = 8192
GROWTH = 8
#: A tile is this many times as long as the first period of its last octave.
TILE_PERIODS = 16
#: Periods below this are sought by comparing all words.
SHORT = 8
RUN = "struct<start: long, length: long, period: long>"


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8, parted by blanks, tabs and line breaks of ASCII."""
    return (text or "").encode().split()


def _numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    seen: dict[bytes, int] = {}
    return np.fromiter(map(seen.setdefault, words, range(len(words))), np.int64, len(words))


def _agreement(s: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``period`` further on."""
    last = len(s) - period
    end, step = at, 64
    while end < last:
        stop = min(end + step, last)
        differ = s[end:stop] != s[end + period : stop + period]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = stop, step * 2
    start, step = at, 64
    while start > 0:
        stop = max(start - step, 0)
        differ = s[stop:start] != s[stop + period : start + period]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = stop, step * 2
    return start, end


def find_runs(s: np.ndarray, open_start: bool = False, open_end: bool = False) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``s``.

    With an open start or end, ``s`` continues there, and shorter pieces of runs
    that touch it are returned as well.
    """
    n = len(s)
    found: list[tuple[int, int, int]] = []
    # A known run at each place, to pass over multiples of its period.
    until, period_at = np.zeros(n, np.int64), np.ones(n, np.int64)

    def add(start: int, end: int, period: int) -> None:
        length = end - start
        if length >= MIN_REPEATS * period:
            inside = slice(start, end)
            longer = until[inside] < end
            period_at[inside][longer] = period
            until[inside][longer] = end
        elif not (open_start and start == 0) and not (open_end and end == n):
            return
        if length >= max(MIN_WORDS, MIN_REPEATS * period) or (open_start and start == 0) or (open_end and end == n):
            found.append((start, length, period))

    for period in range(1, min(SHORT, n)):
        equal = np.flatnonzero(s[period:] != s[:-period])
        edges = np.concatenate(([-1], equal, [n - period]))
        # Stretches of at least 2 * SHORT words, so that no long period is a multiple of an unknown one.
        for k in np.flatnonzero(np.diff(edges) - 1 >= 2 * SHORT - period):
            start, end = int(edges[k]) + 1, int(edges[k + 1]) + period
            if not (until[start] >= end and period % period_at[start] == 0):
                add(start, end, period)

    hashes, factor, octave = (s + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93, 1
    hashes ^= hashes >> np.uint64(29)
    while 2 * octave < n:
        if octave >= SHORT:
            rows = -(-len(hashes) // octave)
            grid = np.zeros(rows * octave, np.uint64)
            grid[: len(hashes)] = hashes
            grid = grid.reshape(rows, octave)
            boundary, more = np.nonzero(grid[1:] == grid[:-1, :1])
            if len(boundary):
                at, period = boundary * octave, more + octave
                known = (until[at] >= at + period + octave) & (period % period_at[at] == 0)
                done: dict[int, int] = {}
                for a, p in zip(at[~known].tolist(), period[~known].tolist(), strict=True):
                    if a < done.get(p, 0) or (until[a] >= a + p + octave and p % period_at[a] == 0):
                        continue
                    start, end = _agreement(s, a, p)
                    if end - start >= octave:
                        done[p] = end
                        add(start, end + p, p)
        hashes = hashes[:-octave] * np.uint64(factor) + hashes[octave:]
        factor, octave = factor * factor % (1 << 64), octave * 2
    return found


def _tiles(n: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, first period, last period) of the tiles of ``n`` words."""
    size, first = tile_words, 1
    while True:
        # Octaves up to size / TILE_PERIODS, and all that is left once a tile holds the document.
        last = n if size >= n else 2 * (size // TILE_PERIODS) - 1
        step = size - size // 4
        for start in range(0, max(1, n - size // 4), step):
            yield start, min(start + size, n), first, last
        if size >= n:
            return
        size, first = size * GROWTH, last + 1


def _cut(tile_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tiles one by one, so that a long text needs memory for one copy of itself."""
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                words = split_words(text.as_py())
                for start, end, first, last in _tiles(len(words), tile_words):
                    values = [[row], [len(words)], [start], [first], [last], [b" ".join(words[start:end]).decode()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(values, [*repeat(pa.int64(), 5), pa.string()], strict=True)],
                        ["row", "n", "start", "first", "last", "text"],
                    )

    return cut


def _solve(tile: dict) -> list[dict]:
    s = _numbers(split_words(tile["text"]))
    at = tile["start"]
    return [
        {"start": at + start, "length": length, "period": period}
        for start, length, period in find_runs(s, at > 0, at + len(s) < tile["n"])
        if tile["first"] <= period <= tile["last"]
    ]


def _stitch(pieces: DataFrame) -> DataFrame:
    """Whole runs of each document: (row, runs).

    Two pieces of one period belong together if they share that many words.
    """
    of_period = Window.partitionBy("row", "period").orderBy("start", "end")
    before = of_period.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") > F.max("end").over(before) - F.col("period"), F.lit(True))
    joined = (
        pieces.withColumn("end", F.expr("start + length"))
        .withColumn("new", apart.cast("int"))
        .withColumn("run", F.sum("new").over(of_period))
        .groupBy("row", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.expr(f"end - start >= greatest({MIN_WORDS}, {MIN_REPEATS} * period)"))
    )
    # A run also has the multiples of its period.
    smallest = joined.groupBy("row", "start", "end").agg(F.min("period").alias("period"))
    return smallest.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", F.expr("end - start").alias("length"), "period"))).alias("runs")
    )


def _in_order(runs: list[tuple[int, int, int]]) -> list[dict]:
    return [{"start": a, "length": n, "period": p} for a, n, p in sorted(runs, key=lambda r: (r[0], r[2]))]


def collapsed_words(words: list[bytes], runs: list[dict]) -> str:
    """The words without the repeats of any run, joined by single blanks."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _whole(text: str | None) -> dict:
    words = split_words(text)
    runs = _in_order(find_runs(_numbers(words)))
    return {"runs": runs, "text": collapsed_words(words, runs)}


def _given(row: dict) -> dict:
    runs = sorted(row["runs"] or [], key=lambda r: (r["start"], r["period"]))
    return {"runs": runs, "text": collapsed_words(split_words(row["text"]), runs)}


def repeated_runs(docs: DataFrame, text: str | Column = "text", output: str = "repeats", tile_words: int = TILE_WORDS) -> DataFrame:
    """Add the runs of every text as a struct ``output``.

    ``output.runs`` lists start (word number from 0), length and period of all
    runs of at least 24 words and three periods, by start and period;
    ``output.text`` is the text without their repeats, its words joined by
    single blanks. A null or empty text has no runs and becomes an empty text.
    Repeated rows are each judged on their own, all columns stay, and a column
    named ``output`` is replaced.
    """
    column = F.col(text) if isinstance(text, str) else text
    others = F.struct(F.lit(0), *(c for c in docs.columns if c != output)).alias("others")
    rows = docs.select(others, column.alias("text"))
    # At most half of a text's characters are words.
    long = F.coalesce(F.char_length("text") > 2 * tile_words, F.lit(False))
    result = f"runs array<{RUN}>, text string"
    short = rows.where(~long).select("others", per_text(lambda: _whole, result)(F.col("text")).alias("found"))

    kept = written(rows.where(long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    tiles = kept.select("row", "text").mapInArrow(
        _cut(tile_words), "row long, n long, start long, first long, last long, text string"
    )
    # A document's tiles go to different tasks.
    solved = tiles.repartition("row", "start", "first").select(
        "row", per_text(lambda: _solve, f"array<{RUN}>")(F.struct("n", "start", "first", "last", "text")).alias("pieces")
    )
    runs = _stitch(solved.select("row", F.inline("pieces")))
    judge = per_text(lambda: _given, result)
    tiled = kept.join(runs, "row", "left").select("others", judge(F.struct("text", "runs")).alias("found"))
    return short.unionByName(tiled).select(
        *(F.col("others")[c].alias(c) for c in docs.columns if c != output), F.col("found").alias(output)
    )
