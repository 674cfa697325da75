"""Finds passages of benchmark items in documents.

A Wu-Manber search over words: the windows of all items are sought together.
A table over two-word blocks tells how far the search may jump, so most words
are never looked at; where it says that a window may end, the windows in that
block's bucket are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text
from shelfcheck.llm.storage import written

WINDOW = 13
#: Bytes of item text searched for in one pass over the documents; its tables take over a hundred times as much.
BLOCK_BYTES = 4 << 20
RESULT = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>"

#: Digits, letters and all bytes of other characters make up words; A-Z are lower-cased.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII digits and letters and of any other characters from U+0080 on."""
    return (text or "").encode().translate(_FOLD).split()


class WindowSearch:
    """Shift table and buckets for windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.windows = length, windows
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.jump), length - end)
            self.buckets[window[-self.block :]][window] = items

    def find(self, text: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """End and items of each window in ``text``."""
        shift, jump, block, length = self.shift.get, self.jump, self.block, self.length
        at, n = length, len(text)
        while at <= n:
            key = tuple(text[at - block : at])
            step = shift(key, jump)
            if step:
                at += step
                continue
            items = self.buckets[key].get(tuple(text[at - length : at]))
            if items is not None:
                yield at, items
            at += 1


def searches(items: Iterable[tuple[Any, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One search for each window length. An item with fewer words than
    ``window`` is a single shorter window; one without words has none."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            by_length[length][tuple(found[start : start + length])] |= set() if item is None else {str(item)}
    return [WindowSearch(dict(w), length) for length, w in sorted(by_length.items())]


def search_text(tables: list[WindowSearch], text: str | None) -> dict:
    """Word count, merged word ranges inside windows, and the items they are from."""
    found = words(text)
    ranges, items = [], set()
    for table in tables:
        for end, of in table.find(found):
            ranges.append((end - table.length, end))
            items |= of
    hits: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if hits and start <= hits[-1]["end"]:
            hits[-1]["end"] = max(end, hits[-1]["end"])
        else:
            hits.append({"start": start, "end": end})
    return {"n_words": len(found), "hits": hits, "items": sorted(items)}


def mark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "benchmark_hits",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``output``: struct(n_words, hits, items) for each row's whole text.

    ``hits`` are the word ranges (end exclusive) inside any window of
    ``window`` consecutive words of an item, ``items`` the ids of those items
    as sorted strings. The benchmark is searched for in blocks of bounded
    size, so it may be of any length; the usual one needs one pass. Null texts
    have no words; items with a null id are found but not listed. A column
    already named ``output`` is replaced.
    """
    spark = docs.sparkSession
    patterns = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = patterns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    marked = docs
    for k in range(blocks):
        part = patterns.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        tables = spark.sparkContext.broadcast(searches(part, window))
        found = per_text(_searching(tables), RESULT)(F.col(text))
        if k == 0:
            marked = docs.withColumn(output, found)
        else:
            both = F.struct(F.col(output).alias("before"), found.alias("more"))
            marked = written(marked.withColumn(output, both), "benchmark-hits")
            marked = marked.withColumn(output, _union(F.col(output)["before"], F.col(output)["more"]))
    return marked


def _searching(tables) -> Callable[[], Callable[[str | None], dict]]:
    return lambda: partial(search_text, tables.value)


def _union(one: Column, more: Column) -> Column:
    return F.struct(
        one["n_words"].alias("n_words"),
        F.concat(one["hits"], more["hits"]).alias("hits"),
        F.array_sort(F.array_union(one["items"], more["items"])).alias("items"),
    )


def hit_words(hits: Column) -> Column:
    """Number of words in at least one of the ranges in ``hits``."""
    ordered = F.array_sort(hits)
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        ordered,
        start,
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], hit["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )


def contaminated(n_words: Column, n_hit: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` is part of a benchmark passage."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
