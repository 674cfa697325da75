"""Compresses vectors to a few bytes: each part of a vector becomes the number of
the nearest entry in a small codebook that is learned from all vectors.

Vectors are turned into whole numbers first, so that results are exact and the
same on any cluster.

Comparing every part with every entry is most of the work. Parts fall into the
cells of a coarse grid. For each cell that occurs, the least and the greatest
distance from the cell's box to every entry tell which entries can be nearest to
some point in it: those whose least distance is not above another's greatest.
Each task remembers the answer for its cells and compares parts with those
entries only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.storage import written

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Cells remembered for one part; a task with more starts over, which costs time only.
MEMORY = 1 << 16


@dataclass
class Codebook:
    """The entries of one part, and which of them can be nearest in each grid cell."""

    entries: np.ndarray

    def __post_init__(self) -> None:
        spread = self.entries.max(axis=0) - self.entries.min(axis=0)
        # The width of a cell changes the work, never the result.
        self.width = max(1, int(spread.max(initial=0)) // 4)
        self.places: dict[bytes, int] = {}
        self.possible: list[np.ndarray] = []

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that no other one beats everywhere in its box."""
        low = cells[:, None, :] * self.width
        below, above = low - self.entries, self.entries - (low + (self.width - 1))
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1)[:, None]

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """Which entries (columns) each part (rows) must be compared with."""
        cells, of_part = np.unique(parts // self.width, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.places) + len(keys) > MEMORY:
            self.places, self.possible = {}, []
        new = [k for k, key in enumerate(keys) if key not in self.places]
        if new:
            self.places.update(zip((keys[k] for k in new), count(len(self.possible)), strict=False))
            self.possible.extend(self._undominated(cells[new]))
        chosen = [self.possible[self.places[key]] for key in keys]
        return np.array(chosen).reshape(len(keys), len(self.entries))[of_part.reshape(-1)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry, the lowest number on ties."""
        number = np.zeros(len(parts), np.int64)
        distance = np.full(len(parts), np.iinfo(np.int64).max)
        if len(parts):
            candidates = self.candidates(parts)
            for k, entry in enumerate(self.entries):
                rows = np.flatnonzero(candidates[:, k])
                found = ((parts[rows] - entry) ** 2).sum(axis=1)
                better = found < distance[rows]
                number[rows[better]], distance[rows[better]] = k, found[better]
        return number, distance


def _whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows of floor(scale * x)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * scale).astype(np.int64).reshape(len(vectors), -1)


def _cuts(dimensions: int, parts: int) -> list[slice]:
    ends = [dimensions * k // parts for k in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:], strict=False)]


def _sums(books: list[np.ndarray], cuts: list[slice], scale: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a task's parts add up to, by entry."""
        codebooks = [Codebook(b) for b in books]
        sums = [np.zeros_like(b) for b in books]
        sizes = [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            rows = _whole_numbers(batch["vector"], scale)
            for book, cut, total, size in zip(codebooks, cuts, sums, sizes, strict=True):
                number, _ = book.nearest(rows[:, cut])
                np.add.at(total, number, rows[:, cut])
                size += np.bincount(number, minlength=len(size))
        for k, (total, size) in enumerate(zip(sums, sizes, strict=True)):
            entry, at = (x.reshape(-1) for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.full(len(at), k), entry, at, total.reshape(-1), size[entry])],
                ["part", "entry", "at", "total", "n"],
            )

    return add


def learn(vectors: DataFrame, first: list[list[float]], parts: int, rounds: int, scale: int) -> list[np.ndarray]:
    """Codebooks that start as the vectors ``first`` and move to the mean of their parts in each round."""
    start = _whole_numbers(pa.array(first, pa.list_(pa.float64())), scale)
    cuts = _cuts(start.shape[1], parts)
    books = [start[:, cut].copy() for cut in cuts]
    for _ in range(rounds):
        sums = vectors.mapInArrow(_sums(books, cuts, scale), "part long, entry long, at long, total long, n long")
        # One row for each number in the codebooks, however many vectors there are.
        means = sums.groupBy("part", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
        for part, entry, at, total, n in means.collect():
            if n:
                books[part][entry, at] = int(total) // n
    return books


def _encoder(books: list[np.ndarray], scale: int):
    cuts = _cuts(sum(b.shape[1] for b in books), len(books))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codebooks = [Codebook(b) for b in books]
        for vectors in batches:
            rows = _whole_numbers(vectors, scale)
            numbers, errors = zip(*(b.nearest(rows[:, cut]) for b, cut in zip(codebooks, cuts, strict=True)), strict=True)
            code = pa.array(list(np.stack(numbers, axis=1).astype(np.int32)), pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([code, pa.array(np.sum(errors, axis=0))], ["code", "error"])

    return F.arrow_udf(encode, "code array<int>, error long").asNondeterministic()


def compress(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, list[np.ndarray]]:
    """``rows`` with ``code`` (entry number of each part) and ``error`` (squared distance), and the codebooks.

    Components become floor(scale * x). Vectors are cut into ``parts`` parts, as
    equal as they can be; each part's codebook starts with the vectors of the
    ``entries`` smallest ids. Rows without an id or a vector, with null or
    non-finite components, or with another length than the first vector are left
    out. Repeated rows count as often as they occur; without usable rows there
    are no codebooks. Columns named ``code`` or ``error`` are replaced. Whole
    numbers up to about 2**28 are exact.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    names = [c for c in rows.columns if c not in ("code", "error")]
    others = F.struct(F.lit(0), *names).alias("row")
    kept = written(
        rows.where(F.col(vec_id).isNotNull() & usable).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), others),
        "vectors",
    )
    lowest = [r["vector"] for r in kept.orderBy("id", "vector").select("vector").limit(entries).collect()]
    if not lowest:
        return kept.select(
            *(F.col("row")[c].alias(c) for c in names),
            F.lit(None).cast("array<int>").alias("code"),
            F.lit(None).cast("long").alias("error"),
        ), []
    kept = kept.where(F.size("vector") == len(lowest[0]))
    books = learn(kept.select("vector"), [v for v in lowest if len(v) == len(lowest[0])], parts, rounds, scale)
    coded = kept.select("row", _encoder(books, scale)(F.col("vector")).alias("coded"))
    return coded.select(*(F.col("row")[c].alias(c) for c in names), "coded.code", "coded.error"), books


def codes_as_text(code: Column) -> Column:
    """Entry numbers as two hexadecimal digits each."""
    return F.array_join(F.transform(code, lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
