"""Packs documents into training sequences of equal length.

Documents are cut into full windows and a rest. Only the histogram of piece
lengths decides what goes together: all combinations of up to three lengths
that fill a window are enumerated, non-negative least squares finds how often
to repeat each so that the histogram is used up, the repeats are rounded, and
what remains is packed greedily. Every piece then finds its place from its
rank among the pieces of its length, so no data passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.storage import written
from shelfcheck.llm.tokens import WIDTH, Encoder

LENGTH = 2048
END_OF_DOCUMENT = 1
ITERATIONS = 100


def combinations_of(length: int) -> np.ndarray:
    """Rows of three lengths, largest first and zeros last, whose sum is ``length``."""
    first = np.arange(length, 0, -1, dtype=np.int32)
    second = np.arange(0, length, dtype=np.int32)
    a, b = (x.ravel() for x in np.meshgrid(first, second, indexing="ij"))
    c = length - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeats(histogram: np.ndarray, combinations: np.ndarray, iterations: int = ITERATIONS) -> np.ndarray:
    """How often to use each combination, at least 0: minimises the squared
    distance between the lengths used and ``histogram`` by accelerated
    projected gradients."""
    n = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, x, n) for column in combinations.T)
        total[0] = 0  # length 0 stands for no piece
        return total

    # Each column's weight is that of its rarest length; the step is bounded by
    # the largest eigenvalue, found by power iteration.
    v = np.ones(len(combinations))
    for _ in range(12):
        gradient = used(v)[combinations].sum(axis=1)
        v = gradient / np.linalg.norm(gradient)
    step = 0.9 / np.linalg.norm(used(v)) ** 2
    x = y = np.zeros(len(combinations))
    t = 1.0
    for _ in range(iterations):
        off = used(y) - histogram
        off[0] = 0
        new = np.maximum(0, y - step * off[combinations].sum(axis=1))
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y = new + (before - 1) / t * (new - x)
        x = new
    return x


@dataclass(frozen=True)
class Plan:
    """Where pieces go. For pieces of each length, in order of rank: ``until``,
    the first rank beyond an entry; ``first``, its first sequence; ``per``, how
    many such pieces each sequence takes; ``offset``, where they start."""

    of_length: np.ndarray
    until: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    per: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        span = np.int64(self.until.max(initial=0) + 1)
        at = np.searchsorted(self.of_length * span + self.until, length * span + rank, side="right")
        inside = rank - self.begin[at]
        return self.first[at] + inside // self.per[at], self.offset[at] + inside % self.per[at] * length


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Combine the pieces counted in ``histogram`` (by length, up to the
    sequence's) into sequences; the work depends on the length alone."""
    length = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    groups: list[tuple[list[int], int]] = []

    def take(lengths: list[int], times: int) -> None:
        sizes, counts = np.unique(lengths, return_counts=True)
        times = min(times, int((left[sizes] // counts).min()))
        if times > 0:
            left[sizes] -= times * counts
            groups.append((lengths, times))

    take([length], int(left[length]))
    combinations = combinations_of(length)
    wanted = repeats(left.astype(float), combinations)
    # Rounding the running total keeps the sum, however small each part is.
    rounded = np.diff(np.floor(np.cumsum(wanted) + 0.5), prepend=0).astype(np.int64)
    for k in np.flatnonzero(rounded):
        take([x for x in combinations[k].tolist() if x], int(rounded[k]))
    while left.any():
        there = np.flatnonzero(left)
        lengths, room = [int(there[-1])], length - int(there[-1])
        taken = {lengths[0]: 1}
        at = len(there) - 1
        while room >= there[0]:
            at = min(at, int(np.searchsorted(there, room, side="right")) - 1)
            while at >= 0 and taken.get(int(there[at]), 0) >= left[there[at]]:
                at -= 1
            if at < 0:
                break
            size = int(there[at])
            lengths.append(size)
            taken[size] = taken.get(size, 0) + 1
            room -= size
        take(lengths, int(left.max()))
    return _numbered(groups, length)


def _numbered(groups: list[tuple[list[int], int]], length: int) -> Plan:
    entries, next_sequence, ranks = [], 0, np.zeros(length + 1, np.int64)
    for lengths, times in groups:
        offset = 0
        for size in sorted(set(lengths), reverse=True):
            per = lengths.count(size)
            entries.append((size, ranks[size] + per * times, ranks[size], next_sequence, per, offset))
            ranks[size] += per * times
            offset += per * size
        next_sequence += times
    columns = np.array(sorted(entries), np.int64).reshape(-1, 6).T
    return Plan(*columns)


def _cut(encoder: Callable[[], Encoder], length: int, end: int, keep_ids: bool):
    """Makes pieces of documents, numbered by length within their task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        part = TaskContext.get().partitionId()
        ranks = np.zeros(length + 1, np.int64)
        closing = end.to_bytes(WIDTH, "little")
        for batch in batches:
            place, starts, sizes, sums, totals, kept = [], [], [], [], [], []
            for k, text in enumerate(batch["text"]):
                ids = encode(text.as_py() or "") + closing
                for start in range(0, len(ids), length * WIDTH):
                    piece = ids[start : start + length * WIDTH]
                    place.append(k)
                    starts.append(start // WIDTH)
                    sizes.append(len(piece) // WIDTH)
                    sums.append(crc32(piece))
                    totals.append(len(ids) // WIDTH)
                    if keep_ids:
                        kept.append(np.frombuffer(piece, "<u4"))
            rank = []
            for size in sizes:
                rank.append(ranks[size])
                ranks[size] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(place, pa.int64())),
                    *(pa.array(x, pa.int64()) for x in (starts, sizes, sums, totals)),
                    pa.array([part] * len(sizes), pa.int32()),
                    pa.array(rank, pa.int64()),
                    *([pa.array(kept, pa.list_(pa.int32()))] if keep_ids else []),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank", *(["ids"] if keep_ids else [])],
            )

    return cut


def pack(
    docs: DataFrame,
    encoder: Callable[[], Encoder],
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    end: int = END_OF_DOCUMENT,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    Each document is its ids and then the id ``end``; a null or empty text is
    that id alone. Returns a row per piece: doc_id, start (ids of the document
    before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id, and offset in the sequence, which pieces fill
    without gaps from 0. ``keep_ids`` adds the piece's ids. Repeated rows are
    packed as often as they occur; other columns are left out.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    declared = (
        f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, "
        "doc_tokens long, part int, rank long" + ", ids array<int>" * keep_ids
    )
    pieces = written(chosen.mapInArrow(_cut(encoder, length, end, keep_ids), declared), "pieces")
    # A piece's rank in its task, after the pieces of that length in earlier tasks.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = np.zeros(length + 1, np.int64)
    for size, n in pieces.groupBy("length").count().collect():
        histogram[size] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(histogram))
    ranked = pieces.join(earlier, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    result = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            columns = [*(batch[c] for c in result), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*result, "sequence_id", "offset"])

    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in result)
    return ranked.select(*result, "rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")
