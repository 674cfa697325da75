"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits must agree on two of
``radius`` + 2 blocks of bits. Each choice of two blocks and their value is a
shard, so two such fingerprints meet in some shard. Every shard gets a
BK-tree, whose children are keyed by their distance to the parent; a search
follows only edges that can lead to fingerprints within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text
from shelfcheck.llm.components import connected_components
from shelfcheck.llm.storage import written

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in one tree; a larger shard is searched tree by tree.
TREE_SIZE = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; as a signed number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist(), strict=True)), np.uint64, n
    )
    count = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        count += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > n, bitorder="little").view(np.int64)[0])


class BKTree:
    """Numbers by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert a value; return its place in ``values``."""
        at, new = 0, len(self.values)
        while self.values:
            distance = (value ^ self.values[at]).bit_count()
            child = self.children[at].setdefault(distance, new)
            if child == new:
                break
            at = child
        self.values.append(value)
        self.children.append({})
        return new

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Places of the values within ``radius``."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield at
            todo += [c for d, c in self.children[at].items() if distance - radius <= d <= distance + radius]


def _spanning_links(fingerprints: list[int], ids: list[int], member: list[bool], radius: int) -> Iterator[tuple]:
    """Links within the radius that join the values as all such links would.

    Those that are no ``member`` are sought in the tree but not put into it.
    """
    tree, parent = BKTree(), list(range(len(ids)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    order = sorted(range(len(ids)), key=lambda k: not member[k])
    for k in order:
        for found in tree.near(fingerprints[k], radius):
            a, b = root(k), root(order[found])
            if a != b:
                parent[a] = b
                yield ids[k], ids[order[found]]
        if member[k]:
            tree.add(fingerprints[k])


def _link_shards(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by shard; a shard may span batches."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            shard = table["shard"].to_numpy()
            if not len(shard):
                continue
            last = int(np.searchsorted(shard, shard[-1]))
            yield from linked(table.slice(0, last))
            rest = table.slice(last)
        if rest is not None:
            yield from linked(rest)

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        shard = table["shard"].to_numpy()
        if not len(shard):
            return
        bits, ids, member = (table[c].to_pylist() for c in ("fingerprint", "id", "member"))
        edges = np.flatnonzero(np.diff(shard)) + 1
        links = []
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(shard)], strict=True):
            if b - a > 1:
                links += _spanning_links([x & 0xFFFFFFFFFFFFFFFF for x in bits[a:b]], ids[a:b], member[a:b], radius)
        if links:
            a, b = zip(*links, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return link


def _shard_keys(bits: Column, radius: int) -> Column:
    """One key for each two of ``radius`` + 2 blocks: their number and their bits."""
    blocks = radius + 2
    at = [64 * k // blocks for k in range(blocks + 1)]
    part = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(at, at[1:], strict=False)]
    return F.array(
        *[
            F.xxhash64(F.lit(k), part[i], part[j])
            for k, (i, j) in enumerate(combinations(range(blocks), 2))
        ]
    )


def near_links(nodes: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) between ids whose fingerprints are within ``radius`` bits.

    ``nodes``: distinct fingerprints with an id each. Not every such pair is
    returned, but all that are needed to connect what any of them connects.
    """
    keyed = nodes.select("id", "fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # A shard larger than a tree is cut into parts, and each two parts meet in a task of their own.
    parts = F.ceil(F.col("n") / tree_size).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    units = (
        keyed.join(shared, "key")
        .select("key", "id", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select(
            F.when((F.col("own") == 0) & (F.col("other") == 0), F.col("key"))
            .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
            .alias("shard"),
            "fingerprint",
            "id",
            (F.col("own") <= F.col("other")).alias("member"),
        )
    )
    return units.repartition("shard").sortWithinPartitions("shard").mapInArrow(_link_shards(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included. ``fingerprint`` is a signed 64-bit number, 0 for a text without
    words or a null one, which links like any other. ``text_key`` is a hash of
    the text, to tell rows with equal ids apart. Rows without an id link
    nothing and have no component. Ids are whole numbers.
    """
    compute = per_text(lambda: lambda x: fingerprint(x, shingle_words), "bigint")
    marked = written(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), compute(F.col(text)).alias("fingerprint")
        ),
        "fingerprints",
    )
    nodes = written(
        marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")), "nodes"
    )
    # One id may stand for several fingerprints if its rows have different texts.
    found = connected_components(near_links(nodes, radius))
    component = nodes.join(found, nodes["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(component, "fingerprint", "left").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates.

    Rows without an id stay. All columns stay as they are.
    """
    found = near_duplicates(docs, doc_id, text, **settings)
    first = (
        found.where("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.min("text_key").alias("text_key"))
    )
    # All columns travel as one, whatever their names.
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.struct("*").alias("row"))
    kept = rows.join(first, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"])
    return kept.select("row.*").union(docs.where(F.col(doc_id).isNull()))
