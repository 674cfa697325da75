"""Nearest neighbours by inner product, with a forest of random-projection trees.

Vectors get one more component that makes them equally long, so that a large
inner product means a small angle. Each tree halves them again and again by a
random direction. A query opens leaves of all trees through one shared
priority queue, most promising first, until it has seen a set share of the
rows; those candidates are then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.storage import written

TREES = 8
DEPTH = 4
#: Vectors the trees are fitted on, at most about this many.
SAMPLE = 20_000
#: Rows a query opens, over all trees, as a share of the table. Directions in
#: dozens of dimensions say little about each other, so it has to be large.
SHARE = 1.6
#: Vectors of a leaf that one task compares at a time.
BLOCK = 8_192
#: Queries that one task compares with them, about.
QUERIES = 65_536
SEED = 7


@dataclass(frozen=True)
class Forest:
    """Trees in heap order: node k has the children 2k+1 and 2k+2."""

    normals: np.ndarray  # tree, node, component
    middles: np.ndarray  # tree, node
    longest: float

    @property
    def depth(self) -> int:
        return (self.middles.shape[1] + 1).bit_length() - 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.stack([self._descend(t, np.c_[vectors, rest]) for t in range(len(self.normals))], axis=1)

    def _descend(self, tree: int, vectors: np.ndarray) -> np.ndarray:
        side = vectors @ self.normals[tree].T > self.middles[tree]
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + side[np.arange(len(vectors)), node]
        return node - self.middles.shape[1]

    def open(self, query: np.ndarray, sizes: np.ndarray, rows: float) -> list[tuple[int, int]]:
        """(tree, leaf) pairs, most promising first, that hold ``rows`` rows together.

        ``sizes``: rows by tree and leaf. A node is as promising as the
        smallest margin by which the query lies on the node's side.
        """
        inner = self.middles.shape[1]
        # Like the vectors, the query is stretched to the common length; its extra component is 0.
        scale = self.longest / max(np.linalg.norm(query), 1e-300)
        margins = (self.normals[:, :, :-1] @ query * scale - self.middles).tolist()
        queue = [(-np.inf, t, 0) for t in range(len(margins))]
        found, seen = [], 0
        while queue and seen < rows:
            worst, t, node = heapq.heappop(queue)
            if node >= inner:
                size = int(sizes[t, node - inner])
                if size:
                    found.append((t, node - inner))
                    seen += size
                continue
            margin = margins[t][node]
            heapq.heappush(queue, (max(worst, margin), t, 2 * node + 1))
            heapq.heappush(queue, (max(worst, -margin), t, 2 * node + 2))
        return found


def fit(sample: np.ndarray, longest: float, trees: int = TREES, depth: int = DEPTH, seed: int = SEED) -> Forest:
    """Random directions, each split at the median of the sample's vectors there."""
    random = np.random.default_rng(seed)
    rest = np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))
    data = np.c_[sample, rest]
    inner = (1 << depth) - 1
    normals = random.standard_normal((trees, inner, data.shape[1]))
    normals /= np.linalg.norm(normals, axis=2, keepdims=True)
    middles = np.zeros((trees, inner))
    for t in range(trees):
        members = {0: np.arange(len(data))}
        for node in range(inner):
            own = members.pop(node)
            along = data[own] @ normals[t, node]
            middles[t, node] = np.median(along) if len(own) else 0.0
            right = along > middles[t, node]
            members |= {2 * node + 1: own[~right], 2 * node + 2: own[right]}
    return Forest(normals, middles, longest)


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only and isn't all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    trees: int = TREES,
    depth: int = DEPTH,
    share: float = SHARE,
    sample: int = SAMPLE,
    queries_at_once: int = QUERIES,
) -> DataFrame:
    """The ``k`` vectors found nearest to each query: query_id, rank, vec_id, score.

    Queries are the rows where ``is_query`` holds; candidates are all rows but
    those with the query's id. ``score`` is the inner product in double
    precision; equal ones rank by smaller id. Null, zero and non-finite
    vectors take no part, nor do rows without an id or vectors of another
    length than the commonest. Repeated rows count once. Ids are whole numbers.
    """
    spark = vectors.sparkSession
    chosen = vectors.select(
        F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    facts = chosen.agg(
        F.count("*").alias("n"),
        F.count_if("is_query").alias("queries"),
        F.mode(F.size("vector"), True).alias("width"),
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).alias("longest"),
    ).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not facts["n"]:
        return spark.createDataFrame([], result)
    chosen = chosen.where(F.size("vector") == facts["width"])
    # A hash modulo a prime, as a fraction, stands for a random number that is the same on every run.
    part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= sample / facts["n"] * 1_000_003)
    fitted_on = part.select("vector").limit(2 * sample).toArrow()["vector"].combine_chunks()
    known = matrix(fitted_on) if len(fitted_on) else np.zeros((0, facts["width"]))
    forest = spark.sparkContext.broadcast(fit(known, facts["longest"], trees, depth))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = forest.value.leaves(matrix(batch["vector"]))
                yield batch.append_column("leaves", pa.array(leaves.astype(np.int32).tolist(), pa.list_(pa.int32())))

    kind = chosen.schema["vector"].dataType.simpleString()
    indexed = written(chosen.mapInArrow(index, f"id long, vector {kind}, is_query boolean, leaves array<int>"), "forest")
    members = indexed.select("id", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    sizes = np.zeros((trees, 1 << depth), np.int64)
    for tree, leaf, n in members.groupBy("tree", "leaf").count().collect():
        sizes[tree, leaf] = n
    blocks = -(-sizes // BLOCK)
    # Each tree holds every row once, so this many rows have k different ones beside the query.
    rows = max(share * facts["n"], trees * k + 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, groups = [], []
            for q, query in enumerate(matrix(batch["vector"]) if len(batch) else []):
                for tree, leaf in forest.value.open(query, sizes, rows):
                    for block in range(int(blocks[tree, leaf])):
                        at.append(q)
                        groups.append((tree << depth | leaf) << 32 | block)
            where = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(where), batch["vector"].take(where), pa.array(groups, pa.int64())],
                ["id", "vector", "group"],
            )

    queries = indexed.where("is_query").select("id", "vector").mapInArrow(search, f"id long, vector {kind}, group long")
    # A leaf that many equal vectors share is compared in blocks, each in a task of its own.
    blocks_of = F.element_at(F.lit(blocks.ravel().tolist()), F.col("tree") * (1 << depth) + F.col("leaf") + 1)
    block = F.pmod(F.xxhash64("id"), F.greatest(blocks_of, F.lit(1)))
    group = F.shiftleft((F.col("tree") * (1 << depth) + F.col("leaf")).cast("long"), 32) + block
    # So are the queries that open a leaf; each part of them meets the leaf's vectors in its own tasks.
    parts = max(1, -(-facts["queries"] // queries_at_once))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    members = members.select("id", "vector", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("part"))
    best = (
        queries.groupBy("group", "part")
        .cogroup(members.groupBy("group", "part"))
        .applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    )
    # Trees may find the same vector, with the same score.
    ranked = best.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("found")
    )
    return ranked.select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")
    )


def _compare(k: int):
    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        """The ``k`` best members for each query of a leaf."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(members):
            ids, data = members["id"].to_numpy(), matrix(members["vector"].combine_chunks())
            own = queries["id"].to_numpy()
            wanted = matrix(queries["vector"].combine_chunks())
            for start in range(0, len(own), 256):
                rough = wanted[start : start + 256] @ data.T
                rough[own[start : start + 256, None] == ids] = -np.inf
                n = min(k, len(ids))
                least = np.partition(rough, len(ids) - n, axis=1)[:, len(ids) - n]
                for q, (row, low) in enumerate(zip(rough, least, strict=True), start):
                    # Matrix products may round equal vectors differently; sums of rows don't.
                    margin = 1e-9 * (1 + abs(low)) if np.isfinite(low) else 0.0
                    close = np.flatnonzero((row >= low - margin) & (row > -np.inf))
                    score = (data[close] * wanted[q]).sum(axis=1)
                    best = np.lexsort((ids[close], -score))[:k]
                    found.append((np.full(len(best), own[q]), ids[close][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0)] * 3
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(x, kind) for (name, kind), x in zip(kinds.items(), columns, strict=True)})

    return compare
