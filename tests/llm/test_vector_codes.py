"""Vector codes against a search of all entries in plain Python. All vectors are made up."""

import math
import random

from pyspark.sql import functions as F

from shelfcheck.llm.vector_codes import codes_as_text, compress

SCHEMA = "vec_id long, embedding array<float>, label int, error string, row string, id string"


def expected_codes(vectors, parts, entries, rounds, scale):
    """(code, error) of each vector and the final codebooks."""
    numbers = [[math.floor(scale * x) for x in v] for v in vectors]
    size = len(numbers[0]) // parts
    cut = [[v[k * size : (k + 1) * size] for k in range(parts)] for v in numbers]
    books = [[v[k] for v in cut[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[k], book)[1], []).append(v[k])
            books[k] = [
                [sum(column) // len(column) for column in zip(*groups[e], strict=True)] if e in groups else old
                for e, old in enumerate(book)
            ]
    found = [[nearest(v[k], books[k]) for k in range(parts)] for v in cut]
    return [([k for _, k in f], sum(d for d, _ in f)) for f in found], books


def test_codes_equal_brute_force(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(5)]
    vectors = [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(300)]
    vectors = [[float(F32(x)) for x in v] for v in vectors]
    vectors[7] = vectors[3]
    vectors += [[0.0] * 16, [1e4] + [0.0] * 15]
    rows = [(k, v, k % 3 or None, "replaced", "kept", "kept") for k, v in enumerate(vectors)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("-inf")] + [0.0] * 15, [0.5] * 8]
    rows += [(1000 + k, v, 1, None, None, None) for k, v in enumerate(odd)] + [(None, vectors[0], 1, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    coded, books = compress(table, parts=4, entries=6, rounds=3)
    codes, expected_books = expected_codes(vectors, 4, 6, 3, 4096)
    assert [b.tolist() for b in books] == expected_books
    found = {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()}
    assert found == dict(enumerate(codes))
    assert coded.columns == ["vec_id", "embedding", "label", "row", "id", "code", "error"]


def F32(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def test_nothing_to_compress(spark):
    table = spark.createDataFrame([(1, None, 1, "", "", ""), (2, [0.5] * 8, 1, "", "", "")], SCHEMA)
    coded, books = compress(table.where("vec_id = 1"))
    assert coded.count() == 0 and books == []
    coded, books = compress(table)
    assert coded.select(codes_as_text(F.col("code")), "error").collect() == [("00" * 8, 0)]
