"""Deals rows into shards of nearly equal size whose rows resemble each other.

A k-d tree over the rows' metadata: all rows are one node at first. Each node
with more than one shard to fill is cut at a weighted median of its widest
dimension, so that both parts get their share of the bytes. A reader who wants
one language or source then opens few shards.

The medians are exact and found without sorting: the bytes of each node are
added up by the leading bits of the dimension's value, the sum that holds the
median is looked up, and the next bits are tried within it. Only sums are
shuffled. DataFrame operations only.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.llm.storage import written

#: A place in the order of a dimension: its value in 24 bits, then 24 bits that part equal values.
VALUE_BITS = 24
TIE_BITS = 24
#: Bits looked at in one pass.
DIGIT = 16
#: Rows numbered by one task.
CHUNK_ROWS = 100_000


def _number(column: str, kind: T.DataType, prefix: int = 0) -> Column:
    """A value as a number in the same order; texts by six bytes after ``prefix``. Unusable ones are null."""
    if isinstance(kind, T.StringType):
        part = F.hex(F.substring(F.encode(column, "UTF-8"), prefix + 1, 6))
        return F.conv(F.rpad(part, 12, "0"), 16, 10).cast("double")
    value = F.col(column)
    if isinstance(kind, T.DateType):
        value = F.unix_date(value)
    elif isinstance(kind, T.TimestampNTZType):
        value = value.cast("timestamp")
    value = value.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _ranges(rows: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension as a whole number of ``VALUE_BITS`` bits, 0 for nulls."""
    kinds = [rows.schema[d].dataType for d in dimensions]
    texts = [isinstance(k, T.StringType) for k in kinds]
    ends = rows.agg(
        F.lit(0),
        *(f(F.col(d) if t else _number(d, k)) for d, k, t in zip(dimensions, kinds, texts, strict=True) for f in (F.min, F.max)),
    ).first()[1:]
    places = []
    for k, (name, kind) in enumerate(zip(dimensions, kinds, strict=True)):
        low, high = ends[2 * k], ends[2 * k + 1]
        if low is None:
            places.append(F.lit(0).cast("long"))
            continue
        prefix = 0
        if texts[k]:
            # What the first and the last text share, all share.
            low, high = low.encode(), high.encode()
            prefix = len(os.path.commonprefix([low, high]))
            low, high = (float(int(x[prefix : prefix + 6].ljust(6, b"\0").hex(), 16)) for x in (low, high))
        span = high / 2 - low / 2
        share = (_number(name, kind, prefix) / 2 - low / 2) / (span or 1.0)
        places.append(F.coalesce(F.floor(share * ((1 << VALUE_BITS) - 2)).cast("long") + 1, F.lit(0).cast("long")))
    return places


def _medians(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Where to cut each node: first, left (shards of the lower part), dimension and cut.

    ``nodes``: first, shards, dimension and bytes. Rows at ``cut`` or beyond belong to the upper part.
    """
    state = nodes.select(
        "first",
        "dimension",
        F.expr("shards div 2").alias("left"),
        F.expr("bytes * (shards div 2) / shards").alias("wanted"),
        F.lit(0).cast("long").alias("prefix"),
        F.lit(0).cast("decimal(38,0)").alias("below"),
    )
    order = Window.partitionBy("first").orderBy("digit")
    for bits in range(VALUE_BITS + TIE_BITS - DIGIT, -1, -DIGIT):
        place = F.get("places", F.col("dimension"))
        sums = (
            # A row for each node, and there are no more nodes than shards.
            rows.join(F.broadcast(state), "first")
            .where(F.shiftright(place, bits + DIGIT) == F.col("prefix"))
            .groupBy("first", F.shiftright(place, bits).alias("digit"))
            .agg(F.sum("size").alias("bytes"))
        )
        ends = F.struct("digit", F.sum("bytes").over(order).alias("until"), "bytes")
        crossing = (
            sums.select("first", ends.alias("at"), (F.lead("digit").over(order).isNull()).alias("last"))
            .join(F.broadcast(state), "first")
            .where("at.until + below >= wanted OR last")
            .groupBy("first", "dimension", "left", "wanted", "below")
            .agg(F.min("at").alias("at"))
        )
        state = written(
            crossing.select(
                "first",
                "dimension",
                "left",
                "wanted",
                F.col("at.digit").alias("prefix"),
                F.expr("below + at.until - at.bytes").cast("decimal(38,0)").alias("below"),
                F.col("at.bytes").alias("inside"),
            ),
            "medians",
        ).drop(*(["inside"] if bits else []))
    # The row at the median goes to the side that it leaves nearer to its share.
    lower = F.expr("below + inside - wanted <= wanted - below")
    return state.select("first", "left", "dimension", (F.col("prefix") + lower.cast("long")).alias("cut"))


def shard_rows(
    rows: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows``.

    Give the number of shards, or the bytes that each should hold. ``size`` is a
    row's bytes, a whole number above 0. ``dimensions`` names columns of numbers,
    dates or texts; nulls and numbers that aren't finite count as the lowest
    value. Equal and repeated rows may be parted wherever a shard is full. Shards
    differ by about one row's size; with fewer rows than shards, some stay empty.
    Columns named ``shard`` or ``slot`` are replaced. ``rows`` are stored once, so
    select only what is needed.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    places = _ranges(rows, dimensions)
    tie = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    table = written(
        rows.select(
            F.struct(F.lit(0), *names).alias("row"),
            size.cast("long").alias("size"),
            F.monotonically_increasing_id().alias("number"),
            F.array(*(F.shiftleft(p, TIE_BITS).bitwiseOR(tie) for p in places)).alias("places"),
        ),
        "shard-rows",
    )
    n_rows, total = table.agg(F.count("*"), F.sum("size")).first()
    if shards is None:
        shards = max(1, -(-(total or 0) // target_bytes))
    dealt = table.withColumns({"first": F.lit(0), "shards": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        open_rows = dealt.where("shards > 1").select("first", "shards", "size", "places")
        widths = [
            (F.max(F.shiftright(F.get("places", F.lit(k)), TIE_BITS)) - F.min(F.shiftright(F.get("places", F.lit(k)), TIE_BITS)))
            for k in range(len(dimensions))
        ]
        nodes = open_rows.groupBy("first", "shards").agg(F.sum("size").alias("bytes"), F.array(*widths).alias("widths"))
        widest = F.expr("int(array_position(widths, array_max(widths)) - 1)")
        cuts = _medians(nodes.select("first", "shards", widest.alias("dimension"), "bytes"), open_rows)
        upper = F.get("places", F.col("dimension")) >= F.col("cut")
        dealt = dealt.join(F.broadcast(cuts), "first", "left").select(
            "row",
            "size",
            "number",
            "places",
            F.when(upper, F.col("first") + F.col("left")).otherwise(F.col("first")).alias("first"),
            F.when(upper, F.col("shards") - F.col("left")).otherwise(F.coalesce("left", "shards")).alias("shards"),
        )
    return _numbered(dealt.select("row", "number", F.col("first").cast("int").alias("shard")), names, n_rows, shards)


def _numbered(dealt: DataFrame, names: list[str], n_rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard, in chunks that one task can hold."""
    chunks = 1 + n_rows // (shards * CHUNK_ROWS)
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("number"), F.lit(chunks)))
    counts = dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    rank = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("number"))
    return (
        dealt.withColumn("rank", rank)
        .join(starts, ["shard", "chunk"])
        .select(*(F.col("row")[c].alias(c) for c in names), "shard", (F.col("begin") + F.col("rank") - 1).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = CHUNK_ROWS) -> None:
    """Write one folder for each shard, ``shard=<number>``, with files of consecutive slots."""
    file = F.expr(f"slot div {rows_per_file}")
    sharded.repartition("shard", file).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
