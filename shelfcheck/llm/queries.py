"""The text operators over the tables of a folder.

Each function reads ``<folder>/<table>.parquet`` whole and returns one row per
document, piece, page or match, with the columns its docstring names.
"""

from __future__ import annotations

import os
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm import (
    decontamination,
    html_text,
    kd_shards,
    language,
    licences,
    line_runs,
    packing,
    personal_data,
    projection_forest,
    simhash,
)
from shelfcheck.llm.storage import written
from shelfcheck.llm.tokens import Encoder, tokenizer_folder
from shelfcheck.llm.vector_codes import codes_as_text, compress


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_encoder():
    """Makes encoders for the byte-level vocabulary of 50,000 ids."""
    return partial(Encoder, os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of 2048 tokens:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    return packing.pack(table(spark, folder, "documents"), rank_encoder())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id, the smallest id among near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when repeated lines go: doc_id, n_lines, n_dropped, kept_sha256."""
    kept = line_runs.dedup_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document: doc_id, held_out, lang_pred, score.

    The model learns from the labels of the documents that are not held out.
    """
    docs = table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), learned_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def learned_languages(docs: DataFrame) -> language.LanguageModel:
    known = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return language.train(known.select("text", "lang"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in each document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = decontamination.mark(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    hits = F.col("benchmark_hits")
    counted = found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        decontamination.hit_words(hits["hits"]).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
    )
    return counted.withColumn("contaminated", decontamination.contaminated(F.col("n_words"), F.col("n_hit")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product to every twentieth one: query_id, rank, vec_id, score."""
    return projection_forest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: doc_id, a count of each kind, base_sha256, spans.

    Spans are written as kind:start:end. The counts and the hash cover what is
    known by its form, ``spans`` also what was found by its label.
    """
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def written_out(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(written_out(F.col("base")), 256).alias("base_sha256"), written_out(F.col("spans")).alias("spans")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page: page_id, url, text, n_chars."""
    pages = html_text.extract(table(spark, folder, "pages"), html_text.train(spark))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document: doc_id, families (sorted), n_notices, first_start,
    and ``licences``, each notice with its family, place and probability."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = licences.find_licences(docs, licences.train(docs))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("licences.family")).alias("families"),
        F.size("licences").cast("long").alias("n_notices"),
        F.get(F.col("licences.start"), F.lit(0)).alias("first_start"),
        "licences",
    )


SHARDS = 24


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into 24 shards of nearly equal bytes, alike in language, source and length:
    doc_id, size, text_crc32, law, shard, slot, grown_shard (null, since ids don't decide)."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "lang",
        "source",
        "n_chars",
    )
    sharded = kd_shards.shard_rows(docs, F.col("size"), ["lang", "source", "n_chars"], shards=SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors as eight entry numbers each: vec_id, code (hexadecimal), error, label_error (the sum
    over equal labels) and codebooks_sha256 (of all entries' numbers, joined by commas)."""
    coded, books = compress(table(spark, folder, "embeddings"))
    numbers = ",".join(str(x) for book in books for x in book.reshape(-1).tolist())
    coded = written(coded.select("vec_id", codes_as_text(F.col("code")).alias("code"), "error", "label"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
