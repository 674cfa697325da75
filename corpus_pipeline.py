"""Turns a folder's documents into packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and
returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm import decontamination, language, line_runs, packing, simhash
from shelfcheck.llm.queries import learned_languages, rank_encoder, table
from shelfcheck.llm.storage import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are written in some language; record which, if labels tell any languages apart."""
    model = learned_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_as_one(docs), model, "row.text")
    return found.where(f"language.lang != '{language.UNDETERMINED}'").select(
        *("language.lang" if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document holds, and documents with nothing left."""
    kept = line_runs.dedup_lines(docs)
    return _resized(kept.where("n_dropped = 0 OR trim(text) != ''"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages to a notable extent."""
    found = decontamination.mark(_as_one(docs), table(spark, folder, "benchmark"), "row.text", output="found")
    n_hit = decontamination.hit_words(found["found.hits"])
    return found.where(~decontamination.contaminated(found["found.n_words"], n_hit)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(docs, rank_encoder())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def _as_one(docs: DataFrame) -> DataFrame:
    """All columns in one, so that none meets a result of the same name."""
    return docs.select(F.struct("*").alias("row"))


def _resized(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.selectExpr(*("char_length(text) AS n_chars" if c == "n_chars" else f"`{c}`" for c in columns))


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
