"""Written intermediate tables, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcheck.session import work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
