"""Session settings the audit jobs rely on.

Jobs take whatever ``SparkSession`` they are given. ``tune`` applies the
settings that matter for the audit's plans: adaptive execution (runtime
broadcast conversion, skew-join splitting of hot call numbers and users,
partition coalescing) and a checkpoint directory when the cluster has not
named one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key (call number -1, the administrator account, the main
    # library) may hold a large share of all copies; split such partitions.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}


def tune(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution and skew handling for this session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own output, under the shared checkpoint folder.

    On a cluster the folder the cluster names in ``spark.checkpoint.dir`` is
    used, since every executor can reach it. A local session without one
    gets a new temporary folder instead. The returned folder doesn't exist yet.
    """
    import tempfile
    import uuid

    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared.rstrip('/')}/shelfcheck/{name}-{uuid.uuid4().hex}"
    master = spark.sparkContext.master
    if master.startswith("local"):
        return f"{tempfile.mkdtemp(prefix=f'shelfcheck-{name}-')}/data"
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a folder of their own and read back, so that later steps don't compute them again."""
    path = work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
