"""Writing tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from conformant.session import work_dir


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> dict:
    """Write ``df`` as Parquet, replacing the table, and return {path, rows, cols}.

    The row count is observed during the write itself, so the table is not
    read twice. Zone-less timestamps are stored by Parquet as microseconds.
    Writes run in parallel; nothing funnels through one task.
    """
    obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return {"path": path, "rows": int(obs.get["rows"]), "cols": len(df.columns)}


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, so that a lost executor costs no recomputation of earlier steps,
    and fixes the rows for every later read.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, order: Sequence[str], buckets: int) -> None:
    """Write ``df`` as a catalog table whose files hold the rows of one hash bucket of ``key`` each, sorted by ``key`` and ``order``.

    Later joins and groupings by ``key`` read the buckets as they are, without a shuffle.
    """
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key, *order).saveAsTable(table)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
