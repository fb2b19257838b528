"""Hash-bucketed Parquet tables that can be rewritten bucket by bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from conformant.sources.sinks import committed, path_exists

BUCKET = "key_bucket"
BATCH = "landing_batch"
DEFAULT_BUCKETS = 64


def bucket_of(key: Column | str, n_buckets: int) -> Column:
    """Stable bucket of a key: XXH64 modulo ``n_buckets`` (null keys share one bucket)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k.cast("string")), F.lit(n_buckets)).cast("int")


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct buckets present in ``df`` (at most the bucket count, so small)."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a table; none if nothing was written to it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_buckets(spark: SparkSession, path: str, buckets: Sequence[int], schema: StructType) -> DataFrame:
    """Rows of the given buckets (partition-pruned); none if nothing was written to the table yet."""
    return read_table(spark, path, schema).where(F.col(BUCKET).isin(list(buckets)))


def log_schema(rows: DataFrame) -> StructType:
    """Columns of a landing log of such rows, which end in their bucket."""
    return StructType([*rows.schema.fields, StructField(BATCH, LongType())])


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = (BUCKET,)) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stage_once(spark: SparkSession, staged: str, build) -> tuple[DataFrame, bool]:
    """Write ``build()`` to ``staged`` unless a finished copy is already there.

    Returns the staged rows and whether this call wrote them. A batch
    replayed after a stop reuses the staged copy instead of recomputing it
    from tables it may already have changed.
    """
    created = False
    if not committed(spark, staged):
        build().write.mode("overwrite").parquet(staged)
        created = True
    return spark.read.parquet(staged), created


def append_log(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's rows to a landing log partitioned by bucket and batch.

    Rewriting the same batch replaces only its own partitions, so a replay
    never duplicates rows.
    """
    overwrite_partitions(rows.withColumn(BATCH, F.lit(batch_id)), path, (BUCKET, BATCH))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging copies of finished batches)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)
