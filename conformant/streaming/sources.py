"""Shop feeds as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conformant.operators.harmonize import union_sources
from conformant.plans.retail import SHOPS
from conformant.sources.tables import landed_paths


def feed_stream(
    spark: SparkSession, folder: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one feed landing in ``folder``.

    Files named ``<feed>.parquet`` or ``<feed>-<anything>.parquet``, and those
    in folders of such names, are picked up in arrival order; the schema is
    taken from the files present at start.
    ``max_files_per_trigger`` bounds a micro-batch, such as a first run over a long history.
    """
    paths = landed_paths(folder, feed)
    reader = spark.readStream.schema(spark.read.parquet(paths).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths)


def shop_streams(spark: SparkSession, folder: str, entity: str, transform, max_files_per_trigger=None) -> DataFrame:
    """Both shops' feeds of an entity as one stream, each shop transformed to the common shape."""
    return union_sources([
        transform(feed_stream(spark, folder, shop.feed_name(entity), max_files_per_trigger), shop)
        for shop in SHOPS
    ])
