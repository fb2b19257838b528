"""Reading stored tables and raw text feeds by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conformant.sources.sinks import stored

#: Texts that exports write where a value is missing.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
)


@dataclass(frozen=True)
class TextFormat:
    """How a feed's text files are written.

    A field that is wholly one of ``null_texts`` is null, quoted or not. Where fields may hold ``line_breaks``, one task reads a
    whole file, so large feeds should land as many files; without them, files are split.
    """

    null_texts: tuple[str, ...] = MISSING_TEXTS
    line_breaks: bool = True


def landed_paths(folder: str, feed: str, fmt: str = "parquet") -> str:
    """Path pattern of what landed of a feed in ``folder``: ``<feed>.<fmt>`` and ``<feed>-<part>.<fmt>``, each a file or a folder of files."""
    return f"{folder.rstrip('/')}/{{{feed}.{fmt},{feed}-*.{fmt}}}"


def read_landed(spark: SparkSession, folder: str, feed: str, fmt: str = "parquet", text: TextFormat = TextFormat()) -> DataFrame:
    """Read everything that landed of one feed in ``folder`` as one table."""
    if fmt == "parquet":
        return spark.read.parquet(landed_paths(folder, feed, fmt))
    if fmt == "csv":
        return read_csv_feed(spark, landed_paths(folder, feed, fmt), text)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv_feed(spark: SparkSession, path: str, text: TextFormat = TextFormat()) -> DataFrame:
    """Read a headered, quoted UTF-8 CSV feed with every column as text, which keeps leading zeros and white space.

    Columns are named by the header. All files of a feed must have the same header; one that differs fails the read instead of
    filling the wrong columns.
    """
    reader = spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').option("encoding", "UTF-8")
    df = reader.option("multiLine", text.line_breaks).option("maxCharsPerColumn", -1).csv(path)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*text.null_texts), F.col(f"`{c}`")).alias(c) for c in df.columns])


def in_file_order(df: DataFrame, out: str) -> DataFrame:
    """Number the rows of files from 1 in column ``out``: files by name, and rows as they stand in them.

    ``df`` reads the files without joins or shuffles. Rows are written with their place within the part of the file that one task reads; the
    rows of all earlier parts are added to it.
    """
    own = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id")]
    rows = stored(df.select("*", *own), "landed-rows")
    parts = rows.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part of a file
    starts = parts.select("_file", "_block", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return rows.join(starts, ["_file", "_block"]).select(*df.columns, (F.col("_id") + F.col("_start")).alias(out))
