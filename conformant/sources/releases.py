"""Tables that are published together as numbered releases."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.operators.aggregates import stack_rows


class Releases:
    """Releases of a set of tables under ``base``.

    Every release has a folder of its own, which is never changed once it is published. An empty file, created when all its tables are
    complete, publishes it, and the release with the greatest number is the current one. So all tables of a release become
    current at one moment, on any file system, and a run that stops before leaves the current release as it was.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def published(self) -> list[int]:
        """The numbers of all published releases, ascending."""
        return sorted(int(name) for name in self._names(f"{self.base}/published"))

    def current(self) -> int | None:
        """The release that readers get who ask for none; null before the first."""
        return max(self.published(), default=None)

    def publish(self, release: int, write: Callable[[str], None]) -> None:
        """Let ``write`` write all tables of a release into a folder, then publish it.

        ``write`` must replace what a stopped run left there. A published release stays as it is.
        """
        if release in self.published():
            return
        write(f"{self.base}/tables/{release}")
        self._files.createNewFile(self._path(f"{self.base}/published/{release}"))

    def tables(self, release: int | None = None) -> dict[str, DataFrame]:
        """All tables of one release, by default the current one. They stay those of that release while later ones are published."""
        number = self.current() if release is None else release
        if number is None or number not in self.published():
            raise LookupError(f"release {number} is not published")
        folder = f"{self.base}/tables/{number}"
        return {name: self.spark.read.parquet(f"{folder}/{name}") for name in self._names(folder)}

    def table_sizes(self) -> DataFrame:
        """``release``, ``table_name``, ``n_rows`` and ``is_current`` of every published table, read back."""
        current, parts = self.current(), []
        for number in self.published():
            for name, df in self.tables(number).items():
                parts.append(df.agg(F.count("*").alias("n_rows")).select(F.lit(number).alias("release"), F.lit(name).alias("table_name"), "n_rows", F.lit(number == current).alias("is_current")))
        return stack_rows(parts)
