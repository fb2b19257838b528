"""Fixed code lists (catalogs) as small Spark tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AliasMember:
    """A catalog member reached through any of its aliases."""

    code: object
    name: str
    aliases: tuple[str, ...]


@dataclass(frozen=True)
class AliasCatalog:
    """Members with a code, a display name and a list of aliases."""

    members: tuple[AliasMember, ...]
    code_type: str = "string"

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per member: code, name, aliases array."""
        rows = [(m.code, m.name, list(m.aliases)) for m in self.members]
        return spark.createDataFrame(rows, f"code {self.code_type}, name string, aliases array<string>")

    def alias_table(self, spark: SparkSession) -> DataFrame:
        """One row per alias: code, name, alias."""
        return self.table(spark).select("code", "name", F.explode("aliases").alias("alias"))

    def alias_map(self) -> Mapping[str, AliasMember]:
        return {a: m for m in self.members for a in m.aliases}


@dataclass(frozen=True)
class AttributeCatalog:
    """Members keyed by code, with fixed attribute values."""

    schema: str
    rows: Sequence[tuple] = field(default_factory=tuple)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), self.schema)


def literal_map(mapping: Mapping[str, object]):
    """A ``map`` column literal from a Python mapping."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)
