"""Opening the ten raw shop feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.operators.harmonize import missing_columns
from conformant.plans.retail import ENTITIES, SHOPS, ShopSpec
from conformant.sources.tables import TextFormat, in_file_order, read_landed


@dataclass
class RetailFeeds:
    """The raw feeds of every shop, read lazily from the files landed in ``base``.

    A feed is every file named ``<entity>_<shop>.<fmt>`` or
    ``<entity>_<shop>-<part>.<fmt>`` in the folder, and every file in folders
    of such names. ``text`` says how CSV feeds are written, by feed name. Lines
    without a ``record_no`` get their position in the feed's files. ``erased``
    names customers whose personal details every table built from these feeds
    leaves out (``plans.erasure``).
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    text: Mapping[str, TextFormat] = field(default_factory=dict)
    erased: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def raw(self, entity: str, shop: ShopSpec) -> DataFrame:
        if entity not in ENTITIES:
            raise ValueError(f"unknown entity {entity!r}")
        key = (entity, shop.source)
        if key not in self._cache:
            feed = shop.feed_name(entity)
            raw = read_landed(self.spark, self.base, feed, self.fmt, self.text.get(feed, TextFormat()))
            if entity == "order_items" and "record_no" not in raw.columns:
                raw = in_file_order(raw, "record_no")
            self._cache[key] = raw
        return self._cache[key]

    def completed(self) -> "RetailFeeds":
        """The same feeds with every absent required column read as null."""
        frames = {}
        for entity in ENTITIES:
            for shop in SHOPS:
                raw = self.raw(entity, shop)
                absent = {c: F.lit(None).cast("string") for c in missing_columns(raw, shop.required(entity))}
                frames[entity, shop.source] = raw.withColumns(absent) if absent else raw
        return RetailFeeds.from_frames(self.spark, frames, self.erased)

    def each(self, entity: str):
        """(shop, raw frame) for every shop."""
        return [(shop, self.raw(entity, shop)) for shop in SHOPS]

    def landed_before(self, moment: dt.date | None) -> "RetailFeeds":
        """The feeds as they stood at the beginning of a day (null: now). Lists without landing times are whole."""
        frames = {}
        for entity in ENTITIES:
            for shop, raw in self.each(entity):
                dated = moment is not None and "loaded_at" in raw.columns
                frames[entity, shop.source] = raw.where(F.col("loaded_at") < F.lit(moment).cast("timestamp_ntz")) if dated else raw
        return RetailFeeds.from_frames(self.spark, frames, self.erased)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[tuple[str, str], DataFrame], erased: DataFrame | None = None) -> "RetailFeeds":
        """Feeds from frames already in hand, keyed by (entity, source)."""
        feeds = cls(spark, base="", erased=erased)
        feeds._cache.update(frames)
        return feeds
