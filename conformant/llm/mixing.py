"""Mix sources to target weights, by whole documents and without sorting them.

Each document has a hash that decides how soon it joins the mix. Its source's words are summed by ranges of the hash; the
range in which the sum passes the source's budget is split into finer ranges until one document is left. All
documents below that threshold are taken once more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformant.sources.sinks import stored

HASH_BITS = 62
RANGE_BITS = 12


def _hash(doc_id: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def word_count(text: str) -> Column:
    """Number of runs outside ``[\\x20\\x09-\\x0D]``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """Words that each source is to give.

    Args:
        sizes: ``source`` and ``source_size``.
        weights: ``source`` and ``weight``, for every source; a missing weight is 0.
        share: The targets sum to this share of all words, if ``repeats`` allows.
        repeats: No source gives more than this many times its words; what it can't give, the others do by weight.
    """
    table = stored(sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")), "source-weights")
    most = F.col("source_size") * float(repeats)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each turn at least one more source is full
        free = F.col("weight") * level < most
        n_full, given, weight = table.agg(F.sum((~free).cast("long")), F.sum(F.when(~free, most)), F.sum(F.when(free, F.col("weight")))).first()
        if n_full == full or not weight:
            break
        full, level = n_full, max(level, (share * total - (given or 0.0)) / weight)
    return table.select("source", "source_size", F.least(F.col("weight") * level, most).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source how often all its documents are taken, and the hash below which they are taken once more."""
    size = F.col("source_size")
    whole = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0)
    state = stored(targets.select("*", whole.alias("whole"), (F.col("target") - whole * size).alias("left"), F.lit(0).cast("long").alias("below")), "thresholds")
    above, shift = HASH_BITS, HASH_BITS
    while shift:
        above, shift = shift, max(shift - RANGE_BITS, 0)
        own = state.select(F.col("source").alias("_source"), F.col("below").alias("_below"))
        inside = sized.join(own, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("hash", above) == F.shiftright("_below", above)))
        ranges = inside.groupBy("source", F.shiftright("hash", shift).alias("range")).agg(F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last")).filter("words > 0")
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        passed = ranges.withColumn("upto", upto).join(state.select(F.col("source").alias("_source"), "left"), F.col("source").eqNullSafe(F.col("_source"))).filter("upto > left")
        edge = passed.groupBy("_source").agg(F.min(F.struct("range", "words", "upto", "first", "last")).alias("edge"))
        left = F.when(F.col("edge").isNull(), F.col("left")).otherwise(F.col("left") - F.col("edge.upto") + F.col("edge.words"))
        below = F.coalesce(F.col("edge.range") * F.lit(1 << shift), F.lit(1 << HASH_BITS))
        state = stored(state.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", "target", "whole", left.alias("left"), below.alias("below"), F.col("edge.words").alias("words"), (F.col("edge.first") == F.col("edge.last")).alias("single"), F.col("edge.last").alias("last")), "thresholds")
        if state.filter("not single").isEmpty():
            break
    nearer = F.when(F.col("words").isNotNull() & (F.col("left") * 2 >= F.col("words")), F.col("last") + 1).otherwise(F.col("below"))
    return state.select("source", "source_size", "target", "whole", nearer.alias("below"))


def _decided(docs: DataFrame, weights: DataFrame, share: float, repeats: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents, and each source's threshold."""
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), _hash("doc_id").alias("hash")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    thresholds = _thresholds(sized.select("source", "size", "hash"), targets)
    return sized, stored(thresholds.select(F.struct("*").alias("_mix")), "source-thresholds")


def _copies(hashed: Column, repeats: int) -> Column:
    return F.least(F.col("_mix.whole") + (hashed < F.col("_mix.below")).cast("int"), F.lit(repeats)).cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Decide how often each document enters the mix.

    Args:
        docs: ``doc_id``, ``source`` and ``text``; further columns are ignored. A null source is a source of its own. A null text has no words.
            Rows with one ``doc_id`` share their fate.
        weights: ``source`` and ``weight`` of every source.
        share: Size of the mix as a share of all words.
        repeats: The most often that a document is taken.

    Returns:
        For each row ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source) and ``copies``. The words taken of a
        source differ from its target by half a document's, or half of those that share an id. Reruns decide alike.
    """
    sized, thresholds = _decided(docs, weights, share, repeats)
    joined = sized.join(thresholds, F.col("source").eqNullSafe(F.col("_mix.source")))
    return joined.select("doc_id", sized["source"], "size", "_mix.source_size", "_mix.target", _copies(F.col("hash"), repeats).alias("copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them."""
    _, thresholds = _decided(docs, weights, share, repeats)
    joined = docs.join(thresholds, docs["source"].eqNullSafe(F.col("_mix.source")))
    copies = F.explode(F.array_repeat(F.lit(0), _copies(_hash("doc_id"), repeats)))
    return joined.select(*[docs[c] for c in docs.columns], copies.alias("_copy")).drop("_copy")
