"""Chat training texts from logs that saved a conversation again and again as it grew.

Such a log holds many beginnings of one conversation. Running hashes of each conversation's turns identify all its
beginnings; a conversation that is the beginning of a longer one is dropped, and one of several equal ones stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformant.sources.sinks import stored

LOW = (1 << 32) - 1
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's beginnings: ``conv_id``, ``length`` in turns, whether it is the ``whole``, and two hashes."""
    slim = turns.select("conv_id", "turn", *[F.xxhash64(F.lit(i), "role", F.isnull("role"), F.coalesce("text", F.lit(""))).alias(f"hash{i}") for i in range(2)]).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "hash0", "hash1")
    placed = slim.withColumn("length", F.row_number().over(order)).withColumn("whole", F.lead(F.lit(1)).over(order).isNull())
    # sums over (place, turn) name a sequence; halves of 32 bits can't overflow
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = [F.xxhash64(F.lit(i), "length", "hash0", "hash1") for i in range(2)]
    halves = [F.sum(half).over(running) for h in hashed for half in (h.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(h, 32))]
    sums = placed.select("conv_id", "length", "whole", *[h.alias(f"sum{i}") for i, h in enumerate(halves)])
    names = [f"sum{i}" for i in range(4)]
    return sums.select("conv_id", "length", "whole", F.xxhash64(F.lit(0), *names).alias("key_a"), F.xxhash64(F.lit(1), *names).alias("key_b"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that begin no longer one.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. Turns without ``conv_id`` belong to no conversation. A turn that is there
            twice counts once; different turns of one number follow each other in a fixed order. A null text is empty; a null role is a role of its own.

    Returns:
        ``conv_id``, ``n_turns``, and ``n_copies``, the number of equal conversations, of which the smallest ``conv_id`` stays.
    """
    prefixes = stored(_prefixes(turns.filter("conv_id is not null")), "turn-prefixes")
    keys = ["length", "key_a", "key_b"]
    whole = prefixes.filter("whole").groupBy(*keys).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.filter("not whole").select(*keys).distinct()
    return whole.join(begun, keys, "left_anti").select("conv_id", F.col("length").cast("long").alias("n_turns"), "n_copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between its marks. Marks inside a text are broken by a space, so that they can't end the turn."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    return F.concat(F.lit(OPEN), F.coalesce(role, F.lit("unknown")), F.lit("\n"), plain, F.lit(f"{CLOSE}\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """The longest conversations, each as one ``text``; see ``longest_conversations`` for the other columns."""
    kept = stored(longest_conversations(turns), "conversations")
    own = turns.join(kept.select("conv_id"), "conv_id", "left_semi")
    order = [F.xxhash64(F.lit(i), "role", F.isnull("role"), F.coalesce("text", F.lit(""))).alias(f"hash{i}") for i in range(2)]
    listed = F.array_sort(F.collect_set(F.struct("turn", *order, rendered_turn(F.col("role"), F.col("text")).alias("shown"))))
    texts = own.groupBy("conv_id").agg(F.concat_ws("", F.transform(listed, lambda t: t["shown"])).alias("text"))
    return texts.join(kept, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
