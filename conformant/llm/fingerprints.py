"""Fingerprints of texts that add up: a multiset hash of their paragraphs.

Each paragraph (line) is hashed to a wide vector of numbers, and a text's fingerprint is the sum of its paragraphs' vectors, modulo a
power of two. So the order of paragraphs doesn't matter, and a paragraph is inserted or deleted by adding or subtracting
its vector, without the rest of the text. The first ``EXACT`` numbers tell whether two texts have the same paragraphs. The
others tell how much two texts share: each run of four words of a paragraph adds a random bit to each of 64 sums, and runs that both texts
have pull these sums the same way. In scripts without spaces, characters stand for words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 16
SKETCH = 32  # each number holds two sums of bits
LOW = (1 << 32) - 1
TWO_BITS = (1 << 32) + 1
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
#: A character of a script without spaces, or a word; long ones in parts.
_WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,16}}"


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint the text of each row.

    Args:
        texts: A null text is an empty one, which has one empty paragraph. Rows with equal ``keys`` add up to one text. Further columns are ignored.
            Rows that are already dealt out by some of the keys are not shuffled.

    Returns:
        ``keys`` and ``fingerprint``, an array of whole numbers.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("_line"))
    # two independent hashes of 64 bits stand for a line; the number comes first, or the second would follow from the first
    split = lines.select(*keys, F.regexp_extract_all("_line", F.lit(_WORD), F.lit(0)).alias("_words"), *[F.xxhash64(F.lit(i), "_line").alias(f"_line{i}") for i in range(2)])
    n = F.size("_words")
    following = [F.slice("_words", i, n) for i in (2, 3, 4)]
    runs = F.slice(F.arrays_zip("_words", *[c.alias(f"w{i}") for i, c in enumerate(following)]), F.lit(1), F.greatest(n - 3, F.lit(1)))
    rows = split.select(*keys, "_line0", "_line1", F.posexplode_outer(runs).alias("_place", "_run"))
    hashed = rows.select(*keys, "_line0", "_line1", F.coalesce("_place", F.lit(0)).alias("_place"), F.when(F.col("_run").isNotNull(), F.xxhash64("_run")).alias("_hash"))
    exact = [F.sum(F.when(F.col("_place") == 0, F.xxhash64(F.lit(i), "_line0", "_line1").bitwiseAND(F.lit(LOW))).otherwise(0)) for i in range(EXACT)]
    sketch = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(TWO_BITS))) for i in range(SKETCH)]
    sums = [F.count("_hash"), *[F.coalesce(s, F.lit(0)) for s in sketch]]
    added = hashed.groupBy(*keys).agg(*[s.alias(f"_{i}") for i, s in enumerate([*exact, *sums])])
    return added.select(*keys, F.array(*[F.col(f"_{i}").bitwiseAND(F.lit(LOW)) if i < EXACT else F.col(f"_{i}") for i in range(EXACT + 1 + SKETCH)]).alias("fingerprint"))


def inserted(print_: Column, more: Column) -> Column:
    """The fingerprint of a text to which the paragraphs of another fingerprint are added."""
    return F.transform(F.zip_with(print_, more, lambda a, b: a + b), lambda x, i: F.when(i < EXACT, x.bitwiseAND(F.lit(LOW))).otherwise(x))


def deleted(print_: Column, less: Column) -> Column:
    """The fingerprint of a text from which the paragraphs of another fingerprint are taken."""
    return F.transform(F.zip_with(print_, less, lambda a, b: a - b), lambda x, i: F.when(i < EXACT, x.bitwiseAND(F.lit(LOW))).otherwise(x))


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.concat_ws("", F.transform(print_, lambda x, i: F.lower(F.lpad(F.hex(x), F.when(i <= EXACT, 8).otherwise(16), "0"))))


def _pulls(print_: Column) -> Column:
    n = F.element_at(print_, EXACT + 1)
    sums = F.flatten(F.transform(F.slice(print_, EXACT + 2, SKETCH), lambda x: F.array(x.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(x, 32))))
    return F.transform(sums, lambda ones: (2 * ones - n).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """About which share of two texts' runs of words is common, from their fingerprints: 1 for the same paragraphs, 0 for nothing."""
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, z: total + z)
    pair = _with(F.struct(_pulls(a).alias("a"), _pulls(b).alias("b")), lambda p: F.struct(product(p["a"], p["b"]).alias("ab"), (product(p["a"], p["a"]) * product(p["b"], p["b"])).alias("aabb")))
    shared = _with(pair, lambda p: F.when(p["aabb"] > 0, F.least(F.greatest(p["ab"] / F.sqrt(p["aabb"]), F.lit(0.0)), F.lit(1.0))).otherwise(0.0))
    return F.when(F.slice(a, 1, EXACT) == F.slice(b, 1, EXACT), 1.0).otherwise(shared)
