from pyspark.sql import functions as F

from conformant.llm.fingerprints import EXACT, as_text, deleted, fingerprints, inserted, likeness
from tests.llm.rows import ODD, documents, sentence


def _prints(spark, texts):
    """Each text's fingerprint beside that of the first."""
    found = fingerprints(documents(spark, list(enumerate(texts))), ["doc_id"])
    first = found.filter("doc_id = 0").select(F.col("fingerprint").alias("first"))
    return found.crossJoin(first).orderBy("doc_id")  # made-up rows, one on the right


def test_paragraphs_add_up_in_any_order(spark):
    texts = ["a one. b\nc\nd", "d\na one. b\nc", "a one. b\nd", "c", "", None]
    rows = _prints(spark, texts).select((F.col("fingerprint") == F.col("first")).alias("same"), likeness(F.col("first"), F.col("fingerprint")).alias("near")).collect()
    assert [r.same for r in rows] == [True, True, False, False, False, False] and rows[1].near == 1.0 and rows[5].near == 0.0
    by_id = {r.doc_id: r.fingerprint for r in _prints(spark, texts).collect()}
    row = spark.createDataFrame([tuple(by_id[i] for i in (0, 2, 3))], "whole array<long>, less array<long>, c array<long>")
    changed = row.select((inserted(F.col("less"), F.col("c")) == F.col("whole")), (deleted(F.col("whole"), F.col("c")) == F.col("less")), as_text(F.col("whole")) == as_text(F.col("less")))
    assert tuple(changed.first()) == (True, True, False)


def test_numbers_of_a_vector_are_independent(spark):
    # if one number followed from another, lines that agree on the first would agree on all
    rows = [r.fingerprint[:EXACT] for r in fingerprints(documents(spark, [(i, f"line {i}") for i in range(200)]), ["doc_id"]).collect()]
    for i in range(1, EXACT):
        common = sum(bin((row[0] ^ row[i]) & 0xFFFFFFFF).count("1") for row in rows) / (32 * len(rows))
        assert 0.45 < common < 0.55


def test_likeness_follows_what_is_shared(spark):
    # made-up texts of one line without any sentence marks: words, and Chinese characters without spaces
    words = sentence(300, 1).split()
    unspaced = "".join(chr(0x4E00 + (j * j * 31) % 20000) for j in range(400))
    near = [r.near for r in _prints(spark, [" ".join(words), " ".join(words[:150]) + sentence(150, 2), sentence(300, 3)]).select(likeness(F.col("first"), F.col("fingerprint")).alias("near")).collect()]
    assert near[0] == 1.0 and 0.3 < near[1] < 0.7 and near[2] < 0.3
    near = [r.near for r in _prints(spark, [unspaced, unspaced[:200] + unspaced[:-201:-1]]).select(likeness(F.col("first"), F.col("fingerprint")).alias("near")).collect()]
    assert 0.3 < near[1] < 0.7


def test_odd_rows(spark):
    numbered = documents(spark, ODD).withColumn("row", F.monotonically_increasing_id())
    assert fingerprints(numbered, ["doc_id", "row"]).count() == len(ODD)
    assert fingerprints(documents(spark, []), ["doc_id"]).count() == 0
