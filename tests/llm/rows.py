"""Small tables of documents, odd rows included, that the tests of training-data operators share."""

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()), T.StructField("score", T.StringType()), T.StructField("n_lines", T.StringType())])


def documents(spark, texts, sources=None):
    """A row for each (id, text), with columns whose names operators also use."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for (i, t), s in zip(texts, sources, strict=True)], SCHEMA)


def sentence(n, start=0):
    """``n`` made-up words that no other start shares."""
    return " ".join(f"w{start}x{i}" for i in range(n))


ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "word"), (4, "word"), (None, "no id"), (5, "é 漢字 😀\x00 end"), (6, "long " * 60_000)]
