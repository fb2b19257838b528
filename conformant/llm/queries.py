"""Named queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conformant.llm.chat_snapshots import chat_texts
from conformant.llm.language_model import interpolated_scores
from conformant.llm.licenses import NOTICES, find_licenses, phrase
from conformant.llm.line_dedup import drop_repeated_lines, index_lines
from conformant.llm.mixing import mix_sources
from conformant.llm.near_duplicates import near_duplicates
from conformant.llm.packing import pack_documents
from conformant.llm.personal_data import KINDS, find_personal_data, spans_text
from conformant.llm.toxicity import fit_toxicity, toxicity_scores
from conformant.llm.vector_search import build_index, nearest, usable_vectors

TOKENIZER = "byte_bpe_50k.json"
TOXIC = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(n: int) -> Column:
    """A document's fold from 0 to ``n - 1``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by a bigram model of nine tenths of the documents."""
    return interpolated_scores(_documents(spark, folder), held_out=_fold(10) == 0, tuning=_fold(10) == 1)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 85% of the five-word shingles in common."""
    return near_duplicates(_documents(spark, folder), share=85, of=100)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines and of those dropped as repeated elsewhere, and a digest of the rest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    kept = drop_repeated_lines(docs, index_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def ranked_source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn for the sources in order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3  # one row for each source
    return docs.select("source").distinct().select("source", F.when(place == 1, 5).when(place == 2, 2).otherwise(1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, for ranked source weights."""
    docs = _documents(spark, folder).select("doc_id", "source", "text")
    mixed = mix_sources(docs, ranked_source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that toxicity models may learn from: those of two thirds of the documents."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter(_fold(3) != 1)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model of the labels of two thirds of them."""
    docs = _documents(spark, folder).select("doc_id", "text")
    scored = toxicity_scores(docs, fit_toxicity(docs, training_labels(spark, folder)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's token ids lie in training sequences of at most 1024 ids.

    ``tokenizer`` is a byte-level BPE file; unless given, it is looked for in the folder that TOKENIZER_DIR names.
    """
    return pack_documents(_documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector by id, the 20 others with the largest inner product."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(build_index(vectors), vectors.filter("vec_id % 20 = 0"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: how much of each kind, a digest of what its form gives away, and all spans."""
    found = find_personal_data(_documents(spark, folder))
    formal = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ("email", "ip", "card", "phone")), F.sha2(spans_text(formal).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return chat_texts(spark.read.parquet(f"{folder}/conversations.parquet"))


#: Phrases by which texts name a license.
LICENSE_PHRASES = (phrase("mit", "under the mit license"), phrase("apache-2", "apache license version 2"), phrase("cc-by-nc", "cc by nc"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licenses: those that it names by a fixed phrase, with the first and last place, and all that notices show."""
    found = find_licenses(_documents(spark, folder), LICENSE_PHRASES + NOTICES)
    named = found.withColumn("named", F.filter("found", lambda f: f["notice"] < len(LICENSE_PHRASES)))
    starts, labels = F.transform("named", lambda f: f["start"]), lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda f: f["label"]))), ",")
    places = [F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word")]
    score = F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score")
    return named.select("doc_id", "n_words", *places, labels("named").alias("base_labels"), labels("found").alias("labels"), score)
