"""Turn a folder of raw documents into packed training sequences, in five stages.

Toxic documents go, then repeated lines, then near copies. What remains is mixed by source and packed. Every stage but the last returns
rows with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conformant.llm.line_dedup import drop_repeated_lines, index_lines
from conformant.llm.mixing import mixed_documents
from conformant.llm.near_duplicates import near_duplicates
from conformant.llm.packing import pack_documents
from conformant.llm.queries import TOKENIZER, TOXIC, ranked_source_weights, training_labels
from conformant.sources.sinks import stored
from conformant.llm.toxicity import fit_toxicity, toxicity_scores

FILE_ROWS = 1 << 36  # more than a file holds


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and, out of the way of any names that an operator adds, all other columns in one."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _restored(carried: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again, with ``n_chars`` as the text now is."""
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c] for c in like.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.char_length("text").cast(like.schema["n_chars"].dataType), columns["n_chars"])
    return carried.select(*[value.alias(name) for name, value in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject. Null and empty texts are scored too, and repeated rows alike."""
    machine = fit_toxicity(docs, training_labels(spark, folder))
    return _restored(toxicity_scores(_carried(docs), machine).filter(F.col("score") < TOXIC), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others repeat; those of which nothing is left go.

    Texts that were null or blank before stay. Rows with one ``doc_id`` count as one document.
    """
    kept = drop_repeated_lines(_carried(docs), index_lines(docs))
    return _restored(kept.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows with a number of their own in column ``_row``: that of their place in the table's files, which stays the same however often they are read."""
    try:
        placed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:  # rows that come from no table have no place yet
        return _numbered(stored(docs, "placed"))
    files = placed.select(F.col("_file").alias("_path")).distinct()
    # a row for each file, which is less than a millionth of files of a usual size
    numbers = files.select("_path", (F.row_number().over(Window.orderBy("_path")).cast("long") * FILE_ROWS).alias("_start"))
    return placed.join(F.broadcast(numbers), F.col("_file") == F.col("_path")).select("_doc", (F.col("_start") + F.col("_index")).alias("_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest ``doc_id``. Different texts with one ``doc_id`` are different documents.

    Rows without ``doc_id`` stay, and so do null and blank texts.
    """
    numbered = _numbered(docs)
    named = numbered.filter(F.col("_doc.doc_id").isNotNull()).select("_row", "_doc.doc_id", "_doc.text")
    found = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    several = found.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    groups = stored(found.join(several, "component_id").join(named.select("_row", "doc_id"), "_row"), "near-copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    # written first, so that its true size decides whether whole texts must be shuffled to drop the copies
    copies = stored(groups.select("_row").join(first, "_row", "left_anti"), "copies")
    return numbered.join(copies, "_row", "left_anti").select("_doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their sources' weights ask for. Null and blank texts add no words; they are taken as often as others of their source."""
    return mixed_documents(docs, ranked_source_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's token ids lie in the training sequences. A null text is empty; rows with one ``doc_id`` are packed apart."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
