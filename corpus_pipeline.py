"""Turns raw documents into packed training sequences, one stage after the other.

Stages take (spark, docs, base_dir).  Each works on all documents that the stage before kept and returns the columns of
``docs``; the last one returns the packed pieces.  Tables of ``base_dir`` supply quality labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import read_table, settled
from sparkfolio.llm.decontaminate import find_passages
from sparkfolio.llm.packing import pack_documents
from sparkfolio.llm.pseudonyms import pseudonymize_documents, session_key
from sparkfolio.llm.quality import THRESHOLD, fit_quality, score_quality
from sparkfolio.llm.simhash import near_copies


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose lines look bad for the most part."""
    model = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or all of a shorter item, of a benchmark."""
    found = find_passages(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    return pseudonymize_documents(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again as the next stage's input."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
