"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet and read again. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import lines, mixing, ngram_join, packing, quality
from cardlake.llm.queries import documents, held_out
from cardlake.session import stage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the votes of labelled documents do not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scores = quality.quality_scores(docs, quality.fit_voters(docs, labels))
    return docs.join(stage(scores.where("score < 0.5").select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur in an earlier place, exactly or nearly."""
    return lines.without_lines(docs, stage(lines.repeated_lines(docs), "removed"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    later = stage(ngram_join.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id"), "later")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; the last of a source whole or not at all."""
    return mixing.mixed_rows(docs, stage(mixing.mix(docs), "mix"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
