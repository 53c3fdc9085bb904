"""The corpus jobs: each takes (spark, folder of tables) and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import license_scan, lines, long_repeats, mixing, near_vectors, ngram_join, packing, quality, secret_scan, sharding, top_scores


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fuzzy_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with lines that repeat earlier ones, and the numbers of those lines."""
    return lines.repeated_lines(documents(spark, folder))


def neighbour_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.quality_scores(docs, quality.fit_voters(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def hash_tree_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard in a tree of 8 shards, and its shard once a ninth is added."""
    tree = sharding.even_tree(8)
    return sharding.shard_documents(documents(spark, folder), tree, sharding.with_new_region(tree, 8)).withColumn(
        "law", F.lit("key"))


def lattice_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings at a cosine of 0.95, whatever their labels."""
    return near_vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def sorted_list_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products with all other embeddings, for every 50th id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_scores.top_scores(vectors, F.col("vec_id") % 50 == 0)


def ngram_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: their groups by 5-word shingles at a similarity of 0.8."""
    return ngram_join.near_duplicate_groups(documents(spark, folder))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the byte strings of 100 or more that occur earlier."""
    return long_repeats.removal_digest(long_repeats.repeated_spans(documents(spark, folder)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids, packed into sequences of 2048."""
    return packing.pack_documents(documents(spark, folder))


def assigned_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    return secret_scan.secret_digest(secret_scan.scan(documents(spark, folder)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or grants."""
    return license_scan.license_scan(documents(spark, folder))
