"""Document quality by votes of the most similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.shingles import text_blocks, word_hashes

#: Bytes in 64 classes: each small letter and each ASCII mark, capitals, digits, three kinds of space, all others.
CLASS = np.full(256, 63)
CLASS[97:123] = np.arange(26)
CLASS[65:91], CLASS[48:58], CLASS[32], CLASS[10] = 26, 27, 28, 29
MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
CLASS[MARKS] = np.arange(31, 63)
CLASS[[9, 11, 12, 13]] = 30
PAIRS = 64 * 64
#: Distances in words at which a word may repeat, after the byte pairs.
LAGS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50)
TERMS = PAIRS + len(LAGS) + 1
#: Texts that are scored together; each takes about 100 KB meanwhile.
TEXTS = 512


def term_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the square roots of its terms' shares: pairs of byte classes and words repeated at each lag."""
    texts = len(offsets) - 1
    doc = np.repeat(np.arange(texts), np.diff(offsets))
    kind = CLASS[data]
    same = doc[1:] == doc[:-1]
    pair = (doc[1:] * PAIRS + kind[:-1] * 64 + kind[1:])[same]
    out = np.zeros((texts, TERMS), np.float32)
    counts = np.bincount(pair, minlength=texts * PAIRS).reshape(texts, PAIRS)
    out[:, :PAIRS] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    words, ends = word_hashes(data, offsets)
    sizes = np.diff(np.r_[0, ends])
    owner = np.repeat(np.arange(texts), sizes)
    for at, lag in enumerate(LAGS, PAIRS):
        again = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
        out[:, at] = np.bincount(owner[lag:][again], minlength=texts) / np.maximum(sizes, 1)
    out[:, -1] = 1e-3  # no text is without a direction
    return np.sqrt(out)


class Voters:
    """Labelled documents as unit vectors in the latent space of their own terms."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, rank: int):
        # the singular vectors come from the products of documents, which are fewer than terms
        values, mixes = np.linalg.eigh(terms @ terms.T)
        best = [i for i in np.argsort(-values)[:rank] if values[i] > 1e-6 * values.max()]
        self.axes = terms.T @ (mixes[:, best] / np.sqrt(values[best]))
        self.vectors, self.labels = self.project(terms), labels.astype(float)

    def project(self, terms: np.ndarray) -> np.ndarray:
        vectors = terms @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, terms: np.ndarray, neighbours: int) -> np.ndarray:
        """Mean label of the nearest voters, weighted by the fourth power of their cosine."""
        cosines = self.project(terms) @ self.vectors.T
        count = min(neighbours, cosines.shape[1])
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3).astype(float) ** 4
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def fit_voters(docs: DataFrame, labels: DataFrame, voters: int = 2048, rank: int = 64, id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "quality") -> Voters | None:
    """Learn from at most ``voters`` labelled documents, those with the smallest hashes of their ids.

    The driver gets their term frequencies, about 16 KB each. Null labels are ignored; without any
    labelled document there is nothing to learn and the result is None.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), rows=TEXTS):
                rows = [t.tobytes() for t in term_frequencies(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary())], ["label", "terms"])

    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(voters))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("label", "text").mapInArrow(terms, "label double, terms binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], bytes(r["terms"])))
    return Voters(np.stack([np.frombuffer(r["terms"], np.float32) for r in rows]), np.array([r["label"] for r in rows]), rank)


def quality_scores(docs: DataFrame, voters: Voters | None, neighbours: int = 15, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score): 0 to 1, higher where the most similar labelled documents have label 1.

    Every whole text is compared with every voter, in blocks; null texts are empty texts. Without
    voters all scores are 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), rows=TEXTS):
                size = len(offsets) - 1
                scores = shared.value.scores(term_frequencies(data, offsets), neighbours) if shared.value else np.full(size, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, size), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, score double")
