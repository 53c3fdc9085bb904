"""Stretches of a text that repeat the same words over and over, as stuck generators and broken scrapers leave them.

Every word, read together with the words before it, points at its nearest earlier occurrence. While neighbouring
words point equally far back, the match on that diagonal grows; where it ends, a long enough one is a run. Only
occurrences that can belong to a run are followed, so common words cost no more than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.shingles import text_blocks

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, least_words: int = 24, least_times: int = 3) -> np.ndarray:
    """Rows of (start, length, period), by start, then period: the runs in a sequence of word numbers.

    A run repeats its smallest period ``least_times`` times or more, has ``least_words`` words or more, and
    cannot be extended by a neighbouring word.

    A run whose period is at most ``width`` words matches itself over ``width`` words or more. Inside it, the
    nearest earlier occurrence of a window of that width lies exactly one period back, since a nearer one would
    make the period divisible. So one occurrence for each word and width finds all runs; widths double until no
    window repeats, which takes n log n steps for n words, whatever they are.
    """
    if least_times < 3:
        raise ValueError("a run repeats its period three times or more")
    first = 1 << (max(1, least_words * (least_times - 1) // least_times).bit_length() - 1)
    runs, width = [np.empty((0, 3), np.int64)], 1
    while len(words):
        order = np.argsort(words, kind="stable")
        new = np.r_[True, np.diff(words[order]) != 0]
        if new.all():
            break
        if width >= first:
            lag = np.zeros(len(words) + 2, np.int64)
            lag[1 + order[1:]] = np.where(new[1:], 0, np.diff(order))
            lag[(lag > width) | (lag <= (width // 2 if width > first else 0))] = 0
            starts = np.flatnonzero((lag[1:-1] > 0) & (lag[1:-1] != lag[:-2]))
            stops = np.flatnonzero((lag[1:-1] > 0) & (lag[1:-1] != lag[2:]))
            period = lag[1 + starts]
            length = stops - starts + width + period
            found = np.stack([starts - period, length, period], 1)
            runs.append(found[length >= np.maximum(least_words, least_times * period)])
        ranks = np.empty(len(words), np.int64)
        ranks[order] = np.cumsum(new)
        words = ranks[:-width] * (len(ranks) + 1) + ranks[width:]
        width *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(text: bytes, least_words: int = 24, least_times: int = 3) -> tuple[list[dict[str, int]], bytes]:
    """The runs of a UTF-8 text, and its words without those that a run repeats, joined by one space.

    Words are what ASCII white space separates. Of a run its first period stays.
    """
    words, seen = text.split(), {}
    if len(words) < least_words:
        return [], b" ".join(words)
    numbers = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    runs = find_runs(numbers, least_words, least_times).tolist()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = 24, least_times: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed): one row per document, with its runs and its text without their repeats.

    A null text counts as empty: no runs, empty ``collapsed``. Null or repeated ids stay as they are, since every
    row is handled by itself; other columns are not read.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                data = data.tobytes()
                runs, texts = zip(*(collapse(data[a:b], least_words, least_times) for a, b in pairwise(offsets.tolist())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(runs)), pa.array(runs, pa.list_(RUN)),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scanned, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and hashes of all runs and of what is left.

    Of runs that repeat equally often the first counts, then the one with the shorter period.
    """
    def most_often(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more > 0, -1).when(more < 0, 1).when(a["start"] != b["start"], F.sign(a["start"] - b["start"]).cast("int")).otherwise(
            F.sign(a["period"] - b["period"]).cast("int"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.when(F.size("runs") > 0, F.get(F.array_sort("runs", most_often), F.lit(0)))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
