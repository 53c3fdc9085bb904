"""Removal of byte strings that repeat anywhere earlier in the corpus.

Only matches of at least ``LENGTH`` bytes count, so suffixes are compared by their first ``LENGTH``
bytes. They are sampled first: of the ``SEED``-byte strings inside each of these windows, the one
with the smallest hash is its anchor, and equal windows have equal anchors. Neighbouring windows
with one anchor form a run of about 35, and runs whose whole text repeats are settled at once. Only
the windows of other runs that share an anchor are compared one by one.

Both comparisons read the suffixes in document order, batch by batch. A batch becomes a sorted
array, is looked up in the arrays of earlier batches, and joins them; arrays of like size merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.shingles import mix64, narrow, powers, sequence, text_blocks, wide
from cardlake.session import stage

LENGTH, SEED = 100, 32
VALUES = sequence(256, 7)
BATCH = 1 << 18
#: Text per fragment of the key space, for either comparison.
FRAGMENT_BYTES = 24 << 20
PLACE_BITS = 31
#: Texts are read in smaller blocks here, as each byte takes about 100 while its windows are sampled.
BLOCK_BYTES = 1 << 18


class Levels:
    """A family of sorted arrays of suffix keys whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.arrays: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key of the batch came earlier, in the batch or before it."""
        own, first = np.unique(keys, return_index=True)
        known = np.zeros(len(own), bool)
        for level in self.arrays:
            known |= level[np.minimum(np.searchsorted(level, own), len(level) - 1)] == own
        seen = np.ones(len(keys), bool)
        seen[first] = known
        if len(new := own[~known]):
            self.arrays.append(new)
        while len(self.arrays) > 1 and len(self.arrays[-2]) <= 2 * len(self.arrays[-1]):
            merged = np.concatenate([self.arrays.pop(), self.arrays.pop()])
            merged.sort(kind="stable")
            self.arrays.append(merged)
        return seen


def seen_earlier(keys: np.ndarray) -> np.ndarray:
    """``Levels.add`` over keys in document order."""
    levels = Levels()
    return np.concatenate([levels.add(keys[i:i + BATCH]) for i in range(0, len(keys), BATCH)] or [np.empty(0, bool)])


class Runs(NamedTuple):
    """Runs of windows with one anchor: their text, first and last window, and keys of anchor and whole text."""
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    sums: np.ndarray


def _hashes(sums: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return mix64((sums[stop] - sums[first]) * powers(len(sums))[1][first] + (stop - first).astype(np.uint64))


def window_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    size = len(data)
    sums = np.r_[np.uint64(0), np.cumsum(VALUES[data] * powers(size + 1)[0][:size])]
    none = np.empty(0, np.int64)
    if size < LENGTH:
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64), sums)
    place = np.arange(size - SEED + 1)
    seeds = _hashes(sums, place, place + SEED)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, reach, need = (seeds & ~low) | place.astype(np.uint64), 1, LENGTH - SEED + 1
    while reach < need:
        step = min(reach, need - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.ones(size + 1, bool)
    for end in offsets[1:]:
        inside[max(0, end - LENGTH + 1):end] = False
    windows = np.flatnonzero(inside[:len(least)])
    anchors = (least[windows] & low).astype(np.int64)
    if not len(windows):
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64), sums)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    first, last = windows[starts], windows[np.r_[starts[1:] - 1, len(windows) - 1]]
    # anchors have small hashes; mixed again, they spread over all fragments
    return Runs(np.searchsorted(offsets, first, "right") - 1, first, last, mix64(seeds[anchors[starts]]),
                _hashes(sums, first, last + LENGTH), sums)


def _cut(ids: pa.Array, text: np.ndarray, number: np.ndarray, key: np.ndarray, other: np.ndarray, bits: int) -> Iterator[tuple]:
    """One row for each fragment of the keys; entries are in the order of the texts."""
    part = (key >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    names, at = np.unique(part[order], return_index=True)
    known = np.asarray(ids, np.int64)
    for name, own in zip(names.tolist(), np.split(order, at[1:])):
        high, low = np.divmod(number[own], 1 << 16)
        yield (name, known.tobytes(), np.bincount(text[own], minlength=len(known)).astype("<u4").tobytes(),
               low.astype("<u2").tobytes() + high.astype("<u2").tobytes(), narrow(key[own]), narrow(other[own]))


CUT = pa.schema([("fragment", pa.int32()), *((c, pa.binary()) for c in ("ids", "counts", "numbers", "keys", "others"))])
CUT_SQL = "fragment int, ids binary, counts binary, numbers binary, keys binary, others binary"
MARKS = pa.schema([("doc_id", pa.int64()), ("kind", pa.int32()), ("numbers", pa.list_(pa.int32()))])


def _in_order(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The entries of a fragment by document, then number: (doc, number, key, other)."""
    docs, numbers, keys, others = [], [], [], []
    for row in table.to_pylist():
        docs.append(np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], "<u4")))
        low, high = np.frombuffer(row["numbers"], "<u2").reshape(2, -1).astype(np.int64)
        numbers.append(high << 16 | low)
        keys.append(wide(row["keys"]))
        others.append(wide(row["others"] or row["keys"]))
    doc, number, key, other = map(np.concatenate, (docs, numbers, keys, others))
    order = np.lexsort((number, doc))
    return doc[order], number[order], key[order], other[order]


def _marks(doc: np.ndarray, number: np.ndarray, kind: np.ndarray) -> pa.Table:
    order = np.lexsort((number, kind, doc))
    doc, number, kind = doc[order], number[order], kind[order]
    starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (kind[1:] != kind[:-1])]) if len(doc) else np.empty(0, int)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(doc)].astype(np.int32)), pa.array(number.astype(np.int32)))
    return pa.Table.from_arrays([pa.array(doc[starts]), pa.array(kind[starts].astype(np.int32)), lists], schema=MARKS)


def _compared_runs(table: pa.Table) -> pa.Table:
    """Kind 1: runs whose whole text came earlier. Kind 0: the first of several texts around one anchor."""
    doc, number, anchor, whole = _in_order(table)
    seen = seen_earlier(mix64(anchor) ^ whole)
    _, at, times = np.unique(anchor[~seen], return_inverse=True, return_counts=True)
    several = np.zeros(len(doc), bool)
    several[~seen] = times[at] > 1
    marked = seen | several
    return _marks(doc[marked], number[marked], seen[marked])


def _compared_windows(table: pa.Table) -> pa.Table:
    """Kind 2: windows that came earlier."""
    doc, number, key, _ = _in_order(table)
    seen = seen_earlier(key)
    return _marks(doc[seen], number[seen], np.full(int(seen.sum()), 2))


def _compare(cut: DataFrame, how: Callable[[pa.Table], pa.Table], *kinds: int) -> DataFrame:
    """(doc, k...): per document the marked numbers of each kind."""
    marks = cut.groupBy("fragment").applyInArrow(how, "doc_id long, kind int, numbers array<int>")
    return marks.groupBy(F.col("doc_id").alias("doc")).agg(
        *[F.flatten(F.collect_list(F.when(F.col("kind") == k, F.col("numbers")))).alias(f"k{k}") for k in kinds])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of the values of a list column."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, starts, ends): every document with the byte spans that repeat earlier text.

    A byte belongs to a span if a string of 100 bytes around it also starts earlier: in a document
    with a smaller id, or further left in its own. Strings may overlap and are judged on the input;
    they never cross documents. Spans are maximal and in order. Null texts are empty. Ids should be
    unique and not null; ``docs`` should be a written table. Strings compare by hashes of 96 bits or more
    for runs and 48 bits beside the fragment's number for single windows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (size // FRAGMENT_BYTES).bit_length())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                found = window_runs(data, offsets)
                number = np.arange(len(found.text)) - np.searchsorted(found.text, found.text)
                cut = list(_cut(batch.column(0).slice(first, len(offsets) - 1), found.text, number, found.anchor, found.whole, bits))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*cut)) or [()] * 6, CUT.types)], schema=CUT)

    marked = rows.join(_compare(rows.mapInArrow(runs, CUT_SQL), _compared_runs, 0, 1), F.col("doc_id") == F.col("doc"), "left")

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns the numbers of runs into their first and last windows."""
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                part, found = batch.slice(first, len(offsets) - 1), window_runs(data, offsets)
                begin = np.searchsorted(found.text, np.arange(len(part)))
                columns = [part.column(0), part.column(1)]
                for kind in (2, 3):
                    row, number = _flat(part.column(kind))
                    at = begin[row] + number
                    ends = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
                    columns += [pa.ListArray.from_arrays(ends, pa.array((x[at] - offsets[row]).astype(np.int32)))
                                for x in (found.first, found.last)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "open_first", "open_last", "first", "last"])

    found = stage(marked.select("doc_id", "text", "k0", "k1").mapInArrow(
        located, "doc_id long, text string, open_first array<int>, open_last array<int>, first array<int>, last array<int>"), "runs")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                (row, begin), (_, last) = _flat(part.column(2)), _flat(part.column(3))
                sizes = last - begin + 1
                text, start = np.repeat(row, sizes), np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                sums = np.r_[np.uint64(0), np.cumsum(VALUES[data] * powers(len(data) + 1)[0][:len(data)])]
                key = _hashes(sums, offsets[text] + start, offsets[text] + start + LENGTH)
                cut = [(*c[:5], b"") for c in _cut(part.column(0), text, start, key, key, bits)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*cut)) or [()] * 6, CUT.types)], schema=CUT)

    some = found.where(F.size("open_first") > 0)
    single = _compare(some.select("doc_id", "text", "open_first", "open_last").mapInArrow(windows, CUT_SQL), _compared_windows, 2)
    rest = some.join(stage(single, "windows"), F.col("doc_id") == F.col("doc"), "left")
    kept = found.where(F.size("open_first") == 0).withColumn("k2", F.lit(None).cast("array<int>"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for first, last, single in zip(*(batch.column(c) for c in (2, 3, 4))):
                alone = np.array(single.as_py() or [], np.int64)
                begin = np.r_[np.array(first.as_py(), np.int64), alone]
                stop = np.r_[np.array(last.as_py(), np.int64), alone] + LENGTH
                order = np.argsort(begin, kind="stable")
                begin, stop = begin[order], np.maximum.accumulate(stop[order])
                new = np.flatnonzero(np.r_[True, begin[1:] > stop[:-1]]) if len(begin) else np.empty(0, int)
                starts.append(begin[new])
                ends.append(stop[np.r_[new[1:] - 1, len(begin) - 1]] if len(begin) else begin)
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(starts, lists), pa.array(ends, lists)],
                                             ["doc_id", "text", "starts", "ends"])

    columns = ["doc_id", "text", "first", "last", "k2"]
    return kept.select(*columns).union(rest.select(*columns)).mapInArrow(
        spans, "doc_id long, text string, starts array<long>, ends array<long>")


def removal_digest(found: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): what is left of each document without its spans."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(c) for c in (1, 2, 3))):
                data, starts, ends = text.as_py().encode(), starts.as_py(), ends.as_py()
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                rows.append((len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))] if rows else
                                             [batch.column(0), *[pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return found.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
