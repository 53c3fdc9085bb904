"""Set-similarity join of documents on word shingles with a vertically partitioned order.

The space of shingle hashes is cut into fragments. A document's set falls into one segment per
fragment; a task sees one fragment, in which a shingle counts once for each document that has it.
Each fragment counts alone in how many documents its shingles occur. That
gives one global order, rare shingles first, and leaves out most documents: one with more than
a fifth of its shingles to itself has no partner at a similarity of 0.8. For candidate pairs of
the rest, every fragment counts its partial overlap and the counts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.shingles import mix64, narrow, shingle_hashes, text_blocks, wide
from cardlake.session import stage

#: Text per fragment: one task sorts the shingles of about this much.
FRAGMENT_BYTES = 16 << 20
#: Inside a fragment 48 bits of the hash tell shingles apart, next to the bits that name the fragment.
KEY_BITS = 48
#: Counts of documents above this are one class of the global order.
MOST = 65_535
SEGMENTS = 4


def _binary(values: np.ndarray | bytes, ends: np.ndarray) -> pa.Array:
    """One binary value per row: ``ends`` are the byte positions between rows, 0 first."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def _values(column: pa.ChunkedArray, kind: str | type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column and the bytes in each row."""
    column = column.cast(pa.large_binary()).combine_chunks()
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
    return data.view(kind), np.diff(ends)


def _packed(row: np.ndarray, rows: int, doc: np.ndarray, keys: np.ndarray) -> list[pa.Array]:
    """``docs``, ``counts`` and ``keys`` per row of entries sorted by row and document."""
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (doc[1:] != doc[:-1])][:len(row)])
    places = np.arange(rows + 1)
    runs = 4 * np.searchsorted(row[first], places)
    return [_binary(doc[first].astype("<u4"), runs), _binary(np.diff(np.r_[first, len(row)]).astype("<u4"), runs),
            _binary(narrow(keys), 6 * np.searchsorted(row, places))]


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, document and key of each shingle that ``_packed`` stored."""
    keys, sizes = _values(table["keys"], np.uint8)
    return (np.repeat(np.arange(len(table)), sizes // 6),
            np.repeat(_values(table["docs"], "<u4")[0], _values(table["counts"], "<u4")[0]), wide(keys))


FRAGMENT = pa.schema([("fragment", pa.int32()), ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()),
                      ("docs", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())])
FRAGMENT_DDL = "fragment int, block long, ids array<long>, sizes binary, docs binary, counts binary, keys binary"
SHARED = FRAGMENT.append(pa.field("found", pa.binary()))
SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("weight", pa.float64()), ("keys", pa.list_(pa.int64()))])


def _fragments(docs: DataFrame, n: int, bits: int) -> DataFrame:
    """Blocks of documents cut into the fragments in which they have shingles.

    A row names only documents with shingles in it. Ids and set sizes are a row of their own
    for each block, which travels with any one fragment.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_hashes(data, offsets, n)
                sizes = np.array([len(s) for s in sets], np.int64)
                home = int(mix64(np.array([block], np.uint64))[0]) >> (64 - bits)
                yield pa.RecordBatch.from_pylist([{
                    "fragment": home, "block": block, "ids": batch.column(0).slice(first, len(sets)).to_pylist(),
                    "sizes": sizes.tobytes(), "docs": b"", "counts": b"", "keys": b""}], FRAGMENT)
                keys, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                part = (keys >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
                order = np.argsort(part, kind="stable")
                found, row = np.unique(part[order], return_inverse=True)
                rows = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array(np.full(rows, block)), pa.nulls(rows, FRAGMENT.field("ids").type),
                     pa.nulls(rows, pa.binary()), *_packed(row, rows, doc[order], keys[order])], schema=FRAGMENT)
                block += 1

    return docs.mapInArrow(cut, FRAGMENT_DDL)


def _shared(table: pa.Table) -> pa.Table:
    """Of one fragment, the shingles that several documents have, with the number of documents."""
    row, doc, keys = _entries(table)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]][:len(keys)])
    runs = np.diff(np.r_[starts, len(keys)])
    found = np.empty(len(keys), np.int64)
    found[order] = np.repeat(runs, runs)
    kept = found > 1
    row, found = row[kept], np.minimum(found[kept], MOST).astype("<u2")
    ends = np.searchsorted(row, np.arange(len(table) + 1))
    heads = table.select(["fragment", "block", "ids", "sizes"])
    columns = [*heads.columns, *_packed(row, len(table), doc[kept], keys[kept]), _binary(found, 2 * ends)]
    used = (np.diff(ends) > 0) | table["ids"].is_valid().to_numpy()
    return pa.table(columns, names=SHARED.names).filter(pa.array(used)).cast(SHARED)


def _sets(percent: int, bits: int):
    """Puts the segments of a block's documents together again, in the global order."""
    def joined(table: pa.Table) -> pa.Table:
        head = table.filter(table["ids"].is_valid())
        sizes = np.frombuffer(head["sizes"][0].as_py(), np.int64)
        row, docs, keys = _entries(table)
        # a fragment's number repeats the first bits of the hash, of which the keys lack 16
        top = table["fragment"].to_numpy().astype(np.uint64) >> np.uint64(max(0, bits - 16))
        keys = (keys | top[row] << np.uint64(KEY_BITS)).view(np.int64)
        found = _values(table["found"], "<u2")[0]
        shared = np.bincount(docs, minlength=len(sizes))
        kept = (100 * shared >= percent * sizes) & (sizes > 0)
        weight = np.bincount(docs, np.log(found), minlength=len(sizes)) / np.maximum(sizes, 1)
        own = np.flatnonzero(kept[docs])
        own = own[np.lexsort((keys[own], found[own], docs[own]))]
        ends = np.r_[0, np.cumsum(np.where(kept, shared, 0))].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[own]), mask=pa.array(~kept))
        ids = head["ids"].combine_chunks().flatten()
        return pa.Table.from_arrays([ids, pa.array(sizes), pa.array(weight), lists], schema=SETS)
    return joined


def _enough(both: Column, n: Column, other: Column, percent: int) -> Column:
    """Whether sets of sizes n and other that share ``both`` shingles reach the similarity."""
    return (100 + percent) * both >= percent * (n + other)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that reach the similarity: partial overlaps per segment, summed."""
    pairs = stage(pairs.distinct(), "pairs")
    used = stage(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "used")
    part = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))
    segments = (sets.join(used, "doc", "left_semi").select("doc", "n", "keys", part.alias("part"))
                .select("doc", "n", "part", F.filter("keys", lambda k: k.bitwiseAND(F.lit(SEGMENTS - 1)) == F.col("part")).alias("keys")))
    a = segments.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), "part", F.col("keys").alias("keys_a"))
    b = segments.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), "part", F.col("keys").alias("keys_b"))
    partial = (pairs.join(a, "a").join(b, ["b", "part"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("keys_a", "keys_b")).alias("both")))
    return (partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))
            .where(_enough(F.col("both"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text", fragment_bits: int | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when the Jaccard similarity of their distinct ``n``-word shingles is at
    least ``percent`` hundredths; words are runs of anything but ASCII white space, A-Z in lower
    case. Fewer words are one shingle, and a null or empty text links with nothing. The component
    is the smallest id reachable by links. No link between groups is missed: equal sets become
    one, every shingle in the first positions of the order then proposes its commonest document
    as a partner for the others, and pairs that are still in different groups are all compared.
    Rows with one id count as one document; a null id stays alone. Other columns are ignored.
    ``docs`` should be a written table, so that a repeated task sees the same rows. There are
    2 ** ``fragment_bits`` fragments, by default as many as the text needs; the result is the same.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if fragment_bits is None:
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        fragment_bits = max(6, (size // FRAGMENT_BYTES).bit_length())
    cut = _fragments(rows, n, fragment_bits)
    shared = cut.groupBy("fragment").applyInArrow(
        _shared, FRAGMENT_DDL + ", found binary")
    every = stage(shared.groupBy("block").applyInArrow(
        _sets(percent, fragment_bits), "doc_id long, n_shingles long, weight double, keys array<long>"), "sets")

    # documents without a shingle of their own and with equal sets become one
    some = every.where(F.col("keys").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "weight", "keys",
        F.when(F.size("keys") == F.col("n_shingles"), F.xxhash64("keys")).alias("copy"))
    first = stage(some.where(F.col("copy").isNotNull()).groupBy("copy").agg(F.min("doc").alias("first")), "copies")
    member = some.select("doc", "copy").join(first, "copy").select("doc", "first")
    later = member.where(F.col("doc") != F.col("first")).select("doc")
    sets = stage(some.drop("copy").join(later, "doc", "left_anti"), "distinct")

    # left: how many shingles a set still has from this position of the global order on
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    place = F.posexplode(F.slice("keys", F.lit(1), F.size("keys") - least + 1))
    postings = stage(sets.select("doc", "n", "weight", F.size("keys").alias("left"), place.alias("at", "key"))
                     .select("key", "doc", "n", "weight", (F.col("left") - F.col("at")).alias("left")), "postings")
    head = F.max(F.struct("weight", "doc", "n", "left"))
    heads = stage(postings.groupBy("key").agg(head.alias("head"), F.min("doc").alias("low"), F.max("doc").alias("high"))
                  .where("low < high").select("key", F.col("head.doc").alias("to"), F.col("head.n").alias("n_to"),
                                              F.col("head.left").alias("left_to")), "heads")
    possible = _enough(F.least("left", "left_to"), F.col("n"), F.col("n_to"), percent)
    pair = [F.least("doc", "to").alias("a"), F.greatest("doc", "to").alias("b")]
    links = stage(_linked(postings.join(heads, "key").where((F.col("doc") != F.col("to")) & possible).select(*pair),
                          sets, percent), "links")

    # what the commonest documents have not joined is compared in full
    groups = connected_components(links).withColumnRenamed("component", "group")
    grouped = stage(postings.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                    .withColumn("group", F.coalesce("group", "doc")).drop("weight"), "postings")
    lead = heads.select("key", F.col("to").alias("node")).join(groups, "node", "left").select(
        "key", F.coalesce("group", "node").alias("lead"))
    apart = stage(grouped.join(stage(lead, "leads"), "key").where(F.col("group") != F.col("lead")).drop("lead"), "apart")
    others = grouped.select("key", F.col("doc").alias("to"), F.col("n").alias("n_to"), F.col("left").alias("left_to"),
                            F.col("group").alias("group_to"))
    rest = apart.join(others, "key").where((F.col("group") != F.col("group_to")) & possible).select(*pair)
    found = connected_components(links.union(_linked(rest, sets, percent)))

    member = member.withColumnsRenamed({"doc": "doc_id"})
    return (every.select("doc_id", "n_shingles").join(stage(member.distinct(), "members"), "doc_id", "left")
            .withColumn("node", F.coalesce("first", "doc_id")).join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
