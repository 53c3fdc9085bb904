"""Near-duplicate vectors by lattice hashing.

A table of the index projects unit vectors to eight random directions and rounds them to the
E8 lattice. Each vector is filed under its nearest lattice point and the next nearest ones, so
vectors that a cell border parts still meet. Whatever shares a cell is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.shingles import mix64, sequence
from cardlake.session import stage

#: Rows of a cell that meet in one comparison: two blocks of this many.
BLOCK = 1024


def _candidates(x: np.ndarray) -> Iterator[np.ndarray]:
    """The two nearest points with whole coordinates and an even sum, for each row."""
    near = np.rint(x)
    error = x - near
    step = np.where(error < 0, -1.0, 1.0)
    worst = np.argsort(-np.abs(error), axis=1)
    odd = (near.sum(1) % 2 != 0)
    rows = np.arange(len(x))

    def moved(*columns: np.ndarray) -> np.ndarray:
        point = near.copy()
        for column in columns:
            point[rows, column] += step[rows, column]
        return point

    single, other, double = moved(worst[:, 0]), moved(worst[:, 1]), moved(worst[:, 0], worst[:, 1])
    yield np.where(odd[:, None], single, near)
    yield np.where(odd[:, None], other, double)


def lattice_points(x: np.ndarray, cells: int) -> np.ndarray:
    """Twice the coordinates of ``cells`` (at most 4) near E8 points of each row, nearest first."""
    points = np.stack([*_candidates(x), *(p + 0.5 for p in _candidates(x - 0.5))], axis=1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(2), axis=1)[:, :cells]
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], 1)).astype(np.int64)


def cell_keys(units: np.ndarray, tables: int, cells: int, width: float, seed: int) -> np.ndarray:
    """For each unit vector the sorted keys of its ``tables * cells`` lattice cells."""
    keys = []
    for table in range(tables):
        random = np.random.default_rng([seed, table, units.shape[1]])
        directions, shift = random.normal(size=(units.shape[1], 8)), random.random(8)
        points = lattice_points(units @ directions / width + shift, cells)
        keys.append(mix64((points.astype(np.uint64) * sequence(8, 3)).sum(2) + np.uint64(table)))
    return np.sort(np.concatenate(keys, axis=1).view(np.int64), axis=1)


def _filed(tables: int, cells: int, width: float, seed: int):
    """Adds the cell keys and the unit vector, as doubles, of usable vectors; the others go."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copy, first, copies, vectors = batch.columns
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                own = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
                top = np.abs(own).max(1, keepdims=True)
                good = np.flatnonzero(np.isfinite(top[:, 0]) & (top[:, 0] > 0))
                units = own[good] / top[good]
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                keys = cell_keys(units, tables, cells, width, seed)
                at = pa.array(rows[good])
                yield pa.RecordBatch.from_arrays(
                    [first.take(at), copies.take(at), pa.array([u.tobytes() for u in units], pa.binary()),
                     pa.array(list(keys), pa.list_(pa.int64()))], ["id", "copies", "unit", "cells"])
    return file


FOUND = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())])


def _compared(threshold: float):
    """Links inside cells: for each linked vector how many others, and the least id it reaches there."""
    def compare(table: pa.Table) -> pa.Table:
        cell, low, high, block, ids, copies = (table.column(c).to_numpy() for c in ("cell", "low", "high", "block", "id", "copies"))
        units = table.column("unit").combine_chunks()
        cells = table.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((high, low, cell))
        change = (np.diff(cell[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
        out = [np.empty((0, 3), np.int64)]
        for own in np.split(order, np.flatnonzero(change) + 1):
            if len(own) < 2:
                continue
            u = np.frombuffer(b"".join(units.take(pa.array(own)).to_pylist()), float).reshape(len(own), -1)
            near = u @ u.T >= threshold
            np.fill_diagonal(near, False)
            if low[own[0]] != high[own[0]]:  # pairs inside a block meet where low and high are equal
                near &= block[own][:, None] != block[own]
            if not near.any():
                continue
            some = np.flatnonzero(near.any(0))
            near, own = near[np.ix_(some, some)], own[some]
            # a pair counts in the first cell that it shares
            keys = cells[own]
            names, at, times = np.unique(np.where(keys < cell[own[0]], keys, cell[own[0]]), return_inverse=True, return_counts=True)
            shared = np.zeros((len(own), len(names)), np.float32)
            shared[np.arange(len(own))[:, None], at.reshape(keys.shape)] = 1
            met = shared[:, (names < cell[own[0]]) & (times > 1)]
            links = (near & (met @ met.T == 0)) @ copies[own]
            least, before = ids[own], None
            while before is None or (least != before).any():
                before = least
                least = np.minimum(least, np.where(near, least, np.iinfo(np.int64).max).min(1))
            out.append(np.stack([ids[own], links, least], 1))
        return pa.Table.from_arrays([pa.array(c) for c in np.concatenate(out).T], schema=FOUND)
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = 10, cells: int = 2,
                           width: float = 1.4, seed: int = 0, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row per vector.

    Vectors link at a cosine of ``threshold`` or more. Two at a cosine of 0.95 miss each other in
    all default cells about once in 500 times, at 0.975 about once in ten million. Narrower cells
    and more tables suit larger corpora. Equal vectors are compared once and counted apiece. Cells
    of more than ``BLOCK`` vectors are compared block by block, so no task gets a whole hot cell.
    Null, empty and zero vectors and those with null or non-finite components link with nothing;
    vectors of different lengths do not link. Ids should be unique and not null.
    """
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0),
        F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    keyed = rows.withColumn("copy", F.when(usable, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    firsts = stage(keyed.where(usable).groupBy("copy").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "copies")
    one = (keyed.join(firsts, "copy").where(F.col("vec_id") == F.col("first"))
           .select("copy", "first", "copies", "vector"))
    filed = stage(one.mapInArrow(_filed(tables, cells, width, seed), "id long, copies long, unit binary, cells array<long>"), "filed")

    placed = filed.select("id", "copies", "unit", "cells", F.explode("cells").alias("cell"))
    crowded = stage(filed.select(F.explode("cells").alias("cell")).groupBy("cell").count().where(F.col("count") > BLOCK)
                    .select("cell", "count", F.ceil(F.col("count") / BLOCK).alias("blocks")), "crowded")
    blocks = F.coalesce("blocks", F.lit(1))
    met = (placed.join(crowded.drop("count"), "cell", "left").withColumn("blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    # a row of a crowded cell is there once for each of its blocks
    copied = crowded.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[0] or 0
    bundles = max(64, (filed.count() * tables * cells + copied) // 10_000)
    found = stage(met.withColumn("bundle", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(bundles)))
                  .select("bundle", "cell", "low", "high", "block", "id", "copies", "unit", "cells")
                  .groupBy("bundle").applyInArrow(_compared(threshold), "id long, links long, least long"), "found")
    groups = connected_components(found.select("id", "least"))
    links = stage(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "counts")
    # copies of a vector link with each other too
    member = keyed.join(firsts, "copy", "left").join(links, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "vec_id")
    return member.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
