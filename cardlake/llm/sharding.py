"""Placement of documents on shards by a weighted hash tree of regions, racks and shards.

At each level every child of the current node draws ``-ln(u) / weight`` from a hash of the
document's key and the child's name, and the smallest draw wins. A child's draw depends on
nothing but its own name and weight, so a changed weight only moves documents into or out of
the subtree that holds it; all other draws keep their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.ranks import ranges_for, running_totals
from cardlake.session import stage

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """A tree of ``shards`` shards of weight 1, filled region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region{rack // racks_per_region}", {})
        region.setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own: rows move nowhere but into it."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _winner(key: Column, children: Column) -> Column:
    """The name of the child with the smallest weighted draw; ties go to the smaller name."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))
    return F.array_min(F.transform(children, draw))["name"]


def place(key: Column, tree: Tree) -> Column:
    """The shard of ``key``; a null key has a fixed shard like any other value.

    Shards and subtrees of weight 0 take nothing.
    """
    def listed(weights: dict[str, float]) -> Column:
        return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight"))
                         for name, w in sorted(weights.items()) if w > 0])

    racks = {r: {f"{r}/{k}": sum(s.values()) for k, s in racks.items()} for r, racks in tree.items()}
    shards = {f"{r}/{k}": {str(s): w for s, w in s.items()} for r, racks in tree.items() for k, s in racks.items()}
    regions = {r: sum(w.values()) for r, w in racks.items()}
    if not any(w > 0 for w in regions.values()):
        raise ValueError("the tree needs a shard of positive weight")

    def below(level: dict[str, dict[str, float]]) -> Column:
        return F.create_map(*[x for name, w in level.items() if sum(w.values()) > 0 for x in (F.lit(name), listed(w))])

    region = _winner(key, listed(regions))
    rack = _winner(key, F.element_at(below(racks), region))
    return _winner(key, F.element_at(below(shards), rack)).cast("int")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its shard, its slot there and its shard in the ``grown`` tree.

    ``size`` is the text's UTF-8 length plus 1 (null text: 1) and ``text_crc32`` its CRC-32
    (null text: that of no bytes). Slots number a shard's documents from 0 without gaps.
    Repeated ids share a shard and get different slots; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stage(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sized")
    placed = sized.withColumns({
        "shard": place(F.col("doc_id"), tree), "grown_shard": place(F.col("doc_id"), grown),
        "_key": F.xxhash64("doc_id", "text_crc32", "size")})
    return running_totals(placed, "shard", "_key", F.lit(1), ranges_for(sized.count()), ("doc_id",), "slot").drop("_key")
