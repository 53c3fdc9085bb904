"""Mixing sources to target weights with exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.ranks import ranges_for, running_totals
from cardlake.session import stage

WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """(source, source_size, target): the words each source should give the mix.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take the
    ``weights`` in turn and share the words of all sources; no target exceeds ``max_epochs``
    times its source, and what lies above goes to the other sources by weight. In order of
    size over weight the capped sources come first, so running sums find the last of them.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    order = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    ranked = (per.withColumns({"weight": weight, "cap": cap})
              .withColumns({"_total": F.sum("source_size").over(every).cast("double"),
                            "_capped": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
                            "_weights": F.sum("weight").over(onward)})
              .withColumn("_full", F.col("cap") / F.col("weight") * F.col("_weights") + F.col("_capped") <= F.col("_total")))
    left = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("cap")).otherwise(0.0)).over(every)
    share = left * F.col("weight") / F.sum(F.when(~F.col("_full"), F.col("weight"))).over(every)
    return ranked.select("source", "source_size", F.when(F.col("_full"), F.col("cap")).otherwise(share).alias("target"))


def mix(docs: DataFrame, size: Column | None = None, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3,
        seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document with ``taken``: the words that the mix takes of it, repeats counted.

    Documents of a source are ordered by a seeded hash; the mix takes whole epochs of the
    source and then the documents up to the rest of its target, the last one in part, so a
    source gives its target to the word. A document is taken at most ``max_epochs`` times.
    ``size`` counts words by default (null text: 0). Documents of size 0 give nothing.
    Equal seeds give equal mixes. Repeated ids are separate documents.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)) if size is None else size
    sized = stage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.xxhash64(id_col, source_col, text_col).alias("row_key"),
                              words.cast("long").alias("size"),
                              F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_key")), "sized")
    placed = running_totals(sized, "source", "_key", F.col("size"), ranges_for(sized.count()), ("doc_id", "size", "row_key"))
    targets = source_targets(sized, weights, max_epochs).withColumnRenamed("source", "_source")
    budget = F.floor(F.col("target") + 1e-6)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", "row_key",
                    (epochs * F.col("size") + last).cast("long").alias("taken")))


def mixed_rows(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source",
               text_col: str = "text") -> DataFrame:
    """``docs`` as often as ``mix`` takes each; one taken in part counts as whole from half of its words.

    Rows of equal id, source and text are numbered, so that each meets one row of the mix. They meet by one key,
    so the texts are shuffled once.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    wanted = mix.where("size > 0").groupBy(F.col("row_key").alias("_row"), times.alias("_times")).agg(F.count("*").alias("_rows"))
    wanted = wanted.withColumn("_last", F.sum("_rows").over(Window.partitionBy("_row").orderBy("_times"))).where("_times > 0")
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return (docs.withColumn("_row", F.xxhash64(id_col, source_col, text_col)).withColumn("_nth", nth).join(wanted, "_row")
            .where("_nth > _last - _rows AND _nth <= _last")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))
