"""License notices in documents: named licenses, and text blocks that contain most words of a known notice.

Blocks and notices are joined as sets of words. The words of the notices are ordered by the number of documents that
have them, rarest first. A block that contains enough of a notice shares one of the notice's first words with it, so
only blocks with such a word meet the notice, and only if what both still have behind that word can suffice.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything that separates words, in lower-case text: ASCII but for digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names of licenses and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which licenses are granted: label, the kind of block that holds them, words.
NOTICES = [
    ("mit", "line", "Released under the MIT License"),
    ("apache-2.0", "line", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "line", "This work is licensed under the GNU General Public License, version 3"),
    ("cc-by-nc-4.0", "line", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "line", "Licensed under CC BY-SA 4.0"),
    ("mit", "paragraph",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
     "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2.0", "paragraph",
     "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at"),
    ("gpl", "paragraph",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation"),
    ("bsd", "paragraph",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met"),
]

#: Where the blocks of a kind end.
ENDS = {"line": r"\n", "paragraph": r"\n[\x20\t\r]*\n"}


def words(text: str | Column) -> Column:
    """The words of a text in lower case, in order; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def _places(phrase: str, label: str) -> Column:
    """(word, label) of each place of column ``words`` where the phrase stands."""
    parts = phrase.split()

    def here(word: Column, i: Column) -> Column:
        follows = [F.get("words", i + k) == part for k, part in enumerate(parts[1:], 1)]
        return F.when(reduce(lambda a, b: a & b, follows, word == parts[0]),
                      F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))

    none = F.array().cast("array<struct<word: bigint, label: string>>")
    found = F.filter(F.transform("words", here), lambda place: place.isNotNull())
    return F.when(F.array_contains("words", parts[-1]), found).otherwise(none)


def _common_order(texts: DataFrame, notices: list[tuple[str, str, str]]) -> list[str]:
    """The words of all notices, those in the fewest documents first."""
    own = sorted({w for *_, notice in notices for w in re.split(BETWEEN, notice.lower()) if w})
    counted = texts.select(F.explode(F.array_intersect(F.lit(own), words("text"))).alias("word")).groupBy("word").count()
    times = dict(map(tuple, counted.collect()))  # as many rows as the notices have words
    return sorted(own, key=lambda w: (times.get(w, 0), w))


def notice_blocks(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, percent: int = 80,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, label, share): each text block that contains ``percent`` hundredths of a notice's distinct words or more.

    No such block is missed. ``share`` is the part of the notice's words that the block contains. Blocks are lines or
    paragraphs, as the notice says. Null and empty texts have none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = _common_order(texts, notices)
    entries, least = [], {}
    for label, kind, notice in notices:
        own = sorted({w for w in re.split(BETWEEN, notice.lower()) if w}, key=order.index)
        need = math.ceil(len(own) * percent / 100)
        least[kind] = min(least.get(kind, need), need)
        entries += [F.struct(F.lit(kind).alias("kind"), F.lit(word).alias("word"), F.lit(label).alias("label"),
                             F.lit(len(own) - place).alias("left"), F.lit(need).alias("need"), F.lit(own).alias("notice"))
                    for place, word in enumerate(own[:len(own) - need + 1])]
    first_words = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    found = []
    for kind in least:
        blocks = (texts.select("doc_id", F.posexplode(F.split("text", ENDS[kind])).alias("block", "part"))
                  .select("doc_id", "block", F.array_intersect(F.lit(order), words("part")).alias("own"))
                  .where(F.size("own") >= least[kind]))
        met = blocks.select("*", F.posexplode("own").alias("at", "word")).join(
            F.broadcast(first_words.where(F.col("kind") == kind)), "word")
        met = met.where(F.least("left", F.size("own") - F.col("at")) >= F.col("need"))
        both = F.size(F.array_intersect("own", "notice"))
        found.append(met.where(both >= F.col("need")).select("doc_id", "block", "label", (both / F.size("notice")).alias("share"))
                     .groupBy("doc_id", "block", "label").agg(F.max("share").alias("share")).drop("block"))
    return reduce(DataFrame.union, found)


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES,
                 percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: where it names licenses, the labels of these names and of its notices, and a score.

    ``n_words`` counts words, ``n_base`` the places where a phrase stands, ``first_word`` and ``last_word`` are the least
    and greatest of these places, null without any. ``base_labels`` are the labels of the phrases, ``labels`` those of the
    notices too, both distinct, sorted and joined by commas. The score is the greatest share of a notice found in a
    block, 0.5 where licenses are only named, else 0.

    A null text counts as empty. Ids should be unique: rows that share an id, null included, share their notices.
    """
    found = (notice_blocks(docs, notices, percent, id_col, text_col).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set("label").alias("_notices"), F.max("share").alias("_share")))
    read = docs.select(F.col(id_col).alias("doc_id"), words(text_col).alias("words"))
    read = read.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.concat(*[_places(*p) for p in phrases.items()]).alias("places"))
    named = F.transform("places", lambda p: p["label"])
    joined = read.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    notices_found = F.coalesce("_notices", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["word"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, notices_found)), ",").alias("labels"),
        F.coalesce("_share", F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"))
