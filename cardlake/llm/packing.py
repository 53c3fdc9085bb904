"""Packing tokenised documents into sequences of a fixed length by minimum bin slack.

How full the sequences get depends only on how many pieces there are of each length, and
there are at most ``capacity`` lengths. So the plan is made from that histogram, whose size
does not grow with the corpus, and Spark then numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.ranks import ranges_for, running_totals
from cardlake.session import stage

END = b"\0\0\0\0"
#: Beyond this many words (about 250 bytes each) a worker forgets those that the texts at hand do not have.
REMEMBERED = 3 << 18
#: Plain words, one a line: letters that lower-casing and normalising treat one by one, then marks that the tokenizer splits off.
PLAIN = re.compile(r"^(([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.;:!?|#$%&*]*))$", re.MULTILINE)
#: Characters of text whose new words are learnt together; a longer text is a group of its own.
GROUP = 1 << 21
#: What Python takes for white space and the tokenizer does not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
SPACES = re.compile(r"[^\S\x1c-\x1f]+")


class WordIds:
    """White-space separated words to their ids as little-endian 32-bit bytes.

    The tokenizer drops white space and merges nothing across it, so a text's ids are its
    words' ids in a row. Most new words are plain; their lower-case letters skip the costly
    normaliser and splitter and go to the same merges, many in one call. Ids at which a word
    ends tell them apart again.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.ids: dict[str, bytes] = {}
        self.tokenizer, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; new words of all ``texts`` are learnt first."""
        split = [SPACES.split(t.strip(" ")) if SEPARATORS.search(t) else t.split() for t in texts]
        needed = set(chain.from_iterable(split))
        if len(self.ids) > REMEMBERED:
            self.ids = {word: self.ids[word] for word in needed & self.ids.keys()}
        if new := needed.difference(self.ids):
            self.learn(new)
        return (b"".join(map(self.ids.__getitem__, words)) for words in split)

    def learn(self, words: set[str]) -> None:
        plain = PLAIN.findall("\n".join(words))
        self.encode(words.difference(word for word, _, _ in plain))
        self.encode({marks for _, _, marks in plain}.difference(self.ids))
        cores = list({letters.lower() for _, letters, _ in plain}.difference(self.ids))
        ids = np.array(self.letters.encode_batch_fast([" ".join(cores)], add_special_tokens=False)[0].ids, "<u4")
        coded, ends = ids.tobytes(), ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
        self.ids.update(zip(cores, map(coded.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        for word, letters, marks in plain:
            self.ids[word] = self.ids[letters.lower()] + self.ids[marks]

    def encode(self, words: set[str]) -> None:
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(list(words), add_special_tokens=False)):
            self.ids[word] = np.array(coded.ids, "<u4").tobytes()


@functools.cache
def word_ids(path: str) -> WordIds:
    """One table for all tasks of a worker process."""
    return WordIds(path)


def text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``GROUP`` characters; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP:
            yield group
            group, size = [], 0
    yield group


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents cut into pieces of ``capacity`` ids.

    A document is its text's ids and then id 0, so a null or empty text is one piece of
    length 1. Only the last piece of a document may be shorter.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            rows = []
            texts = chain.from_iterable(map(words.of, text_groups(batch.column(1))))
            for doc, ids in zip(batch.column(0).to_pylist(), texts):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Bins(NamedTuple):
    """``count`` equal sequences from number ``first`` on, each holding ``lengths``."""
    first: int
    count: int
    lengths: tuple[int, ...]


def fullest(available: dict[int, int], room: int) -> list[int]:
    """The multiset of available lengths with the largest sum of at most ``room``.

    Bit s of ``reached`` says that a subset sums to s. Copies of a length are added in
    doubling groups; the states kept for each group lead back to the subset.
    """
    full, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        copies, group = min(available[length], room // length), 1
        while copies and not reached >> room & 1:
            group = min(group, copies)
            steps.append((reached, length, group))
            reached |= reached << (length * group) & full
            copies -= group
            group *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * group
            total -= length * group
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Sequences for ``counts`` pieces of each length.

    Each sequence starts with the longest piece left and takes the fullest combination for
    the rest of its room; the same combination is used as often as its pieces last.
    """
    left = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan, first = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *fullest({x: n for x, n in left.items() if n}, capacity - longest)]
        left[longest] += 1
        need = {x: lengths.count(x) for x in set(lengths)}
        count = min(left[x] // n for x, n in need.items())
        plan.append(Bins(first, count, tuple(lengths)))
        first += count
        for x, n in need.items():
            left[x] -= count * n
            if not left[x]:
                del left[x]
    return plan


def places(plan: list[Bins]) -> dict[int, np.ndarray]:
    """For each length, rows (number from which the row holds, first sequence, copies in each, offset)."""
    rows, taken = defaultdict(list), defaultdict(int)
    for bins in plan:
        offset = 0
        for length in dict.fromkeys(bins.lengths):
            copies = bins.lengths.count(length)
            rows[length].append((taken[length], bins.first, copies, offset))
            taken[length] += bins.count * copies
            offset += copies * length
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written ``pieces`` with doc_id, piece and length.

    The driver gets one count for each length, ``capacity`` rows at most.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = places(plan_bins(counts, capacity))
    keyed = pieces.withColumn("_key", F.xxhash64("doc_id", "piece"))
    numbered = running_totals(keyed, "length", "_key", F.lit(1), ranges_for(sum(counts.values())),
                              ("doc_id", "piece"), "_number").drop("_key")

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for x in np.unique(length):
                rows, own = table[int(x)], np.flatnonzero(length == x)
                start, first, copies, at = rows[np.searchsorted(rows[:, 0], number[own], "right") - 1].T
                nth = number[own] - start
                sequence[own], offset[own] = first + nth // copies, at + nth % copies * x
            kept = batch.select([c for c in batch.schema.names if c != "_number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return numbered.select(*pieces.columns, "_number").mapInArrow(put, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    ``tokenizer`` is a tokenizer file that all executors can read; by default the word
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stage(token_pieces(docs, path, capacity), "pieces"), capacity)
