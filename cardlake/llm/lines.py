"""Removal of lines that repeat, exactly or nearly, across documents.

A line is known by its normalised words. Its SimHash is made in blocks: the words of each short stretch vote on the bits of
a block. An edit spoils only the few blocks around it, and a line keeps more blocks than edits can spoil, so similar lines
always have some block in common. Lines that share a block in about the same place meet in a task. Most of them do so by chance, so first
only short sketches of them are compared. Where those allow it, edit similarity is checked on the words of the lines, and each
connected group keeps its first occurrence.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.shingles import mix64, powers, text_blocks, word_hashes
from cardlake.session import stage

#: Small letters for capitals, 0 for digits, and blanks for other ASCII marks but line breaks.
NORMAL = np.arange(256, dtype=np.uint8)
NORMAL[65:91] += 32
NORMAL[48:58] = 48
NORMAL[[b for b in range(128) if b != 10 and not chr(b).isalnum()]] = 32
#: Words that make a block, fewer where edits could spoil all blocks of so many words.
WIDTH = 2
#: Words are counted in this many buckets by their hash, to tell common ones from rare ones.
BUCKETS = 1 << 16
#: Words per fragment of the blocks: one task sorts the blocks of lines with about so many words.
FRAGMENT_WORDS = 1 << 22
#: The most words before or after a block that are counted.
FAR = (1 << 16) - 1
#: A block of a line: the low bits of its hash, the words before and after it, and the line.
ENTRY = np.dtype([("block", "<u4"), ("before", "<u2"), ("after", "<u2"), ("line", "<i8")])
#: Where more lines share a block, they are dealt into cells of about this many, and every two cells meet by themselves.
CROWD = 5000
#: Rows of lines that one task compares.
PART = 50_000
#: Pairs that a task looks at together.
PAIRS = 1 << 18
#: Bits that tell which lines must be spelled out; a few others share theirs.
MARKS = 1 << 26


def _starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the lines of all texts start."""
    breaks = np.flatnonzero(data == 10) + 1
    return np.union1d(offsets[:-1], breaks[breaks < len(data)]) if len(data) else np.empty(0, np.int64)


def _hashed(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each stretch of words."""
    up, down = powers(len(words) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(words * up[:len(words)])]
    return mix64((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def line_hashes(data: np.ndarray, offsets: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, number, hash) of each line that is not blank; lines of marks only are known by their marks.

    The words of each of ``BUCKETS`` are counted into ``times``.
    """
    starts = _starts(data, offsets)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    text = np.searchsorted(offsets, starts, "right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[text]
    # a line break right before the next text has an empty line behind it, which has no words
    stops = np.r_[starts[1:], len(data)]
    words, ends = word_hashes(NORMAL[data], np.r_[starts, len(data)])
    begins = np.r_[0, ends[:-1]]
    whole, kept = _hashed(words, begins, ends), ends > begins
    if times is not None:
        times += np.bincount((words % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    for i in np.flatnonzero(~kept & (stops - starts > 1)):
        if marks := data[starts[i]:stops[i]].tobytes().split():
            whole[i], kept[i] = int.from_bytes(blake2b(b" ".join(marks), digest_size=8).digest()), True
    return text[kept], number[kept], whole[kept].view(np.int64)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, number, line) of each line that is not blank. Rows without a doc tell, for a bucket of words (number), how
    many words of it a task has seen (line), so that texts are read once for both."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, times = ["doc", "number", "line"], np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                text, number, whole = line_hashes(data, offsets, times)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + text)), pa.array(number), pa.array(whole)], columns)
        own = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(own), pa.int64()), pa.array(own), pa.array(times[own])], columns)
    return docs.mapInArrow(cut, "doc long, number long, line long")


def _distinct_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, sizes, words) of the distinct lines with words; ``words`` has the word hashes of all of them in a row."""
    starts = _starts(data, offsets)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    words, ends = word_hashes(NORMAL[data], np.r_[starts, len(data)])
    begins = np.r_[0, ends[:-1]]
    whole, size = _hashed(words, begins, ends), ends - begins
    kept = np.zeros(len(size), bool)
    kept[np.unique(whole, return_index=True)[1]] = True
    kept &= size > 0
    return whole[kept].view(np.int64), size[kept], words[np.repeat(kept, size)]


def word_counts(counted: DataFrame) -> np.ndarray:
    """How many words of each bucket all texts have, 1 at least. The driver gets ``BUCKETS`` counts."""
    found = counted.groupBy("number").agg(F.sum("line").alias("times")).toArrow()
    counts = np.ones(BUCKETS)
    counts[found.column("number").to_numpy()] = found.column("times").to_numpy()
    return counts


def _majority(words: np.ndarray, runs: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The bits that more than half of the ``count`` words of each run have."""
    # every width-th bit is counted at once, in a number of that many bits
    width = 8 if count.max() < 256 else 32
    ones, number = np.uint64(sum(1 << i for i in range(0, 64, width))), np.dtype(f"u{width // 8}")
    half, bits = (count // 2).astype(number)[:, None], np.zeros(len(runs), np.uint64)
    for k in range(width):
        votes = np.add.reduceat(words >> np.uint64(k) & ones, runs).view(number).reshape(len(runs), -1)
        bits |= (votes > half).astype(number).view(np.uint64).ravel() << np.uint64(k)
    return bits


@functools.cache
def blocks_needed(size: int, percent: int) -> list[int]:
    """How many blocks of 1 to ``WIDTH`` words a line of ``size`` words needs, so that edits leave one of them.

    An edit spoils as many blocks as a block has words, and one less for a word that only the longer line has. The longer
    line of a pair tells how many edits there may be, and how many words a block has.
    """
    longer = np.arange(size, size * 100 // percent + 1)
    edits = longer * (100 - percent) // 100
    width = np.minimum(WIDTH, longer // (edits + 1))
    spoilt = width * edits - (longer - size)
    return [int(np.max(spoilt + 1, where=(width == w) & (edits > 0), initial=0)) for w in range(1, WIDTH + 1)]


def signature_blocks(size: np.ndarray, words: np.ndarray, percent: int, bits_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """(line, block, words before it, words after it): the SimHash blocks of each line that can have edits.

    Each stretch of ``WIDTH`` words is a block. All lines put their blocks in the same order, those that say most (``bits_of``)
    first, and keep one more from the start than edits can spoil, and all that are equal to the last one. So of similar lines
    both keep some block that edits spare, in the place where it stands.
    """
    lengths, known = np.unique(size, return_inverse=True)
    needed = np.array([blocks_needed(x, percent) for x in lengths.tolist()], np.int64).reshape(-1, WIDTH)[known]
    says, starts = np.rint(4 * bits_of).astype(np.uint64)[(words % np.uint64(BUCKETS)).astype(np.int64)], np.cumsum(size) - size
    found = [(np.empty(0, np.int64),) * 4]
    for width in range(1, WIDTH + 1):
        lines = np.flatnonzero(needed[:, width - 1])
        if not len(lines):
            continue
        count = size[lines] - width + 1
        firsts = np.cumsum(count) - count
        line = np.repeat(np.arange(len(lines)), count)
        begins = np.arange(len(line)) + np.repeat(starts[lines] - firsts, count)
        names = mix64(sum(words[begins + k] for k in range(width)))
        rare = np.minimum(sum(says[begins + k] for k in range(width)), np.uint64(511))
        place = line.astype(np.uint64) << np.uint64(40) | (np.uint64(511) - rare) << np.uint64(31) | names >> np.uint64(33)
        last = np.sort(place)[firsts + np.minimum(needed[lines, width - 1], count) - 1]
        own = np.flatnonzero(place <= last[line])
        line, begins = lines[line[own]], begins[own]
        spelled = words[(begins[:, None] + np.arange(width)).ravel()]
        bits = _majority(spelled, np.arange(0, len(spelled), width), np.full(len(own), width))
        before = begins - starts[line]
        found.append((line, mix64(bits + np.uint64(width)).view(np.int64), before, size[line] - before - width))
    return tuple(np.concatenate(x) for x in zip(*found))


def _new_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, sizes, words) of the distinct lines of a task, block by block; a line comes only once."""
    seen = np.empty(0, np.int64)
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            lines, size, words = _distinct_lines(data, offsets)
            new = ~np.isin(lines, seen)
            seen = np.concatenate([seen, lines[new]])
            yield lines[new], size[new], words[np.repeat(new, size)]


def _filed(percent: int, bits_of: np.ndarray, fragment_bits: int):
    """The blocks of a task's lines, packed by the first bits of their hashes."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, size, words in _new_lines(batches):
            line, block, before, after = signature_blocks(size, words, percent, bits_of)
            fragment = (block.view(np.uint64) >> np.uint64(64 - fragment_bits)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            found, first = np.unique(fragment[order], return_index=True)
            entries = np.empty(len(order), ENTRY)
            entries["block"], entries["line"] = block[order] & 0xFFFFFFFF, lines[line[order]]
            entries["before"], entries["after"] = np.minimum(before[order], FAR), np.minimum(after[order], FAR)
            rows = [part.tobytes() for part in np.split(entries, first[1:])][:len(found)]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(rows, pa.binary())], ["fragment", "entries"])
    return file


def _met(percent: int):
    """(group, line): lines that share a block where edits can have left it; the least of them names the group.

    The words before a block, those after it and both together differ by no more than the edits. So the lines of a block are
    put in order by each of these, and fall apart where the next one is too far away.
    """
    def meet(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY)
        group = entries["block"].astype(np.int64)
        for count in (lambda e: e["before"].astype(np.int64) + e["after"], lambda e: e["before"], lambda e: e["after"]):
            where = count(entries).astype(np.int64)
            order = np.argsort(group << 17 | where)
            entries, group, where = entries[order], group[order], where[order]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
            size = entries["before"].astype(np.int64) + entries["after"] + WIDTH
            longest = np.repeat(np.maximum.reduceat(size, first), np.diff(np.r_[first, len(group)])) if len(group) else size
            edits = np.where(longest < FAR, longest * (100 - percent) // 100, 2 * FAR)
            new = np.r_[True, (group[1:] != group[:-1]) | (np.diff(where) > edits[1:])][:len(group)]
            first = np.flatnonzero(new)
            times = np.diff(np.r_[first, len(group)])
            least, most = (f.reduceat(entries["line"], first) if len(first) else first for f in (np.minimum, np.maximum))
            several = np.repeat(least < most, times)
            entries, group = entries[several], np.repeat(np.arange(len(first)), times)[several]
        pairs = np.unique(np.stack([np.repeat(least, times)[several], entries["line"]], 1), axis=0)
        return pa.table({"group": pa.array(pairs[:, 0]), "line": pa.array(pairs[:, 1])})
    return meet


def _odd_words(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A sketch of each line: 256 bits, each of which tells whether an odd number of the line's words (32 bits each) fall on it."""
    bit, lane = np.uint64(1) << (words & np.uint32(63)).astype(np.uint64), words >> 6 & 3
    return np.stack([np.bitwise_xor.reduceat(np.where(lane == k, bit, np.uint64(0)), begins) for k in range(4)], 1)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct line of a task with its number of words and its sketch."""
    for lines, size, words in _new_lines(batches):
        odd = _odd_words((words >> np.uint64(32)).astype("<u4"), np.cumsum(size) - size) if len(size) else np.empty((0, 4), np.uint64)
        sketches = pa.Array.from_buffers(pa.binary(32), len(lines), [None, pa.py_buffer(np.ascontiguousarray(odd))])
        yield pa.RecordBatch.from_arrays([pa.array(lines), pa.array(size), sketches.cast(pa.binary())], ["line", "size", "odd"])


def line_marks(lines: DataFrame) -> np.ndarray:
    """``MARKS`` bits, of which each of ``lines`` (line) sets one. The driver gets no more than these bits."""
    place, bit = F.expr(f"shiftright(line & {MARKS - 1}, 6)"), F.expr("shiftleft(1L, cast(line & 63 AS int))")
    found = lines.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return marks


def _spelled(marks: np.ndarray):
    """Each distinct line of a task that has its bit in ``marks``, with 32 bits for each of its words."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, size, words in _new_lines(batches):
            marked = (marks[(lines & MARKS - 1) >> 6] >> (lines & 63) & 1).astype(bool)
            lines, size, words = lines[marked], size[marked], words[np.repeat(marked, size)]
            offsets = np.r_[0, 4 * np.cumsum(size)].astype(np.int64)
            short = np.ascontiguousarray((words >> np.uint64(32)).astype("<u4"))
            spelled = pa.Array.from_buffers(pa.large_binary(), len(lines), [None, pa.py_buffer(offsets), pa.py_buffer(short)])
            yield pa.RecordBatch.from_arrays([pa.array(lines), spelled.cast(pa.binary())], ["line", "words"])
    return spell


def _edits(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, most: int) -> np.ndarray:
    """The edit distance of each row of ``a`` to the same row of ``b`` if it is at most ``most``, else something larger.

    Only the diagonals within ``most`` of the main one are computed, for all rows at once.
    """
    width, far = 2 * most + 1, np.int32(1 << 28)
    steps, rows = np.arange(width, dtype=np.int32), np.arange(len(a))
    padded = np.zeros((len(b), b.shape[1] + a.shape[1] + width), b.dtype)
    padded[:, most:most + b.shape[1]] = b
    last = np.tile(np.where(steps >= most, steps - most, far), (len(a), 1))
    out = np.full(len(a), far)
    end, stops = size_b - size_a + most, set(size_a.tolist())
    for i in range(a.shape[1] + 1):
        if i in stops:
            done = np.flatnonzero((size_a == i) & (end >= 0) & (end < width))
            out[done] = last[rows[done], end[done]]
        if i < a.shape[1]:
            new = last + (padded[:, i:i + width] != a[:, i:i + 1])
            np.minimum(new[:, :-1], last[:, 1:] + 1, out=new[:, :-1])
            last = np.minimum.accumulate(new - steps, axis=1) + steps
    return out


def _bag_edits(a: np.ndarray, b: np.ndarray) -> int:
    """The fewest edits that can turn sorted words ``a`` into ``b`` if their order is free."""
    both = np.concatenate([a, b])
    order = np.argsort(both, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(both[order]) != 0])
    surplus = np.add.reduceat(np.where(order < len(a), 1, -1), new)
    return int(max(surplus[surplus > 0].sum(), -surplus[surplus < 0].sum()))


def similar(words: np.ndarray, begins: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether lines ``a`` and ``b`` differ by at most as many edits of words as ``percent`` hundredths of the longer one leave.

    A few edits are tried first, then more, as most similar lines differ little. In between, pairs go whose words differ
    in more places than edits are allowed, whatever their order.
    """
    allowed = np.maximum(size[a], size[b]) * (100 - percent) // 100
    good, left, most = np.zeros(len(a), bool), np.arange(len(a)), 4
    while len(left):
        left = left[np.argsort(np.maximum(size[a[left]], size[b[left]]), kind="stable")]
        again, start = [np.empty(0, np.int64)], 0
        while start < len(left):
            stop, room = start + 1, 1 << 18
            longest = lambda i: max(size[a[left[i]]], size[b[left[i]]])
            while stop < len(left) and (stop - start) * (2 * longest(stop) + 8 * most) < room:
                stop += max(1, (stop - start) // 2)
            own = left[start:min(stop, len(left))]
            start = min(stop, len(left))
            pair = []
            for side in (a[own], b[own]):  # what stands behind the end of a line has no effect
                pair.append(words[np.minimum(begins[side][:, None] + np.arange(size[side].max()), len(words) - 1)])
            bound = int(min(most, allowed[own].max()))
            edits = _edits(*pair, size[a[own]], size[b[own]], bound)
            good[own] = edits <= np.minimum(bound, allowed[own])
            again.append(own[~good[own] & (allowed[own] > bound)])
        left = np.concatenate(again)
        if most == 4:
            spelled = {i: np.sort(words[begins[i]:begins[i] + size[i]]) for i in np.unique([a[left], b[left]]).tolist()}
            left = left[np.array([_bag_edits(spelled[x], spelled[y]) for x, y in zip(a[left].tolist(), b[left].tolist())], np.int64) <= allowed[left]]
        most *= 8
    return good


def _partners(crowd: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places in one crowd whose lines edits can make as long as each other, many at a time.

    Places are in order of crowd, then size. Neighbours come first, then ever more lines apart.
    """
    # a line's partners are the lines behind it that are not longer than edits can make them
    place = np.searchsorted(crowd, crowd) << 32
    ends = np.searchsorted(place | size, place | size * 100 // percent, "right")
    at, lag = np.arange(len(crowd)), 1
    while len(at := at[at + lag < ends[at]]):
        lags = max(1, min(lag, PAIRS // len(at)))
        a, b = np.repeat(at, lags), (at[:, None] + np.arange(lag, lag + lags)).ravel()
        inside = b < ends[a]
        yield a[inside], b[inside]
        lag += lags


def _may_link(odd: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketches of lines ``a`` and ``b`` allow that they are similar."""
    # a changed word makes two of these bits odd or even, an added or missing one makes one
    gap, most = np.abs(size[a] - size[b]), np.maximum(size[a], size[b]) * (100 - percent) // 100
    return np.bitwise_count(odd[a] ^ odd[b]).sum(1, dtype=np.int64) <= 2 * most - gap


def _likely(percent: int):
    """(crowd, line): the lines that may be similar to another one of their crowd, as far as sketches tell."""
    def find(table: pa.Table) -> pa.Table:
        crowd, line, size = (table.column(c).to_numpy() for c in ("crowd", "line", "size"))
        odd = np.frombuffer(b"".join(table.column("odd").to_pylist()), "<u8").reshape(-1, 4)
        order = np.lexsort((line, size, crowd))
        crowd, line, size, odd = crowd[order], line[order], size[order], odd[order]
        likely = np.zeros(len(line), bool)
        for a, b in _partners(crowd, size, percent):
            unknown = ~(likely[a] & likely[b])
            a, b = a[unknown], b[unknown]
            near = _may_link(odd, size, a, b, percent)
            likely[a[near]] = likely[b[near]] = True
        return pa.table({"crowd": pa.array(crowd[likely]), "line": pa.array(line[likely])})
    return find


def _linked(percent: int):
    """Links between the lines of a crowd that are similar: of n lines in a connected group at most n - 1."""
    def link(table: pa.Table) -> pa.Table:
        crowd, line = (table.column(c).to_numpy() for c in ("crowd", "line"))
        names, first, known = np.unique(line, return_index=True, return_inverse=True)
        spelled = table.column("words").take(pa.array(first)).to_pylist()
        size = np.array([len(w) // 4 for w in spelled], np.int64)
        words, begins = np.frombuffer(b"".join(spelled), "<u4"), np.cumsum(size) - size
        odd = _odd_words(words, begins)

        order = np.lexsort((line, size[known], crowd))  # similar lines are about as long, so neighbours often link
        known, crowd = known[order], crowd[order]
        group, links = np.arange(len(names)), []
        # most groups are connected early, and their pairs need no check
        for a, b in _partners(crowd, size[known], percent):
            a, b = known[a], known[b]
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            near = _may_link(odd, size, a, b, percent)
            pairs = np.unique(np.stack([a[near], b[near]], 1), axis=0)
            for x, y in pairs[similar(words, begins, size, *pairs.T, percent)].tolist():
                while group[x] != x:
                    x = group[x]
                while group[y] != y:
                    y = group[y]
                if x != y:
                    group[max(x, y)] = min(x, y)
                    links.append((names[x], names[y]))
            while (group[group] != group).any():
                group = group[group]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})
    return link


def similar_lines(rows: DataFrame, percent: int, counts: np.ndarray) -> DataFrame:
    """(a, b): links that connect the similar ones among the distinct lines of ``rows`` (text).

    ``counts`` is what ``word_counts`` tells of the words; the rarer a word, the more it says. Lines that share a block send
    at most one link each.
    """
    fragment_bits = max(6, int(counts.sum() // FRAGMENT_WORDS).bit_length())
    filed = rows.mapInArrow(_filed(percent, np.log2(counts.sum() / counts), fragment_bits), "fragment int, entries binary")
    # blocks with the same first line become one group, so that a line is sent to fewer of them
    met = stage(filed.groupBy("fragment").applyInArrow(_met(percent), "group long, line long").distinct(), "met")
    cells = F.ceil(F.count("*") / CROWD)
    sizes = stage(met.groupBy("group").agg(F.count("*").alias("lines"), cells.alias("cells")), "sizes")
    own, others = F.pmod(F.xxhash64("group", "line"), "cells"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))
    dealt = (met.join(sizes, "group").select("group", "line", "cells", own.alias("own"), others.alias("other"))
             .where("own != other OR cells = 1"))
    crowd = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    rows_dealt = sizes.agg(F.sum(F.col("lines") * F.greatest(F.col("cells") - 1, F.lit(1)))).first()[0] or 0
    parts = max(64, rows_dealt // PART)
    part = F.pmod("crowd", F.lit(parts)).alias("part")
    sketches = rows.mapInArrow(_sketched, "line long, size long, odd binary").groupBy("line").agg(F.first("size").alias("size"), F.first("odd").alias("odd"))
    likely = stage(dealt.select("line", crowd.alias("crowd")).join(sketches, "line")
                   .groupBy(part).applyInArrow(_likely(percent), "crowd long, line long"), "likely")
    spelled = rows.mapInArrow(_spelled(line_marks(likely)), "line long, words binary").groupBy("line").agg(F.first("words").alias("words"))
    return likely.join(spelled, "line").groupBy(part).applyInArrow(_linked(percent), "a long, b long").distinct()


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, removed): documents with repeated lines and the numbers of those, from 0.

    Lines end at line feeds and compare in lower case, digits alike and punctuation as blanks; lines of
    punctuation alone compare as they are, and blank lines never count as repeated. Two distinct lines link
    at an edit similarity, in words, of ``percent`` hundredths; of a connected group the occurrence with the smallest
    document id, then line number, stays.

    Repeated and similar lines are all found: any two similar ones share a block, and all lines that share a block are
    compared, however many they are, unless its place in them rules it out. Null texts have no lines. Ids should be unique and not null; ``docs`` should be a written table.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    found = stage(_lines(rows), "lines")
    lines, counts = found.where("doc IS NOT NULL"), word_counts(found.where("doc IS NULL"))
    distinct = stage(lines.groupBy("line").agg(F.min(F.struct("doc", "number")).alias("first"), F.count("*").alias("times")), "distinct")
    groups = connected_components(similar_lines(rows.select("text"), percent, counts)).select(
        F.col("node").alias("line"), F.col("component").alias("group"))
    grouped = distinct.join(groups, "line", "left").where(F.col("group").isNotNull() | (F.col("times") > 1))
    grouped = stage(grouped.withColumn("group", F.coalesce("group", "line")), "grouped")
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    repeated = stage(grouped.join(kept, "group").select("line", "kept"), "repeated")
    gone = lines.join(repeated, "line").where(F.struct("doc", "number") != F.col("kept"))
    return gone.groupBy(F.col("doc").alias("doc_id")).agg(F.sort_array(F.collect_list("number")).alias("removed"))


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines of ``removed``; documents that lose all their text go.

    Columns stay as they are, whatever their names, but for a column ``n_chars``, which follows the text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id")).join(
        removed.select(F.col("doc_id").alias("id"), "removed"), "id", "left")
    lines = F.split(F.col("row")[text_col], "\n")
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), "removed")
    rows = rows.withColumn("lines", F.when(F.col("removed").isNotNull(), lines)).withColumn(
        "text", F.when(F.col("removed").isNull(), F.col("row")[text_col]).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("lines", i.cast("int"))), "\n")))
    rows = rows.where(F.col("removed").isNull() | (F.trim("text") != ""))
    new = {text_col: F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
