"""Corpus operators against brute force over small rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from cardlake.llm import lines, long_repeats, mixing, near_vectors, ngram_join, packing, quality, secret_scan, sharding, top_scores
from cardlake.session import stage

SCHEMA = "doc_id long, text string, source string, size string, keys string"


def texts():
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    base = [" ".join(random.choice(words, n)) for n in (60, 120, 200, 7, 4, 1)]
    near = base[1].split()
    near[40] = "changed"
    return base + [base[0], " ".join(near), base[2] + "\n" + base[0], base[1].upper(), None, "", " \n ", "é " * 90, "ab" * 300,
                   "x" * 5000, base[3], "\n".join([base[0], base[3], base[0]])]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = [(i, t, ("b", None, "a")[i % 3], "1", "k") for i, t in enumerate(texts())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicate_groups(docs, nothing):
    sets = []
    for text in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = sorted(tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect())
    assert got == [(i, len(s), group[i]) for i, s in enumerate(sets)]
    for bits in (11, 17):  # as for 30 GB and for 2 TB of text
        assert sorted(tuple(r) for r in ngram_join.near_duplicate_groups(docs, fragment_bits=bits).collect()) == got
    assert ngram_join.near_duplicate_groups(nothing).count() == 0


def test_long_repeats(docs, nothing):
    seen, want = set(), []
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = long_repeats.removal_digest(long_repeats.repeated_spans(docs))
    assert sorted(tuple(r) for r in found.collect()) == want
    assert long_repeats.repeated_spans(nothing).count() == 0


def test_repeated_lines_keep_the_first(spark, docs, nothing):
    gone = {r["doc_id"]: r["removed"] for r in lines.repeated_lines(docs).collect()}
    assert gone == {6: [0], 7: [0], 8: [0, 1], 9: [0], 16: [0], 17: [0, 1, 2]}
    left = {r["doc_id"] for r in lines.without_lines(docs, lines.repeated_lines(docs)).collect()}
    assert left == set(range(18)) - set(gone)
    assert lines.repeated_lines(nothing).count() == 0


def removed_by_brute_force(rows):
    """Numbers of the removed one-line texts, by the edit distance in words of all pairs."""
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if group[i] != group[j] and 5 * edits(a, b) <= max(len(a), len(b)):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i for i, g in enumerate(group) if g != i}


def removed_lines(spark, scratch, rows):
    spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string").write.parquet(scratch)
    return {r["doc_id"] for r in lines.repeated_lines(spark.read.parquet(scratch)).collect()}


def test_lines_meet_only_where_edits_can_leave_a_block():
    # (block, words before it, words after it, line)
    rows = [(9, 6, 4, 1), (9, 5, 5, 2), (9, 0, 10, 3), (9, 1, 2, 4), (9, 1, 2, 4), (7, 70_000, 10, 5), (7, 90_000, 10, 6), (8, 1, 1, 7)]
    entries = np.array([(b, min(x, lines.FAR), y, line) for b, x, y, line in rows], lines.ENTRY)
    met = lines._met(80)(pa.table({"entries": [entries[:3].tobytes(), entries[3:].tobytes()]}))
    assert met.to_pydict() == {"group": [1, 1, 5, 5], "line": [1, 2, 5, 6]}
    # a line of 50 words has a longer one with 12 edits at most
    words = np.random.default_rng(4).integers(0, 1 << 63, 50, dtype=np.uint64)
    assert len(lines.signature_blocks(np.array([50]), words, 80, np.ones(lines.BUCKETS))[0]) <= 25


def test_only_lines_that_may_be_similar_are_spelled_out(spark):
    random, size, words = np.random.default_rng(5), [], []
    for n in (5, 12, 40, 90) * 5:
        line = random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        near = line.copy()
        near[random.choice(n, n // 5, replace=False)] += np.uint64(1 << 40)  # as many edits as a similar line may have
        other = random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        other[:2] = line[:2]  # has a block in common, no more
        size += [n] * 3
        words += [line, near, other]
    begins = np.cumsum(size) - size
    odd = lines._odd_words((np.concatenate(words) >> np.uint64(32)).astype("<u4"), begins)
    numbers = np.arange(len(size))
    met = pa.table({"crowd": numbers // 3, "line": numbers, "size": size, "odd": [x.tobytes() for x in odd]})
    assert sorted(lines._likely(80)(met).column("line").to_pylist()) == [i for i in range(len(size)) if i % 3 < 2]
    # lines are marked by the low bits of their hashes, which may be negative
    hashes = [-1, -(1 << 62) + 5, 7, 63, 64, 1 << 40]
    marks = lines.line_marks(spark.createDataFrame([(x,) for x in hashes], "line long"))
    assert np.flatnonzero(np.unpackbits(marks.view(np.uint8), bitorder="little")).tolist() == sorted({x % lines.MARKS for x in hashes})


def test_similar_lines_all_meet(spark, scratch):
    random, rows = np.random.default_rng(7), []
    for n in (4, 5, 9, 10, 20, 35) * 10:
        line = [f"v{x}" for x in map(chr, random.integers(0x4E00, 0x9000, n))]
        near = list(line)
        for _ in range(max(1, n // 5)):  # as many edits as a similar line may have
            at = int(random.integers(len(near)))
            near[at:at + 1] = [["new" + chr(random.integers(0x4E00, 0x9000))], [], [near[at], "more"]][random.integers(3)]
        rows += [line, near]
    assert removed_lines(spark, scratch, rows) == removed_by_brute_force(rows)


def test_long_lines_with_many_edits_meet(spark, scratch):
    random, rows = np.random.default_rng(9), []
    common = [f"c{x}" for x in map(chr, random.integers(0x4E00, 0x9000, 40))]
    for n in (40, 60, 75, 100) * 8:
        line = [str(w) for w in random.choice(common, n)]
        near = list(line)
        for at in random.choice(n, n // 5, replace=False):  # as many changed words as a similar line may have
            near[at] = "new" + chr(random.integers(0x4E00, 0x9000))
        rows += [line, near]
    assert removed_lines(spark, scratch, rows) == set(range(1, len(rows), 2))


def test_variants_of_one_line_are_all_compared(spark, scratch):
    random = np.random.default_rng(8)
    rows = []
    for _ in range(150):
        row = [f"t{chr(97 + i)}" for i in range(12)]
        for at in random.choice(12, 3, replace=False):
            row[at] = f"x{chr(97 + random.integers(8))}"
        rows.append(row)
    assert removed_lines(spark, scratch, rows) == removed_by_brute_force(rows)


def test_short_lines_repeat_too(spark, scratch):
    spark.createDataFrame([(0, "Read more\n\n***\none"), (1, "two\n\nread more!\n***\n---")], "doc_id long, text string").write.parquet(scratch)
    assert [tuple(r) for r in lines.repeated_lines(spark.read.parquet(scratch)).collect()] == [(1, [2, 3])]


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"]) for r in own] == [(a, min(64, len(ids) - a)) for a in range(0, len(ids), 64)]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64
    assert packing.pack_documents(nothing).count() == 0


def test_words_that_are_no_longer_needed_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in range(20):
        text = " ".join(["The", "same,", *(f"{chr(97 + i)}{chr(97 + k)}x" for k in range(26))])
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(words.of([text])) == [np.array(ids, "<u4").tobytes()]
        assert len(words.ids) < 120
        if i:  # what the next text needs too is kept, not learnt again
            assert words.ids["same,"] is kept
        kept = words.ids["same,"]


def test_words_of_many_texts_are_remembered():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.ids = dict.fromkeys(map(str, range(500_000)), b"")  # made up, as if learnt from earlier texts
    words.of(["one more"])
    assert len(words.ids) > 500_000


def test_shards_and_growth(docs, nothing):
    tree = sharding.even_tree(8)
    rows = sharding.shard_documents(docs, tree, sharding.with_new_region(tree, 8)).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing, tree, tree).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    rows = mixing.mix(docs).collect()
    assert sum(r["target"] for r in {r["source"]: r for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert mixing.mix(nothing).count() == 0


def test_mixed_rows_keep_null_and_repeated_ids(spark, scratch):
    rows = [(None, "a b", "s"), (None, "c d", "s"), (1, "e f", "s"), (1, "e f", "s"), (1, "g h", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(scratch)
    docs = spark.read.parquet(scratch)
    assert sorted(map(str, map(tuple, mixing.mixed_rows(docs, mixing.mix(docs)).collect()))) == sorted(map(str, rows))


def test_mixed_rows_shuffle_the_texts_once(spark, scratch):
    rows = [(i // 2, "a b c", "st"[i % 3 == 0], f"v{i}") for i in range(40)]  # ids and texts repeat
    spark.createDataFrame(rows, "doc_id long, text string, source string, version string").write.parquet(scratch)
    docs = spark.read.parquet(scratch)
    mix = mixing.mix(docs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mixing.mixed_rows(docs, stage(mix, "mix"))
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        found = mixed.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 3  # the documents, and the mix by its rows and their keys
    times = {}
    for r in mix.collect():
        times.setdefault((r["doc_id"], r["source"]), []).append(round(r["taken"] / r["size"]))
    for (doc, source), wanted in times.items():
        own = [r["version"] for r in found if (r["doc_id"], r["source"]) == (doc, source)]
        same = [v for d, _, s, v in rows if (d, s) == (doc, source)]
        assert sorted(own.count(v) for v in same) == sorted(wanted)


def test_secrets():
    # invented values
    key = "Zk83hdP0qLmX71vv"
    text = f'BASE = "{key}"\nclient_credential = BASE\npassword: hunter22x\ncolour = "blueblueblue"'
    found = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [("value", key), ("assign", "password: hunter22x")]
    pem = "-----BEGIN PRIVATE KEY-----\nMIIEvQIBADANBgkq\n-----END PRIVATE KEY-----"
    for before, secret, after in [
            ('private_key = "', "-----BEGIN PRIVATE KEY-----", '..."'), ("key: |\n", pem, "\n"), ('pwd = "', "sunshine", '"'),
            ('passphrase = "', "correct horse battery staple", '"'), ('db_pass = "', key, '"'),
            ("signing_key = \"\"\"", key, "\"\"\""), ('client_credential = BASE\nBASE = OTHER\nOTHER = "', key, '"')]:
        text = before + secret + after
        assert [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)] == [("value", secret)], text
    for text in ('pwd_hint = "Enter your password."', 'passphrase = "type the old password again"', "auth = auth\nauth: request",
                 'a_credential = b_credential\nb_credential = a_credential', 'pwd = "${PASSWORD}"', 'colour = "correct horse battery staple"'):
        assert secret_scan.find_secrets(text) == [], text
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("plain words") == []


def test_vectors(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 16))
    x[100:140] = x[0] + random.normal(size=(40, 16)) * 0.03
    x[200] = x[201]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, []),
        (304, [0.0] * 16), (305, [float("inf")] * 16), (306, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(vectors).collect()}
    assert [got[i]["n_links"] for i in range(300)] == near.tolist()
    assert got[120]["component_id"] == 0 and all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(300, 307))

    whole = np.floor(256 * x).astype(int)
    best = top_scores.top_scores(vectors, vectors.vec_id % 50 == 0).collect()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        want = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert [r["vec_id"] for r in sorted(best, key=lambda r: r["rank"]) if r["query_id"] == query] == want


def test_top_scores_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "VECTORS_PER_BLOCK", 16)
    monkeypatch.setattr(top_scores, "QUERIES_PER_BLOCK", 4)
    values = np.random.default_rng(8).integers(-9, 9, (200, 6))
    vectors = spark.createDataFrame([(i, [x / 256 for x in v]) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>")
    found = top_scores.top_scores(vectors, vectors.vec_id % 10 == 0)
    best = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    want = {}
    for query in range(0, 200, 10):
        scores = (values @ values[query]).tolist()
        ranked = sorted((i for i in range(200) if i != query), key=lambda i: (-scores[i], i))[:5]
        want |= {(query, k): (i, scores[i]) for k, i in enumerate(ranked, 1)}
    assert best == want
    # a broadcast would hold each block of queries once per block of vectors on the driver
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_quality_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    voters = quality.fit_voters(docs, labels.where("doc_id % 3 != 1"))
    rows = quality.quality_scores(docs, voters).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in rows]) > 0.95
    assert quality.fit_voters(docs.limit(0), labels) is None


def test_similar_lines_of_crowded_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "CROWD", 12)
    random = np.random.default_rng(3)
    words = ["ant", "bee", "cat", "dog", "eel", "fox", "gnu", "hen"]
    texts = sorted({" ".join(random.choice(words, 6)) for _ in range(400)})
    group = list(range(len(texts)))
    split = [t.split() for t in texts]
    for b in range(len(texts)):
        for a in range(b):
            # lines of six words may differ by one edit, which between equal lengths changes a word
            if group[a] != group[b] and sum(x != y for x, y in zip(split[a], split[b])) == 1:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    removed = {r["doc_id"] for r in lines.repeated_lines(spark.read.parquet(path)).collect()}
    assert removed == {i for i, g in enumerate(group) if g != i}


def test_majority_of_bits():
    import numpy as np
    random = np.random.default_rng(5)
    for longest in (9, 700):   # short runs and such that a byte cannot count
        count = random.integers(1, longest, 40)
        words = random.integers(0, 1 << 63, count.sum(), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        runs = np.cumsum(count) - count
        want = [sum(1 << b for b in range(64) if 2 * sum(w >> b & 1 for w in words[r:r + c].tolist()) > c) for r, c in zip(runs, count)]
        assert lines._majority(words, runs, count).tolist() == want
