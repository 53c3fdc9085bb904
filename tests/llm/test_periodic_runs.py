"""Repeated stretches of words against the definition, over small made-up texts."""

from hashlib import sha256

import numpy as np

from cardlake.llm import periodic_runs


def runs_by_definition(words, least_words, least_times):
    found = []
    for period in range(1, len(words) // least_times + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        start = None
        for i, match in enumerate(same):
            if match and start is None:
                start = i
            if not match and start is not None:
                first, length = start - period, i - start + period
                own = words[first:i]
                smaller = any(own[q:] == own[:-q] for q in range(1, period))
                if not smaller and length >= max(least_words, least_times * period):
                    found.append((first, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(random):
    """Words of a small alphabet with stretches that loop, some inside others."""
    words = random.integers(0, 3 + random.integers(30), random.integers(1, 160)).tolist()
    for _ in range(random.integers(4)):
        at, period = random.integers(len(words)), random.integers(1, 30)
        words[at:at] = (words[at:at + period] * int(random.integers(2, 9)))[:random.integers(1, 200)]
    return words


def test_runs_equal_their_definition():
    random = np.random.default_rng(1)
    for _ in range(400):
        words, least, times = made_up(random), int(random.integers(3, 40)), int(random.integers(3, 6))
        got = periodic_runs.find_runs(np.array(words, np.int64), least, times)
        assert [tuple(r) for r in got.tolist()] == runs_by_definition(words, least, times)


def test_one_word_forever_is_one_run():
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_documents(spark):
    loop = "so it goes " * 10
    rows = [(1, f"once\n{loop} and  on", "x"), (2, None, "x"), (3, "", "x"), (None, "a b", "x"), (1, loop + loop + "é " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in periodic_runs.periodic_runs(docs).collect()}
    assert found == {(1, "once so it goes and on"): [(1, 30, 3)], (2, ""): [], (3, ""): [], (None, "a b"): [],
                     (1, "so it goes é"): [(0, 60, 3), (60, 30, 1)]}
    digest = {r["collapsed_sha256"]: r for r in periodic_runs.run_digest(periodic_runs.periodic_runs(docs)).collect()}
    two = digest[sha256("so it goes é".encode()).hexdigest()]
    assert two[:6] == (1, 2, 60, 30, 1, 30_000)
    assert two["runs_sha256"] == sha256(b"0,60,3\n60,30,1\n").hexdigest()
    none = digest[sha256(b"a b").hexdigest()]
    assert none[:6] == (None, 0, None, None, None, None) and none["runs_sha256"] == sha256(b"").hexdigest()
    assert periodic_runs.run_digest(periodic_runs.periodic_runs(docs.limit(0))).count() == 0
