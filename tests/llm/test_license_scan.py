"""License notices against a search of all blocks, over made-up texts."""

import re

import numpy as np

from cardlake.llm import license_scan


def own_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def by_search(text):
    words, named, labels, best = own_words(text), [], set(), 0.0
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        named += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    for label, kind, notice in license_scan.NOTICES:
        notice = set(own_words(notice))
        for block in re.split(license_scan.ENDS[kind], text or ""):
            share = len(notice & set(own_words(block))) / len(notice)
            if share >= 0.8:
                labels.add(label)
                best = max(best, share)
    base = {label for _, label in named}
    places = [i for i, _ in named]
    return (len(words), len(named), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), best or (0.5 if named else 0.0))


def test_every_notice_is_found(spark, scratch):
    random = np.random.default_rng(4)
    texts = [None, "", "\n\n", "MIT License, mit-license! The Apache\nLicense", "general public public license", "é " * 2000 + "mit license",
             "GNU General Public License MIT License"]
    notices = [n for *_, n in license_scan.NOTICES]
    for _ in range(150):
        words = notices[random.integers(len(notices))].split()
        for _ in range(random.integers(0, max(2, len(words) // 2))):
            words[random.integers(len(words))] = ("of", "other", "LICENSE", "\n", "\n \n", "the")[random.integers(6)]
        texts.append("Some text.\n\n" + " ".join(words) + "\nmore text")
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, words string, label int").write.parquet(scratch)
    docs = spark.read.parquet(scratch)
    got = {r["doc_id"]: tuple(r)[1:] for r in license_scan.license_scan(docs).collect()}
    assert got == {i: by_search(t) for i, t in enumerate(texts)}
    assert sum(r[6] >= 0.8 for r in got.values()) > 20
    assert license_scan.license_scan(docs.limit(0)).count() == 0


def test_shared_and_null_ids(spark):
    rows = [(None, "Released under the MIT License."), (None, "plain"), (1, "plain"), (1, "plain")]
    got = license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["labels"]) for r in got) == [("1", ""), ("1", ""), ("None", "mit"), ("None", "mit")]
