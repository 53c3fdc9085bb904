"""Secrets in text: fixed patterns and a lexer for assignments of source and settings files."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: A run of the class is matched whole, so a least length inside the pattern drops the same runs as a later test.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: A private key in text form, assigned or not; it may be cut off.
PEM = re.compile(r"-----BEGIN [A-Z0-9\x20]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z0-9\x20]{0,40}PRIVATE KEY-----)?")

#: name, operator (possessive, so that long runs take linear time), then a quoted literal, a bare literal or another name
PAIR = re.compile(
    r"""(?<![A-Za-z0-9_.-])(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)["'\]]{0,2}[\x20\t]*+(?::=|=>|=|:)(?!=)[\x20\t]*+"""
    r"""(?:\"{3}(?P<lines>(?:[^"]|"(?!""))*+)\"{3}|'{3}(?P<rows>(?:[^']|'(?!''))*+)'{3}"""
    r"""|"(?P<double>[^"\n\\]*(?:\\.[^"\n\\]*)*)"|'(?P<single>[^'\n\\]*(?:\\.[^'\n\\]*)*)'|(?P<bare>[A-Za-z0-9_$][^\s,;'"(){}\[\]<>]*))""")
#: Parts of a name that say its value is a password, which people may choose from plain words.
PASSWORDS = {"password", "passwd", "passphrase", "passcode", "pass", "pwd"}
#: Parts of a name that say its value is secret; names are split at case changes, dots, dashes and underscores.
SENSITIVE = PASSWORDS | {"secret", "token", "apikey", "credential", "credentials", "auth", "private", "signature", "bearer"}
#: ... and pairs of neighbouring parts.
SENSITIVE_PAIRS = {("api", "key"), ("access", "key"), ("secret", "key"), ("private", "key"), ("encryption", "key"),
                   ("signing", "key"), ("account", "key"), ("connection", "string")}
#: Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|example|changeme|placeholder|your[_-].*|\$\{.*|\$[a-z_]+|%.*%|<.*>)$")
#: Several plain words; labels and messages mostly have capitals or punctuation.
PHRASE = re.compile(r"[a-z0-9]+(?:\x20[a-z0-9]+){3,11}")
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
KINDS = ("assign", "access", "hex", "value")


def literal_score(value: str) -> float:
    """How much a literal looks like a key or password, 0 to 1: its entropy and character classes."""
    if any(c.isspace() for c in value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    classes = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value), re.search("[0-9]", value),
                             re.search("[^A-Za-z0-9]", value))))
    return min(1.0, entropy / 4) * (0.5 + 0.125 * classes)


def name_class(name: str) -> int:
    """2 for the name of a password, 1 for that of another secret, else 0."""
    parts = [p.lower() for p in PARTS.findall(name)]
    if not PASSWORDS.isdisjoint(parts):
        return 2
    return int(not SENSITIVE.isdisjoint(parts) or not SENSITIVE_PAIRS.isdisjoint(zip(parts, parts[1:])))


def secret_score(sensitive: int, value: str, quoted: bool) -> float:
    """How likely a value with a name of class ``sensitive`` is a secret, 0 to 1.

    The name of a password is enough for a quoted word or phrase; a phrase that speaks of
    passwords is a message. Any other value must look like a key.
    """
    if not sensitive or len(value) < 6 or PLACEHOLDER.match(value):
        return 0.0
    if quoted and sensitive == 2:
        phrase = PHRASE.fullmatch(value) and SENSITIVE.isdisjoint(value.split())
        if phrase or not any(c.isspace() for c in value):
            return 1.0
    return literal_score(value)


def assigned_secrets(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    ``KEY = "..."`` and ``client_secret = KEY`` mark the literal of ``KEY``. A bare word is a
    reference if the text assigns that name anywhere, else a literal. The latest assignment
    before the reference counts, or the last of all if there is none before.
    """
    known: dict[str, tuple] = {}
    pairs = []
    for m in PAIR.finditer(text):
        # (start, end, quoted, name that may be assigned later)
        value = (*m.span(m.lastgroup), m.lastgroup != "bare", m["bare"])
        value = known.get(m["bare"], value)
        known[m["name"]] = value
        pairs.append((m["name"], value))

    def resolved(value: tuple) -> tuple:
        path = set()
        while value[3] in known and value[3] not in path:
            path.add(value[3])
            value = known[value[3]]
        # names that only refer to each other have no literal
        value = (0, 0, False, None) if value[3] in path else (*value[:3], None)
        known.update(dict.fromkeys(path, value))
        return value

    literals: dict[tuple, int] = {}
    for name, value in pairs:
        value = resolved(value)[:3]
        literals[value] = max(literals.get(value, 0), name_class(name))
    return sorted((start, end) for (start, end, quoted), sensitive in literals.items()
                  if secret_score(sensitive, text[start:end], quoted) >= threshold)


def _outside(spans: list[tuple[int, int]], fixed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``spans`` that reach beyond what the ``fixed`` ones cover together."""
    starts, ends = [], []
    for a, b in sorted(fixed):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return [(a, b) for a, b in spans if (at := bisect_right(starts, a)) == 0 or ends[at - 1] < b]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind in the order of ``KINDS``.

    ``assign``, ``access`` and ``hex`` are the fixed patterns. ``value`` are private keys and the
    literals found by the lexer, unless the others cover them. A null or empty text has none.
    """
    if not text:
        return []
    spans, values = [], []
    pairs = "=" in text or ":" in text
    if pairs:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "PRIVATE KEY-----" in text:
        values = [m.span() for m in PEM.finditer(text)]
    if pairs:
        values += _outside(assigned_secrets(text), values)
    spans += [("value", a, b) for a, b in _outside(values, [s[1:] for s in spans])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): one row per document, ``spans`` an array of (kind, start, end)."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, span)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(found, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per fixed kind, a hash of the fixed spans and the list of all spans, per document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != "value")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
