"""Find credentials in texts, and link the parts of multipart credentials.

Plain patterns find assignments of secrets, access keys and long hexadecimal
strings. A credential often comes in parts that are harmless alone: a user
name, a random-looking string, an endpoint. Such weak candidates are reported
only together: parts of a text join when they lie in the same scope (text
between blank lines), do not overlap, and lie within `reach` of each other. A weak
identifier needs a secret, a weak secret needs an identifier, and an endpoint
needs both.

Null texts count as empty and hold nothing. Each row is judged alone, so
repeated rows get equal results and no row needs a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
WEAK_IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{3,})""", re.I | re.A)
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\d.])")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Kinds of spans in the order that ties in position take.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
SPAN = "struct<kind: string, start: int, end: int>"
Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """(start, kind number, end) of every plain match, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


class Neighbours:
    """Finds which of some spans lie in a part's scope, within `reach` of it and apart from it."""

    def __init__(self, spans: list[Span], scopes: list[int], reach: int):
        self.scopes, self.reach = scopes, reach
        self.by_start = sorted(spans)
        self.by_end = sorted(spans, key=lambda s: s[2])
        self.starts = [s[0] for s in self.by_start]
        self.ends = [s[2] for s in self.by_end]

    def of(self, part: Span) -> list[Span]:
        start, _, end = part
        scope = bisect_right(self.scopes, start)
        low = max(start - self.reach, self.scopes[scope - 1] if scope else 0)
        high = min(end + self.reach, self.scopes[scope] - 1 if scope < len(self.scopes) else end + self.reach)
        before = self.by_end[bisect_right(self.ends, low) : bisect_right(self.ends, start)]
        return before + self.by_start[bisect_left(self.starts, end) : bisect_right(self.starts, high)]


def linked_spans(text: str, base: list[Span], reach: int) -> list[Span]:
    """The weak candidates of a text whose complementary parts co-occur; one string never serves as two parts."""
    names = [(m.start(), 3, m.end()) for m in WEAK_IDENTIFIER.finditer(text)]
    identifiers = [s for s in base if s[1] == 1] + names
    if not identifiers:
        return []
    begins = [s[0] for s in base]
    reached = list(accumulate((s[2] for s in base), max))

    def free(start: int, end: int) -> bool:
        i = bisect_right(begins, end - 1)
        return not i or reached[i - 1] <= start

    random = [(m.start(), 4, m.end()) for m in WEAK_SECRET.finditer(text) if free(m.start(), m.end())]
    secrets = [s for s in base if s[1] != 1] + random
    if not secrets:
        return []
    scopes = [m.end() for m in BLANK_LINE.finditer(text)]
    named, secret = Neighbours(identifiers, scopes, reach), Neighbours(secrets, scopes, reach)
    found = [p for p in names if secret.of(p)] + [p for p in random if named.of(p)]
    for part in ((m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)):
        near = secret.of(part)
        if near and any(i[2] <= s[0] or s[2] <= i[0] for i in named.of(part) for s in near):
            found.append(part)
    return found


def scan_secrets(docs: DataFrame, text_col: str = "text", reach: int = 200) -> DataFrame:
    """`docs` with `base_spans` (plain matches) and `secret_spans` (those and the linked parts).

    Spans are (kind, start, end) by start, then kind, in characters, the end
    excluded. Columns of those names are replaced.
    """

    def packed(rows: list[list[Span]]) -> pa.Array:
        flat = [span for row in rows for span in row]
        offsets = np.concatenate(([0], np.cumsum([len(row) for row in rows]))).astype(np.int32)
        fields = [pa.array([KINDS[s[1]] for s in flat], pa.string()), *(pa.array([s[i] for s in flat], pa.int32()) for i in (0, 2))]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=["kind", "start", "end"]))

    def scan(texts: pa.Array) -> pa.Array:
        plain, every = [], []
        for text in texts:
            text = text.as_py() or ""
            base = base_spans(text)
            plain.append(base)
            every.append(sorted(base + linked_spans(text, base, reach)))
        return pa.StructArray.from_arrays([packed(plain), packed(every)], names=["base", "every"])

    found = F.arrow_udf(scan, f"struct<base: array<{SPAN}>, every: array<{SPAN}>>")(F.col(text_col))
    return docs.withColumns({"base_spans": found["base"], "secret_spans": found["every"]})
