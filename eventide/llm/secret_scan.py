"""Secret scans over whole texts.

Every task keeps a small inverted index of its documents: for each trigram that some rule
needs, the documents that hold it. Each rule's regular expression is turned into a Boolean
query over trigrams that any match must contain; intersecting the postings leaves candidates,
and only those run the expression. A rule without such trigrams scans every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from re import _constants as op
from re import _parser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import id_and_text, slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments to secret-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: Publicly documented token formats.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: Mail and network addresses.
ADDRESS_RULES = (
    Rule("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    Rule("ip", r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])"),
)

# A Boolean query is None (no condition), a trigram, or ("and" | "or", parts).
# The analysis keeps, for a piece of an expression, either the exact strings it can match or a
# query that holds for every match.
_MOST_STRINGS = 64


def _query_of(strings: frozenset[str]):
    """Trigrams that hold whenever one of the strings occurs."""
    parts = []
    for s in sorted(strings):
        grams = sorted({s[i : i + 3] for i in range(len(s) - 2)})
        if not grams:
            return None
        parts.append(("and", tuple(grams)))
    return ("or", tuple(parts))


def _both(a, b):
    return b if a is None else a if b is None else ("and", (a, b))


def _sequence(nodes):
    """Exact strings (or None if there are too many or endless ones) and the query of a sequence."""
    query, run, exact = None, frozenset([""]), True
    for node in nodes:
        strings, inner = _analyse(*node)
        joined = frozenset(a + b for a in run for b in strings) if strings is not None else None
        if joined is not None and len(joined) <= _MOST_STRINGS:
            run = joined
            continue
        query = _both(query, _both(_query_of(run), inner if strings is None else _query_of(strings)))
        run, exact = frozenset([""]), False
    return (run, None) if exact else (None, _both(query, _query_of(run)))


def _analyse(kind, value):
    if kind is op.LITERAL:
        return frozenset([chr(value).lower()]), None
    if kind is op.IN:
        chars = set()
        for what, item in value:
            if what is op.LITERAL:
                chars.add(chr(item).lower())
            elif what is op.RANGE and item[1] - item[0] < _MOST_STRINGS:
                chars.update(chr(c).lower() for c in range(item[0], item[1] + 1))
            else:
                return None, None
        return (frozenset(chars), None) if len(chars) <= 8 else (None, None)
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        parts = [_sequence(p) for p in value[1]]
        if all(s is not None for s, _ in parts) and sum(len(s) for s, _ in parts) <= _MOST_STRINGS:
            return frozenset().union(*(s for s, _ in parts)), None
        queries = [_query_of(s) if s is not None else q for s, q in parts]
        return None, None if None in queries else ("or", tuple(queries))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if strings is not None and most == 1:
            return strings | {""} if least == 0 else strings, None
        if least == 0:
            return None, None
        return None, _query_of(strings) if strings is not None else query
    if kind is op.AT:
        return frozenset([""]), None
    return None, None


@cache
def trigram_query(pattern: str):
    """A query over lower-case trigrams that every text with a match of ``pattern`` fulfils.

    None if there is no trigram that a match must contain. Characters outside ASCII give no
    condition, as their bytes don't form the trigrams of the index.
    """
    if not pattern.isascii():
        return None
    strings, query = _sequence(_parser.parse(pattern))
    return _query_of(strings) if strings is not None else query


def _trigrams(query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of the wanted trigrams over a list of texts, without regard to ASCII case."""

    def __init__(self, texts: list[bytes], wanted: list[str]):
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8).astype(np.int32)
        code = np.zeros(1 << 24, np.int16)
        for i, gram in enumerate(wanted, 1):
            a, b, c = gram.encode()
            code[a << 16 | b << 8 | c] = i
        found = code[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] if data.size > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.count = len(texts)
        self.postings = {gram: np.zeros(self.count, bool) for gram in wanted}
        held = np.unique(found[at].astype(np.int64) << 32 | np.searchsorted(ends, at, side="right"))
        for i, gram in enumerate(wanted, 1):
            lo, hi = np.searchsorted(held, [i << 32, (i + 1) << 32])
            self.postings[gram][held[lo:hi] & 0xFFFFFFFF] = True

    def candidates(self, query) -> np.ndarray:
        """Which texts fulfil the query."""
        if query is None:
            return np.ones(self.count, bool)
        if isinstance(query, str):
            return self.postings[query]
        parts = [self.candidates(q) for q in query[1]]
        return np.logical_and.reduce(parts) if query[0] == "and" else np.logical_or.reduce(parts)


def scan_texts(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """For each text its secrets as (kind, start, end) in characters, by start and then by rule."""
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex([t.encode("utf-8", "surrogatepass") for t in texts], sorted(set().union(*map(_trigrams, queries))))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for n, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern).finditer
        for i in np.flatnonzero(index.candidates(query)):
            found[i] += [(m.start(), n, m.end()) for m in search(texts[i]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [[(rules[n].kind, a, b) for a, n, b in sorted(spans)] for spans in found]


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row of ``docs``.

    Matches of one rule don't overlap; those of different rules may. Positions count code
    points and ``end`` is exclusive. A null or empty text has an empty array.
    """
    rows = id_and_text(docs, id_col, text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            found = scan_texts(batch.column(1).to_pylist(), rules)
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "secrets"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, secrets array<struct<kind:string,start:int,end:int>>")


def masking_edits(text: Column, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES + ADDRESS_RULES) -> Column:
    """Edits (start, end, new) that replace secrets and addresses in a text by their kind.

    Where matches overlap, the first one and then the longest is replaced.
    """

    @F.pandas_udf("array<struct<start:int,end:int,new:string>>")
    def edits(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 1024):
            for spans in scan_texts(texts.iloc[at : at + 1024].tolist(), rules):
                chosen, reach = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= reach:
                        chosen.append({"start": start, "end": end, "new": f"<{kind}>"})
                        reach = end
                out.append(chosen)
        return pd.Series(out, dtype=object)

    return edits(F.coalesce(text, F.lit("")))
