"""Token counts that survive edits.

A document's count is kept as a segment tree. Its leaves are blocks of whole pre-tokens, the
parts that a byte-level BPE encodes on their own; its nodes are sums. After an edit only the
blocks that it touches, and a little context, are split and encoded anew; the sums above them
are updated, and everything else is reused.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import bound_batches, slices

#: How the vocabulary was trained to cut text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pre-token is settled by its own characters and at most this many that follow.
LOOKAHEAD = 3
BLOCK = 32
CACHED_WORDS = 1 << 17


class Counter:
    """Counts tokens by pre-token, remembering those seen before."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, part: str) -> int:
        found = self.known.get(part)
        if found is None:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            found = self.known[part] = len(self.encoding.encode_ordinary(part))
        return found


@cache
def load_counter(path: str) -> Counter:
    return Counter(path)


class TokenTree:
    """Block ends in a text and a tree of token sums; node i has the children 2i and 2i + 1."""

    def __init__(self, ends: list[int], counts: list[int]):
        self.ends = ends
        self.size = 1 << max(0, len(ends) - 1).bit_length()
        level = np.zeros(self.size, np.int64)
        level[: len(counts)] = counts
        levels = [level]
        while level.size > 1:
            level = level.reshape(-1, 2).sum(axis=1)
            levels.append(level)
        self.sums = np.concatenate([[0], *levels[::-1]])

    @classmethod
    def of(cls, text: str, counter: Counter) -> TokenTree:
        return cls(*_blocks(counter.split.findall(text), 0, counter))

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def counts(self) -> np.ndarray:
        return self.sums[self.size : self.size + len(self.ends)]

    def replace_blocks(self, first: int, last: int, ends: list[int], counts: list[int], shift: int) -> TokenTree:
        """Put new blocks in place of ``first`` to ``last`` (exclusive); later ends move by ``shift``."""
        if len(ends) == last - first:
            self.ends[first:] = [*ends, *(e + shift for e in self.ends[last:])] if shift else [*ends, *self.ends[last:]]
            for i, n in enumerate(counts, self.size + first):
                change = n - self.sums[i]
                while i and change:
                    self.sums[i] += change
                    i >>= 1
            return self
        old = self.counts()
        return TokenTree([*self.ends[:first], *ends, *(e + shift for e in self.ends[last:])], [*old[:first], *counts, *old[last:]])


def _blocks(parts: list[str], start: int, counter: Counter) -> tuple[list[int], list[int]]:
    ends, counts = [], []
    for i in range(0, len(parts), BLOCK):
        block = parts[i : i + BLOCK]
        start += sum(map(len, block))
        ends.append(start)
        counts.append(sum(map(counter.count, block)))
    return ends, counts


def edit(text: str, tree: TokenTree, start: int, end: int, new: str, counter: Counter) -> tuple[str, TokenTree, int]:
    """Replace ``text[start:end]``; returns the text, its tree and how many characters were encoded."""
    after = text[:start] + new + text[end:]
    shift = len(new) - (end - start)
    # Blocks that end well before the edit are settled.
    first = bisect_right(tree.ends, start - LOOKAHEAD)
    at = tree.ends[first - 1] if first else 0
    begin = at
    parts: list[str] = []
    changed = start + len(new)
    for match in counter.split.finditer(after, at):
        # From an old block end behind the edit on, the rest is split as before.
        if at >= changed:
            last = bisect_left(tree.ends, at - shift)
            if last < len(tree.ends) and tree.ends[last] == at - shift:
                return after, tree.replace_blocks(first, last + 1, *_blocks(parts, begin, counter), shift), at - begin
        parts.append(match[0])
        at = match.end()
    return after, tree.replace_blocks(first, len(tree.ends), *_blocks(parts, begin, counter), shift), at - begin


def recount(docs: DataFrame, edits: Column, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits`` is an array of (start, end, new) on columns of ``docs``: characters ``start`` to
    ``end`` (exclusive) of the original text become ``new``. Edits don't overlap; their order is
    free. Returns ``doc_id``, ``tokens_before``, ``tokens_after``, ``n_edits``, ``encoded_chars``
    (how much text the edits made the counter read again) and ``text``, the edited text. Null
    texts are empty and null edits are none; edits outside the text are cut to it.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        edits.cast("array<struct<start:int,end:int,new:string>>").alias("edits"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(vocabulary)
        for batch in slices(batches, 256):
            out = []
            for text, changes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                tree = TokenTree.of(text, counter)
                before, read = tree.total, 0
                changes = sorted(changes or (), key=lambda e: (e["start"], e["end"]), reverse=True)
                for e in changes:
                    text, tree, chars = edit(text, tree, min(e["start"], len(text)), min(e["end"], len(text)), e["new"] or "", counter)
                    read += chars
                out.append((before, tree.total, len(changes), read, text))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(),) * 4 + (pa.string(),), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "tokens_before", "tokens_after", "n_edits", "encoded_chars", "text"])

    return rows.mapInArrow(run, f"doc_id {kind}, tokens_before bigint, tokens_after bigint, n_edits bigint, encoded_chars bigint, text string")
